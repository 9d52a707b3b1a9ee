"""Conversion of legacy ARC archives to WARC, with repeated payloads stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.llm.archives import member, write_archives
from quarry.llm.stored import stored

NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs
HEADER_NUMBERS = re.compile(r"\d{4,14} \d{1,18}", re.ASCII)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class ArcRecord:
    """One capture of an ARC file; ``fields`` has the header's values under the names that the file declares."""

    version: int
    fields: dict[str, str]
    content: bytes
    truncated: bool
    skipped: int = 0  # bytes before the header that belong to no record


class _Unzipped(io.RawIOBase):
    """The content of a gzip file as far as it can be read."""

    def __init__(self, content: bytes):
        self.file = gzip.GzipFile(fileobj=io.BytesIO(content))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.file.read1(len(buffer))
        except (EOFError, OSError, zlib.error):
            return 0
        buffer[: len(data)] = data
        return len(data)


def _open(content: bytes) -> io.BufferedReader:
    return io.BufferedReader(_Unzipped(content) if content[:2] == b"\x1f\x8b" else io.BytesIO(content), 1 << 16)


def _next_line(stream: io.BufferedReader) -> bytes:
    """The next line that is not blank, without its end; empty at the end of the file."""
    while line := stream.readline():
        if line.strip():
            return line.rstrip(b"\r\n")
    return b""


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file, plain or gzipped, the version block first.

    The version block says which version follows and names the header fields:
    five in version 1, ten in version 2.  The last field is the length of the
    content.  Spaces inside the url are kept, as the other fields have none.

    Where a header is due and a line is none, because its length or date is no
    number or fields are missing, lines are skipped up to the next header, and
    that record tells how many bytes were.  A gzip file is read up to its first
    damaged byte.  Bytes skipped at the end of a file are not told.
    """
    stream, version, names = _open(content), 1, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    skipped = 0
    while line := _next_line(stream):
        fields = dict(zip(names, line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)))
        if line.startswith(b"filedesc:"):  # its own fields are those of the version that it declares
            found = re.search(rb" (\d{4,14}) \S+ (?:.* )?(\d+)$", line)
            fields = found and {"URL": line.split(b" ")[0].decode("utf-8", "replace"), "Archive-date": found[1].decode(), "Archive-length": found[2].decode()}
        if not fields or not HEADER_NUMBERS.fullmatch(f"{fields.get('Archive-date')} {fields.get('Archive-length')}"):
            skipped += len(line) + 1
            continue
        length = int(fields["Archive-length"])
        body = stream.read(length)
        if line.startswith(b"filedesc:"):
            about = body.decode("utf-8", "replace").splitlines()
            if len(about) > 1 and about[0][:1].isdecimal() and "Archive-length" in about[1]:
                version, names = int(about[0].split(" ", 1)[0]), about[1].split()
        yield ArcRecord(version, fields, body, len(body) < length, skipped)
        skipped = 0


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and payload; content that is not HTTP is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, end, payload = content.partition(b"\r\n\r\n")
    return head + end, payload


def http_field(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _number(text: str | None) -> int | None:
    """A whole number that fits a long, else nothing."""
    return int(text) if text and re.fullmatch(r"-?\d{1,18}", text, re.ASCII) else None


def warc_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out."""
    lines = [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block + b"\r\n\r\n"


def converted(record: ArcRecord, archive: str, number: int, key_field: str, with_content: bool = True) -> dict:
    """What the WARC record of an ARC record says and, ``with_content``, the record itself with its full payload.

    The identifier is derived from the capture's url, date, content and place,
    so converting an archive again gives the same one.  The 14-digit date
    becomes an ISO date, with the first month and day where it has none, the version block a ``warcinfo`` record, HTTP content
    a ``response`` and any other content a ``resource``.
    """
    url, date = record.fields["URL"], record.fields["Archive-date"]
    date += "00000101000000"[len(date) :]
    head, payload = split_http(record.content)
    kind = "warcinfo" if url.startswith("filedesc:") else "response" if head else "resource"
    found = {
        "record_id": f"<urn:uuid:{uuid.uuid5(NAMES, f'{archive} {number} {url} {date} {digest(record.content)}')}>",
        "record_type": kind,
        "uri": None if url == "-" or kind == "warcinfo" else url,
        "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "payload_digest": None if kind == "warcinfo" else digest(payload),
        "key": _number(http_field(head, key_field)),
        "head": head,
        "skipped": record.skipped,
    }
    if not with_content:
        return found
    block_type = {"warcinfo": "text/plain", "response": "application/http; msgtype=response"}.get(kind) or record.fields.get("Content-type")
    found["member"] = member(
        warc_record(
            [
                ("WARC-Type", kind),
                ("WARC-Record-ID", found["record_id"]),
                ("WARC-Date", found["date"]),
                ("WARC-Target-URI", found["uri"]),
                ("WARC-IP-Address", record.fields.get("IP-address") if kind == "response" else None),
                ("WARC-Payload-Digest", found["payload_digest"] and f"sha1:{found['payload_digest']}"),
                ("WARC-Block-Digest", f"sha1:{digest(record.content)}"),
                ("WARC-Truncated", "unspecified" if record.truncated else None),
                ("Content-Type", block_type),
            ],
            record.content,
        )
    )
    return found


CAPTURE = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "uri", "date", "payload_digest")]
    + [("key", pa.int64()), ("skipped", pa.int64()), ("head", pa.binary()), ("member", pa.binary())]
)


def _captures(archives: DataFrame, key_field: str, with_content: bool) -> DataFrame:
    columns = ["record_id", "record_type", "uri", "date", "payload_digest", "key", *(["head", "member"] if with_content else ["skipped"])]
    schema = pa.schema([CAPTURE.field(name) for name in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for number, record in enumerate(read_arc(content.as_py())):
                    row = converted(record, path.rsplit("/", 1)[-1], number, key_field, with_content)
                    rows.append({name: row[name] for name in schema.names})
                    size += len(row.get("member", b""))
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": "string", "int64": "long", "binary": "binary"}
    return archives.mapInArrow(run, ", ".join(f"{field.name} {kinds[str(field.type)]}" for field in schema))


def _revisits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the record of each capture whose payload another one stores by a revisit of that one."""
    for batch in batches:
        members = []
        for row in batch.to_pylist():
            first = row["original"]
            if first is None or first["record_id"] == row["record_id"]:
                members.append(row["member"])
                continue
            fields = [
                ("WARC-Type", "revisit"),
                ("WARC-Record-ID", row["record_id"]),
                ("WARC-Date", row["date"]),
                ("WARC-Target-URI", row["uri"]),
                ("WARC-Profile", REVISIT),
                ("WARC-Refers-To", first["record_id"]),
                ("WARC-Refers-To-Target-URI", first["uri"]),
                ("WARC-Refers-To-Date", first["date"]),
                ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                ("WARC-Truncated", "length"),
                ("Content-Type", "application/http; msgtype=response"),
            ]
            members.append(member(warc_record(fields, row["head"])))
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def convert_archives(spark: SparkSession, source: str, target: str, key_field: str = "X-Page-Id") -> int:
    """Convert the ARC files in folder ``source`` to WARC files in the new folder ``target``.

    Of HTTP captures with equal payloads the one with the largest key, a number
    in the HTTP header field ``key_field``, keeps it, captures without a key
    coming last; the others become revisits of it.  A record that ends before
    its declared length is kept and marked as truncated.  An archive is read as
    a whole by one task, so archives should stay well below a task's memory.

    Damaged stretches of an archive are skipped (:func:`read_arc`); returns how
    many bytes they have together.
    """
    archives = spark.read.format("binaryFile").load(source).select("path", "content")
    damage = Observation()
    every = _captures(archives, key_field, with_content=False).observe(damage, F.coalesce(F.sum("skipped"), F.lit(0)).alias("skipped"))
    seen = every.where("record_type = 'response'")
    originals = stored(
        seen.groupBy("payload_digest")
        .agg(F.max(F.struct("key", "record_id", "uri", "date")).alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
        .select("payload_digest", "original"),
        "originals",
    )
    records = _captures(archives, key_field, with_content=True).join(originals, "payload_digest", "left")
    write_archives(records.mapInArrow(_revisits, "member binary"), target)
    return damage.get["skipped"]


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of a WARC file."""
    stream = _open(content)
    while line := _next_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def capture_index(spark: SparkSession, path: str, key_field: str = "X-Page-Id") -> DataFrame:
    """Read WARC files back: one row per response or revisit, with length and digest of the full payload.

    Digests of stored payloads are computed from what was read.  Columns:
    ``key``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the key of the response that a revisit refers to), ``uri``
    and ``date``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in read_warc(content.as_py()):
                    kind = fields["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    head, payload = split_http(block)
                    stored_here = kind == "response"
                    rows.append(
                        {
                            "record_id": fields["warc-record-id"],
                            "key": _number(http_field(head, key_field)),
                            "payload_bytes": len(payload) if stored_here else None,
                            "payload_digest": digest(payload) if stored_here else fields["warc-payload-digest"].removeprefix("sha1:"),
                            "record_type": kind,
                            "original_id": fields.get("warc-refers-to"),
                            "uri": fields.get("warc-target-uri"),
                            "date": fields["warc-date"],
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = ("payload_digest", "record_type", "original_id", "uri", "date")
    schema = pa.schema([("record_id", pa.string()), ("key", pa.int64()), ("payload_bytes", pa.int64())] + [(n, pa.string()) for n in texts])
    archives = spark.read.format("binaryFile").load(path).select("content")
    columns = "record_id string, key long, payload_bytes long, " + ", ".join(f"{name} string" for name in texts)
    records = stored(archives.mapInArrow(run, columns), "captures")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return records.join(responses, "original_id", "left").select(
        "key", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "uri", "date"
    )
