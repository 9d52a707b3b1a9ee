"""Shards, archives and tool calls."""

import gzip
import json
import zlib
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.archives import member, write_archives
from quarry.llm.hash_tree import Place, assign_shards, even_tree, shard_of
from quarry.llm.legacy_archive import capture_index, convert_archives, digest, read_arc, read_warc
from quarry.llm.tool_calls import canonical_json, dependency_depths, linked_calls, schema_errors
from quarry.session import fresh_dir


def test_shards_are_numbered_without_gaps(spark):
    rows = [(i, "é" * (i % 7), 0) for i in range(3000)] + [(5000, None, 0), (5001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, even_tree(16), rows_per_run=50).collect()
    assert len(got) == len(rows)
    for shard, count in Counter(r.shard for r in got).items():
        assert 120 < count < 260 and sorted(r.slot for r in got if r.shard == shard) == list(range(count))
    texts = {i: (text or "").encode() for i, text, _ in rows}
    assert all(r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in got)
    moved = [r for r in got if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {16} and 100 < len(moved) < 260
    assert assign_shards(docs.where("false"), even_tree(4)).count() == 0


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = even_tree(8)
    heavier = [Place(p.shard, p.region, p.rack, 3.0 if p.shard == 5 else 1.0) for p in tree]
    rows = spark.range(4000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    regions = {p.shard: p.region for p in tree}
    racks = {p.shard: p.rack for p in tree}
    moved = [(a, b) for a, b in rows if a != b]
    assert moved and all(regions[b] == 1 for _, b in moved)
    assert all(racks[b] == racks[5] for a, b in moved if regions[a] == 1)
    assert all(b == 5 for a, b in moved if racks[a] == racks[5])


def arc(version, records):
    names = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "")
    about = f"{version} 0 test\n{names}Archive-length\n".encode()
    more = " 200 - - 0 f" if version == 2 else ""
    out = [f"filedesc://t.arc 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about + b"\n"]
    return out + [f"{url} 192.0.2.1 20010203040506 text/html{more} {len(body)}\n".encode() + body + b"\n" for url, body in records]


def page(key, payload):
    return f"HTTP/1.0 200 OK\r\nX-Page-Id: {key}\r\n\r\n".encode() + payload


def test_both_versions_are_parsed():
    for version in (1, 2):
        data = b"".join(arc(version, [("http://a/ b", b"x\n\ny"), ("dns:a", b"")]))
        for content in (data, gzip.compress(data)):
            first, a, b = read_arc(content)
            assert first.fields["URL"] == "filedesc://t.arc" and a.version == version and not a.truncated
            assert (a.fields["URL"], a.content, b.content) == ("http://a/ b", b"x\n\ny", b"")
    assert list(read_arc(arc(1, [])[0] + b"http://a 1 2001 t 99\nabc"))[-1].truncated


def test_archives_are_converted_and_read_back(spark):
    # The payload with the text of a WARC header is made up to mislead a parser that ignores lengths.
    payloads = {1: b"same", 2: b"same", 3: b"", 4: "WARC/1.1\r\n\r\né".encode(), 5: b"same", 6: b""}
    legacy, target = fresh_dir(spark, "t-arc"), fresh_dir(spark, "t-warc")
    records = [record for keys in ((1, 2, 3), (4, 5, 6)) for record in arc(1, [(f"http://h/{k}", page(k, payloads[k])) for k in keys])]
    write_archives(spark.createDataFrame([(member(r),) for r in records], "m binary").coalesce(1), legacy)
    convert_archives(spark, legacy, target)
    got = {r.key: r for r in capture_index(spark, target).collect()}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in got.items()} == {k: (len(p), digest(p)) for k, p in payloads.items()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 3: ("revisit", 6), 4: ("response", None), 5: ("response", None), 6: ("response", None)
    }
    assert got[1].date == "2001-02-03T04:05:06Z" and got[1].uri == "http://h/1"
    files = spark.read.format("binaryFile").load(target).collect()
    kinds = Counter(fields["warc-type"] for f in files for fields, _ in read_warc(bytes(f.content)))
    assert kinds == {"warcinfo": 2, "response": 3, "revisit": 3}


def test_long_records_are_whole_gzip_files():
    for size in (0, 100, (1 << 24) + 5):
        assert gzip.decompress(member(b"a" * size) + b"\0") == b"a" * size


SCHEMA = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 0}, "of": {"type": "string"}}, "required": ["n"]}


def test_schema_and_canonical_json():
    assert canonical_json({"b": [1.0, "é\n"], "a": None}) == '{"a":null,"b":[1,"é\\n"]}'
    assert not list(schema_errors({"n": 2.0, "of": {"$result": "x"}}, SCHEMA))
    assert len(list(schema_errors({"n": -1, "of": 5}, SCHEMA))) == 2 and list(schema_errors({}, SCHEMA)) and list(schema_errors([], SCHEMA))


def test_calls_are_linked_and_ordered(spark):
    # Made-up calls: a chain, a cycle, a broken reference, a repeated identifier and odd arguments.
    need = lambda call: json.dumps({"of": {"$result": call}, "n": 1})
    calls = [
        (1, 5, "c", "f", need("b")), (1, 3, "b", "f", need("a")), (1, 1, "a", "f", '{"n": 1}'), (1, 9, "a", "f", '{"n": 2}'),
        (1, 9, "a", "f", '{"n": 2}'), (1, 3, "b", "f", need("a")),
        (2, 1, "x", "f", need("y")), (2, 2, "y", "f", need("x")), (2, 3, "z", "f", need("gone")), (2, 4, "q", "g", "{"),
        (2, 5, "r", None, None), (None, 1, "n", "f", "{}"), (3, 1, None, "f", "{}"),
    ]
    results = [(1, 2, "a", "one"), (1, 4, "b", None), (1, 6, "c", "é"), (4, 1, "lost", "text"), (1, 8, "a", "late")]
    got = linked_calls(
        spark.createDataFrame(calls, "conversation long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conversation long, turn long, call_id string, content string"),
        {"f": SCHEMA},
    )
    found = got.collect()
    repeated = [r for r in found if "identifier used twice" in r.errors]
    assert sorted((r.conversation, r.call_id, r.turn or 0, r.depth, r.valid, r.json) for r in repeated) == [
        (1, "a", 0, None, False, '{"arguments":null,"call_id":"a","content":"late","name":null}'),
        (1, "a", 9, None, False, '{"arguments":{"n":2},"call_id":"a","content":null,"name":"f"}'),
    ]
    rows = {(r.conversation, r.call_id): r for r in found if r not in repeated}
    assert len(rows) == 9 and len(found) == 11
    assert [rows[1, c].depth for c in "abc"] == [0, 1, 2] and all(rows[1, c].valid for c in "abc")
    assert rows[1, "a"].json == '{"arguments":{"n":1},"call_id":"a","content":"one","name":"f"}'
    assert rows[2, "x"].depth is None and "depends on itself" in rows[2, "y"].errors
    assert "refers to an unknown call" in rows[2, "z"].errors and "arguments: not JSON" in rows[2, "q"].errors
    assert rows[4, "lost"].errors == ["result without a call"] and not rows[2, "r"].valid
    assert got.where("false").count() == 0


def test_depths_do_not_depend_on_the_conversation_s_size(spark):
    edges = [(1, f"c{i + 1}", f"c{i}") for i in range(4)] + [(1, "c4", "c0"), (1, "c4", "c0"), (2, "x", "y"), (2, "y", "x"), (2, "z", "x"), (2, "w", "v")]
    needs = spark.createDataFrame(edges, "conversation long, call_id string, needed string")
    want = {(1, f"c{i}"): i for i in range(1, 5)} | {(2, "x"): None, (2, "y"): None, (2, "z"): None, (2, "w"): 1}
    for most_edges in (100, 5, 0):
        rows = dependency_depths(needs, most_edges).collect()
        assert len(rows) == len(want) and {(r.conversation, r.call_id): r.depth for r in rows} == want


def test_damaged_archives_are_read_as_far_as_possible(spark):
    # The damage is made up for the test.
    version, good, later = arc(1, [("http://a/1", page(1, b"one")), ("http://a/-2", page(-2, b"two"))])
    bad = [b"http://a/3 192.0.2.1 20010203040506 text/html\n", b"http://a/4 192.0.2.1 date text/html 3\nabc\n", b"\xff\xfe 1\n"]
    content = version + b"".join(bad) + good + later
    records = list(read_arc(content))
    assert [r.fields["URL"] for r in records[1:]] == ["http://a/1", "http://a/-2"]
    assert records[1].skipped == len(b"".join(bad)) and records[2].skipped == 0
    packed = gzip.compress(version + good) + gzip.compress(later)
    assert len(list(read_arc(packed[:-30]))) >= 2 and list(read_arc(packed[:3])) == []

    legacy, target = fresh_dir(spark, "t-arc"), fresh_dir(spark, "t-warc")
    short_date = b"http://a/5 192.0.2.1 2001 text/html %d\n" % len(page(5, b"five")) + page(5, b"five")
    write_archives(spark.createDataFrame([(member(content + short_date),), (member(b"no archive at all"),)], "m binary"), legacy)
    assert convert_archives(spark, legacy, target) == len(b"".join(bad))
    got = {r.key: r for r in capture_index(spark, target).collect()}
    assert got.keys() == {1, -2, 5} and got[5].date == "2001-01-01T00:00:00Z"


def test_broken_surrogates_stay_escapes(spark):
    lone = '{"x":"\\ud800","\\udfff":{"$result":"\\ud801"},"pair":"\\ud83d\\ude00"}'
    assert canonical_json(json.loads(lone)) == '{"pair":"😀","x":"\\ud800","\\udfff":{"$result":"\\ud801"}}'
    calls = spark.createDataFrame([(1, 1, "a", "t", lone)], "conversation long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "done")], "conversation long, turn long, call_id string, content string")
    found = linked_calls(calls, results, {"t": {"type": "object", "properties": {}, "additionalProperties": False}}).first()
    assert "refers to an unknown call" in found.errors and json.loads(found.json)["arguments"] == json.loads(lone)
