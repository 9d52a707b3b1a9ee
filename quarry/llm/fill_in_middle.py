"""Fill-in-the-middle training texts: a span is moved to the end, so that a model learns to write between two parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import portions, slices
from quarry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# In UTF-8 bytes: a run of letters, any other ASCII character, or a longer character whole.
UNIT = r"[A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC2-\xF4][\x80-\xBF]+"
END = b"\xff"  # a byte that no UTF-8 text holds


def _lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by their ascending ``owners``."""
    ends = np.cumsum(np.bincount(owners, minlength=count))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def _cut(texts: pa.Array, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of texts that follow ``before`` other units, cut after ``low`` and ``high`` units."""
    marked = pc.replace_substring_regex(texts, pattern=f"({UNIT})", replacement=b"\\1" + END)
    units = pc.split_pattern(marked, pattern=END)  # with an empty unit at the end of each text
    parents = pc.list_parent_indices(units).to_numpy()
    starts = units.offsets.to_numpy()[:-1] - units.offsets[0].as_py()
    ordinals = np.arange(len(parents)) - starts[parents] + before[parents]
    roles = (ordinals >= low[parents]).astype(np.int8) + (ordinals >= high[parents])
    flat, found = units.flatten(), []
    for role in range(3):
        chosen = roles == role
        found.append(pc.binary_join(_lists(flat.filter(pa.array(chosen)), parents[chosen], len(texts)), b""))
    return found


def _groups(lengths: np.ndarray, size: int = 1 << 22) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``size`` bytes together."""
    block = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _transformed(batch: pa.RecordBatch, part_bytes: int) -> pa.RecordBatch:
    texts, form = batch.column("text"), batch.column("form")
    parts, owners = [], []
    for row, text in enumerate(texts):
        own = list(slices(text.as_py(), part_bytes)) or [b""]
        parts += own
        owners += [row] * len(own)
    parts, owners = pa.array(parts, pa.binary()), np.array(owners)
    counts = pc.count_substring_regex(parts, pattern=UNIT).to_numpy().astype(np.int64)
    n = np.bincount(owners, counts, batch.num_rows).astype(np.int64)
    draws = np.stack([batch.column(name).to_numpy() for name in ("first", "second")]) % (n + 1)
    low, high = draws.min(axis=0)[owners], draws.max(axis=0)[owners]
    totals = np.cumsum(counts) - counts
    before = totals - totals[np.searchsorted(owners, owners)]
    cut = [_cut(parts[at], before[at], low[at], high[at]) for at in _groups(pc.binary_length(parts).to_numpy())]
    prefix, middle, suffix = (
        pc.binary_join(_lists(pa.concat_arrays(pieces), owners, batch.num_rows), b"").cast(pa.string()) for pieces in zip(*cut)
    )
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    plain = pc.equal(form, "plain")
    nothing = pa.scalar(None, pa.int64())
    columns = {
        "id": batch.column("id"),
        "n": pa.array(n),
        "form": form,
        "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts.cast(pa.string()), pc.if_else(pc.equal(form, "psm"), psm, spm)),
    }
    return pa.RecordBatch.from_pydict(columns)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Move a random span of each text behind the rest, with marks that tell the parts.

    A text is cut between units: runs of the letters A-Z, and every other
    character.  Returns one row per input row: the id, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``.
    The forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; ``suffix_first_percent`` of the rest) and ``plain``, the text as it
    was: ``plain_percent`` of all, empty texts, and texts that hold a mark
    themselves.  A null text counts as an empty one.

    Everything is drawn from a hash of seed and id, so rows with one id are cut
    alike and a run that is repeated gives the same texts; a null id is hashed
    as an empty one.  Texts longer than ``part_bytes`` are worked on in parts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (third % 100 >= 100 - plain_percent), "plain")
        .when(fourth % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = docs.select(
        F.col(id_col).alias("id"), text.cast("binary").alias("text"), form.alias("form"), first.alias("first"), second.alias("second")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            yield _transformed(batch, part_bytes)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_fill_in_middle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of the training text and of the text restored from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
