"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, join_roots
from quarry.llm.stored import stored
from quarry.llm.texts import portions, slices
from quarry.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BITS = 64
LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first.

    Eight one-byte counters share a word; rows of 255 hashes cannot overflow them.
    """
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.reshape(-1)[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        packed = ((rows >> np.uint64(bit)) & LOW_BIT_OF_BYTES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = packed.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: each bit is the majority over all its word shingles.

    Words are runs of bytes that are not ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle has one shingle, its
    whole word sequence; a text without words, or null, has fingerprint 0.
    """
    counts, total, carried = np.zeros(BITS, np.int64), 0, []
    for part in slices(text or b""):
        words = carried + WORD.findall(part.lower())
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
        counts += _bit_counts(np.array(hashes, np.uint64))
        total += len(hashes)
        carried = words[max(0, len(words) - shingle_words + 1) :]
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), 42)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), signed], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


class _Trie:
    """Binary trie over sorted distinct fingerprints; a node is a range of them.

    ``zeros[d][i]`` counts the fingerprints before ``i`` whose bit ``d`` (from
    the top) is 0, which gives the split of any node without a search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.zeros = np.zeros((BITS, len(keys) + 1), np.int32)
        for depth in range(BITS):
            np.cumsum((keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0, out=self.zeros[depth, 1:])

    def split(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return low + self.zeros[depth][high] - self.zeros[depth][low]


def close_pairs(
    left: np.ndarray, right: np.ndarray, max_bits: int, same: bool, limit: int = 1 << 19, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``max_bits`` bits.

    Both arrays are sorted and distinct.  Two binary tries are walked together
    from their roots: each pair of nodes carries the number of bits in which
    its prefixes differ, and a pair is dropped as soon as that exceeds
    ``max_bits``, or if it lies in the first ``equal_bits``.  With ``same`` the arrays are one set and each pair comes
    once.  At most ``limit`` node pairs are expanded at a time.
    """
    if not len(left) or not len(right):
        return
    a = _Trie(left)
    b = a if same else _Trie(right)
    root = [np.zeros(1, np.int32), np.full(1, len(left), np.int32), np.zeros(1, np.int32), np.full(1, len(right), np.int32)]
    stack = [(0, *root, np.zeros(1, np.int8))]
    while stack:
        depth, a0, a1, b0, b1, bits = stack.pop()
        if len(a0) > limit:
            half = len(a0) // 2
            stack += [(depth, *(x[part] for x in (a0, a1, b0, b1, bits))) for part in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            apart = left[i] ^ right[j]
            near = (np.bitwise_count(apart) <= max_bits) & (apart <= np.uint64((1 << BITS - equal_bits) - 1))
            if same:
                near &= i < j
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        am, bm = a.split(depth, a0, a1), b.split(depth, b0, b1)
        # A node paired with itself yields its mixed children once.
        itself = (a0 == b0) & (a1 == b1) if same else np.zeros(len(a0), bool)
        children = []
        for x0, x1, y0, y1, more in ((a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)):
            keep = (x0 < x1) & (y0 < y1) & (bits + more <= (max_bits if depth >= equal_bits else 0))
            if more and x0 is am:
                keep &= ~itself
            children.append((x0[keep], x1[keep], y0[keep], y1[keep], bits[keep] + np.int8(more)))
        stack.append((depth + 1, *(np.concatenate(parts) for parts in zip(*children))))


def _turned(keys: np.ndarray, bits: int) -> np.ndarray:
    """Fingerprints with their first ``bits`` moved to the end."""
    return keys << np.uint64(bits) | keys >> np.uint64(BITS - bits) if bits % BITS else keys


def _link_group(max_bits: int, width: int):
    """In one group: each linked fingerprint with the smallest one it is connected to there."""

    def run(table: pa.Table) -> pa.Table:
        shift = table.column("block")[0].as_py() * width
        keys = _turned(table.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64), shift)
        side = table.column("side").to_numpy()
        same = bool((side == 2).all())
        left = np.sort(keys[side != 1])
        right = left if same else np.sort(keys[side == 1])
        nodes, offset = (left, 0) if same else (np.concatenate([left, right]), len(left))
        roots = np.arange(len(nodes))
        for i, j in close_pairs(left, right, max_bits, same, equal_bits=width):
            roots = join_roots(roots, i.astype(np.int64), j.astype(np.int64) + offset)
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        nodes = _turned(nodes, BITS - shift).view(np.int64)
        return pa.table({"a": nodes[linked], "b": nodes[roots[linked]]})

    return run


def _bits_from(name: str, start: int, count: int) -> Column:
    """``count`` bits of a long column from bit ``start`` (0 is the highest)."""
    return F.shiftrightunsigned(F.shiftleft(name, start), BITS - count) if count else F.lit(0).cast("long")


def close_fingerprints(distinct: DataFrame, max_bits: int = 3, group_size: int = 1 << 15) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one long column ``fingerprint`` without repeats.  Of
    ``max_bits + 1`` blocks of bits, two linked fingerprints share at least one
    whole block.  So each fingerprint is sent once for every block, to the group
    that begins with the same bits when that block is moved to the front, and a
    trie is walked in each group for pairs with that block in common.  A group
    holds about ``group_size``; one that is larger, because many fingerprints
    are alike there, is cut into chunks, and every two chunks meet in a task of
    their own.
    """
    width = BITS // (max_bits + 1)
    depth = min(width, max(0, math.ceil(math.log2(max(1, distinct.count()) / group_size))))
    prefixes = F.array(
        *[
            F.struct(F.lit(block).alias("block"), _bits_from("fingerprint", block * width, depth).alias("prefix"))
            for block in range(max_bits + 1)
        ]
    )
    rows = distinct.select("fingerprint", F.inline(prefixes))
    key = ["block", "prefix"]
    crowded = stored(
        rows.groupBy(*key).count().where(F.col("count") > group_size).select(*key, F.ceil(F.col("count") / group_size).cast("int").alias("chunks")),
        "crowded",
    )
    chunked = (
        rows.join(crowded, key, "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
    )
    pairs = chunked.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")).select(
        *key,
        "fingerprint",
        F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"),
        F.when(F.col("chunk") == F.col("other"), 2).when(F.col("chunk") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    return pairs.groupBy(*key, "low", "high").applyInArrow(_link_group(max_bits, width), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by few differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id that can be reached over
    links of at most ``max_bits`` bits, the row's own included.  Equal
    fingerprints, which all null and wordless texts share, are linked.  Rows
    with a null id get a component but never name one; it is null if none of
    its rows has an id.  Only the id and text columns are read.

    Every fingerprint is compared once, however many documents share it.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    components = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    # Components are named by a fingerprint; their documents' smallest id names them from here on.
    members = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Columns and their order stay.  Rows with a null id stay, as nothing tells
    them apart; of rows that repeat an id, one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where(f"`{id_col}` <> component_id").select(id_col).distinct()
    kept = docs.join(dropped, id_col, "left_anti")
    repeated = stored(docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col), "repeated")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once).select(docs.columns)


def simhash_near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
