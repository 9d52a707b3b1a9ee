"""Benchmark decontamination: find test items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.texts import portions, slices
from quarry.sources.tables import read_table

# Bytes that words consist of: ASCII letters, lower-cased, digits, and all bytes of non-ASCII characters.
WORD_BYTES = np.zeros(256, np.uint8)
for _byte in (*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)):
    WORD_BYTES[_byte] = _byte
WORD_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")
TO_WORDS = bytes(int(byte) or 32 for byte in WORD_BYTES)
POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
BITMAP_BITS = 24
# Items of at most so many shingles are looked up by every shingle, without signatures.
SHORT = 8


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text; punctuation and white space separate them."""
    return text.translate(TO_WORDS).split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """A 64-bit hash of every word shingle of ``text`` in order, for the same words as :func:`words_of`."""
    codes = WORD_BYTES[np.frombuffer(text, np.uint8)]
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if len(lengths) < shingle_words:
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    words = _mixed(np.add.reduceat(codes[inside] * POWERS[place % len(POWERS)], starts))
    count = len(words) - shingle_words + 1
    total = np.zeros(count, np.uint64)
    for i in range(shingle_words):
        total = total * np.uint64(0x100000001B3) + words[i : i + count]
    return _mixed(total)


@dataclass
class ItemIndex:
    """Short test items by their shingles, and MinHash signatures of the others in partitions by shingle count.

    A partition holds the items of at most ``width`` shingles that do not fit
    the next smaller one.  Documents are searched in windows of twice that
    width, so an item and a window that contains it are of like size and share
    a minimum far more often than an item and a whole long document would.
    """

    shingle_words: int
    items: list[tuple[int, frozenset[bytes]]]
    factors: np.ndarray
    short: tuple[np.ndarray, np.ndarray]
    partitions: dict[int, tuple[np.ndarray, np.ndarray]]
    bitmap: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]], shingle_words: int, hashes: int) -> ItemIndex:
        factors = np.random.default_rng(7).integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
        items, found = [], {}
        short_keys, short_owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for item_id, text in rows:
            values = shingle_hashes(text, shingle_words)
            if len(values):
                if len(values) <= SHORT:
                    short_keys.append(values)
                    short_owners.append(np.full(len(values), len(items)))
                else:
                    width = 1 << (len(values) - 1).bit_length()
                    found.setdefault(width, []).append((len(items), (values[:, None] * factors).min(axis=0)))
                words = words_of(text)
                items.append((item_id, frozenset(_shingles(words, shingle_words))))
        bitmap = np.zeros(1 << BITMAP_BITS, bool)
        keys = np.concatenate(short_keys)
        order = np.argsort(keys, kind="stable")
        short = keys[order], np.concatenate(short_owners)[order]
        bitmap[keys >> np.uint64(64 - BITMAP_BITS)] = True
        partitions = {}
        for width, entries in sorted(found.items()):
            # The number of the hash function is folded in, so that minimums of different functions do not meet.
            minimums = np.stack([signature for _, signature in entries]) + np.arange(hashes, dtype=np.uint64)
            keys, owners = minimums.reshape(-1), np.repeat([index for index, _ in entries], hashes)
            order = np.argsort(keys, kind="stable")
            partitions[width] = keys[order], owners[order]
            bitmap[keys >> np.uint64(64 - BITMAP_BITS)] = True
        return cls(shingle_words, items, factors, short, partitions, bitmap)

    def _owners(self, hashes: np.ndarray, entries: tuple[np.ndarray, np.ndarray]) -> set[int]:
        """Indexes of the items that have one of ``hashes`` among the sorted ``entries``."""
        seen, (keys, owners) = np.unique(hashes[self.bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]]), entries
        found: set[int] = set()
        for low, high in zip(np.searchsorted(keys, seen), np.searchsorted(keys, seen, "right")):
            found.update(owners[low:high].tolist())
        return found

    def candidates(self, text: bytes) -> set[int]:
        """Indexes of the short items that share a shingle with ``text``, and of others that share a minimum with a window."""
        values = shingle_hashes(text, self.shingle_words)
        found = self._owners(values, self.short) if len(self.short[0]) else set()
        if not len(values) or not self.partitions:
            return found
        width = min(self.partitions)
        starts = np.arange(0, len(values), width)
        blocks = np.stack([np.minimum.reduceat(values * factor, starts) for factor in self.factors], axis=1)
        blocks += np.arange(len(self.factors), dtype=np.uint64)
        while True:
            if width in self.partitions:
                windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
                found |= self._owners(windows, self.partitions[width])
            if width >= max(self.partitions):
                return found
            width *= 2
            blocks = np.minimum.reduceat(blocks, np.arange(0, len(blocks), 2), axis=0)

    def matches(self, text: bytes, min_containment: float) -> Iterator[tuple[int, float]]:
        """Items of whose distinct shingles ``text`` holds at least the share ``min_containment``."""
        overlap = 16 * max(self.partitions, default=SHORT) * self.shingle_words
        found, before = set(), b""
        for part in slices(text):
            found |= self.candidates(before + part)
            before = part[-overlap:]
        if not found:
            return
        wanted = frozenset().union(*(self.items[index][1] for index in found))
        held, carried = set(), []
        for part in slices(text):
            words = carried + words_of(part)
            held |= wanted.intersection(_shingles(words, self.shingle_words))
            carried = words[max(0, len(words) - self.shingle_words + 1) :]
        for index in sorted(found):
            item_id, shingles = self.items[index]
            share = len(shingles & held) / len(shingles)
            if share >= min_containment:
                yield item_id, share


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[i:] for i in range(size))))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.8,
    hashes: int = 48,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Test items that documents contain: ``doc_id``, ``item_id`` and ``containment``, one row per pair.

    Containment is the share of an item's distinct word shingles that occur in
    the document, compared as text; case and punctuation do not count.
    Items of at most eight shingles are compared with every document that has
    one of these, so none is missed.  For longer ones candidates come from
    MinHash signatures: an item inside a document shares none of 48 minimums
    with the windows around it in fewer than one case in ten thousand.

    Null and empty texts, null ids and items with fewer words than a shingle
    match nothing.  The test items are taken in blocks of at most about
    ``block_bytes`` of text, and each block is compared with all documents in
    one pass, so what is sent to the tasks does not grow with the benchmark.
    Repeated rows are judged one by one.
    """
    items = stored(
        benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
        .where("item is not null and text is not null"),
        "items",
    )
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "id is not null and text is not null"
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, containment double"

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, "text"):
                found = [
                    (doc_id, item, share)
                    for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                    for item, share in index.matches(text, min_containment)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["id", "item", "containment"])

        return run

    matches = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).select("item", "text")
        index = ItemIndex.build([(row.item, bytes(row.text)) for row in part.collect()], shingle_words, hashes)
        found = rows.mapInArrow(search(index), schema)
        matches = found if matches is None else matches.unionByName(found)
    return matches.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Documents that contain no test item, with their columns as they are; rows with a null id stay."""
    found = stored(benchmark_matches(docs, benchmark, id_col, **options).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def benchmark_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
