"""Draws documents that resemble a target collection, by importance weights of hashed n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.texts import portions, slices
from quarry.sources.tables import read_table

# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def ngram_hashes(text: bytes | None, longest: int = 3) -> Iterator[tuple[int, list[int]]]:
    """CRC-32 of every run of one to ``longest`` words joined by single spaces, with the number of words.

    A longer run continues the checksum of the shorter one that it begins with,
    so no run is ever put together.  Long texts come in several slices.
    """
    carried: list[bytes] = []
    for part in slices(text or b""):
        new = part.translate(WORD_BYTES).split()
        words = carried + new
        hashes = list(map(crc32, words))
        found = hashes[len(carried) :]
        spaced = [b" " + word for word in words]
        for length in range(2, longest + 1):
            hashes = list(map(crc32, spaced[length - 1 :], hashes))
            # Runs that end in a word of the slice before were counted there.
            found += hashes[max(0, len(carried) - length + 1) :]
        yield len(new), found
        carried = words[max(0, len(words) - longest + 1) :]


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> DataFrame:
    """``bucket`` and ``count`` of all n-grams; each task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in portions(batches, "text"):
            for text in batch.column("text"):
                for _, hashes in ngram_hashes(text.as_py(), longest):
                    total.update((np.array(hashes, np.int64) % buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int32()), "count": pa.array(total.values(), pa.int64())})

    rows = texts.select(F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "bucket int, count long").groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, buckets: int, longest: int) -> list[int]:
    """How much likelier each bucket is in ``target`` than in ``docs``: log ratios in thousandths, rounded down.

    Every bucket counts once more than it occurs.  The driver receives two
    numbers per bucket, whatever the size of the tables.
    """
    counts = []
    for texts in (docs, target):
        found = dict(bucket_counts(texts, text_col, buckets, longest).collect())
        counts.append([found.get(bucket, 0) for bucket in range(buckets)])
    source, wanted = counts
    all_source, all_wanted = float(sum(source) + buckets), float(sum(wanted) + buckets)
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_wanted))) for s, t in zip(source, wanted)]


def importance_weights(docs: DataFrame, gains: list[int], id_col: str, text_col: str, longest: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` (n-grams) and ``weight`` (their summed gains) of every row."""

    def measured(text: bytes | None, table: np.ndarray) -> tuple[int, int, int]:
        words = features = weight = 0
        for more, hashes in ngram_hashes(text, longest):
            words, features = words + more, features + len(hashes)
            weight += int(table[np.array(hashes, np.int64) % len(table)].sum())
        return words, features, weight

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(gains, np.int64)
        for batch in portions(batches, "text"):
            found = [measured(text.as_py(), table) for text in batch.column("text")]
            columns = [batch.column("id"), *(pa.array(column, pa.int64()) for column in zip(*found))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def ranked_from_top(rows: DataFrame, score: str, tie: str, rows_per_run: int = 100_000) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ...) by falling ``score``, equal ones by ``tie``, without sorting all rows in one task.

    Rows are parted by ranges into runs, which are numbered separately and
    follow one another.
    """
    runs = 1 + rows.count() // rows_per_run
    parted = stored(
        rows.repartitionByRange(runs, F.desc(score), F.asc(tie)).withColumn("run", F.spark_partition_id()), "ranges"
    )
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("run").count().select("run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("run").orderBy(F.desc(score), F.asc(tie))
    return parted.withColumn("place", F.row_number().over(within)).join(starts, "run").select(
        *rows.columns, (F.col("start") + F.col("place")).alias("rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    buckets: int = 10_000,
    longest: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, in proportion to their resemblance to ``target``.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased.  All runs of up to ``longest`` words are
    hashed into ``buckets``, and a document's ``weight`` is the log ratio of
    their frequencies in ``target`` and ``docs``.  ``score`` adds noise with a
    Gumbel distribution, drawn from a hash of seed and id, so the highest scores
    are a random draw by weight.

    Returns one row per input row: the id, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is null for documents that are not drawn.
    Documents below ``min_words`` are never drawn.  A null text has no words;
    a null id is hashed as an empty one and comes first among equal scores.  Both
    tables may be empty: without a target, rare n-grams weigh most.
    """
    gains = bucket_gains(docs, target, text_col, buckets, longest)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = stored(
        importance_weights(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + noise), "weights"
    )
    long_enough = F.col("n_words") >= min_words
    drawn = weighed.where(long_enough).count() * percent // 100
    ranked = ranked_from_top(weighed.where(long_enough), "score", "id")
    rows = ranked.unionByName(weighed.where(~long_enough), allowMissingColumns=True)
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return rows.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and rank of every document when a twentieth is drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
