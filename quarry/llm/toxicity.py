"""Toxicity scores of documents from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.texts import portions, slices
from quarry.sources.tables import read_table

TERM_BYTES = 5
BUCKET_BITS = 20
# Everything but ASCII letters, digits and the bytes of non-ASCII characters becomes a space; A-Z become a-z.
TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32 for b in range(256))


def term_buckets(text: bytes) -> np.ndarray:
    """Hash buckets of every term in a text: five bytes of one word, its edges shown as spaces."""
    words = np.frombuffer(b" " + b" ".join(text.translate(TO_TERMS).split()) + b" ", np.uint8)
    if len(words) < TERM_BYTES:
        return np.zeros(0, np.int64)
    count = len(words) - TERM_BYTES + 1
    codes, inner = np.zeros(count, np.uint64), np.ones(count, bool)
    for i in range(TERM_BYTES):
        part = words[i : i + count]
        codes = (codes << np.uint64(8)) | part
        if 0 < i < TERM_BYTES - 1:
            inner &= part != 32
    return ((codes[inner] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """Logistic model with a weight for each term and, as a product of factors, for each pair of terms.

    ``slot`` gives each hash bucket its term's number, 0 for buckets that are
    not used.  Number 0 is present in every text and holds the bias.
    """

    slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def terms(self, text: bytes | None) -> np.ndarray:
        """Numbers of the distinct terms of a text, always with the bias."""
        found = [np.zeros(1, np.int64)]
        for part in slices(text or b""):
            used = self.slot[term_buckets(part)]
            found.append(np.unique(used[used > 0]))
        return np.unique(np.concatenate(found))

    def scores(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities of the texts whose terms begin at ``starts`` in ``terms``."""
        return self._forward(terms, starts)[0]

    def _forward(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.factors[terms]
        sums = np.add.reduceat(own, starts)
        pairs = (sums**2 - np.add.reduceat(own**2, starts)).sum(axis=1) / 2
        logits = np.add.reduceat(self.weights[terms], starts) + pairs
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), sums

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Minimise log loss by AdaGrad over small batches, in an order that the seed fixes."""
        random = np.random.default_rng(42)
        seen_w, seen_v = np.full_like(self.weights, 1e-6), np.full_like(self.factors, 1e-6)
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                lengths = np.array([len(texts[i]) for i in batch])
                terms = np.concatenate([texts[i] for i in batch])
                starts = np.cumsum(lengths) - lengths
                scores, sums = self._forward(terms, starts)
                error = np.repeat((scores - labels[batch]) / len(batch), lengths)
                used, place = np.unique(terms, return_inverse=True)
                grad_w = np.bincount(place, error) + decay * self.weights[used]
                grad_v = decay * self.factors[used]
                np.add.at(grad_v, place, error[:, None] * (np.repeat(sums, lengths, axis=0) - self.factors[terms]))
                seen_w[used] += grad_w**2
                seen_v[used] += grad_v**2
                self.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
                self.factors[used] -= rate * grad_v / np.sqrt(seen_v[used])


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept from training: one id in five, by the CRC-32 of its decimal text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each hash bucket occurs, counted per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in portions(batches, "text"):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found = [np.unique(term_buckets(part)) for part in slices(text)]
                if found:
                    counts[toxic][np.unique(np.concatenate(found))] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": used, "other": counts[0][used], "toxic": counts[1][used]})

    found = sample.select("toxic", "text").mapInArrow(run, "bucket long, other long, toxic long")
    return found.groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    terms: int = 2_048,
    factors: int = 8,
    epochs: int = 12,
) -> FactorizationMachine:
    """Learn from at most ``sample_rows`` labelled documents that are not held out, chosen by a hash of their id.

    The ``terms`` buckets whose presence tells most about the label (by the
    likelihood ratio) become features.  Rows with a null id or label are left
    out; a document with several labels counts as toxic if one says so.
    Without labelled documents every score is one half.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out("id"))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    # At most sample_rows rows of two numbers, so broadcasting them is safe at any table size.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("id", "toxic", "text"), "labelled")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    model = FactorizationMachine(np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(1), np.zeros((1, factors)))
    if not total:
        return model

    def gain(part: Column, share: Column, among: int) -> Column:
        return F.when((part > 0) & (among > 0), part * F.log(part / (share * max(among, 1)))).otherwise(0.0)

    share = (F.col("toxic") + F.col("other")) / total
    told = gain(F.col("toxic"), share, toxic) + gain(F.col("other"), share, total - toxic)
    told += gain(toxic - F.col("toxic"), 1 - share, toxic) + gain(total - toxic - F.col("other"), 1 - share, total - toxic)
    best = _term_counts(sample).where("toxic + other > 1").orderBy(told.desc(), "bucket").limit(terms).select("bucket").collect()
    model.slot[[row.bucket for row in best]] = np.arange(1, len(best) + 1)
    random = np.random.default_rng(42)
    model.weights = np.zeros(len(best) + 1)
    model.factors = random.normal(0, 0.01, (len(best) + 1, factors))
    model.weights[0] = np.log((toxic + 0.5) / (total - toxic + 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = [model.terms(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), pa.array(found)], ["id", "toxic", "terms"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(run, f"id {kind}, toxic int, terms array<long>").toArrow().sort_by("id")
    model.fit([np.array(row) for row in rows.column("terms").to_pylist()], rows.column("toxic").to_numpy(), epochs)
    return model


def toxicity_scores(
    docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from one half on) of every row's whole text.

    Null and empty texts get the score of a text without any known term.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            terms = [model.terms(text) for text in batch.column("text").to_pylist()]
            lengths = np.array([len(found) for found in terms])
            scores = model.scores(np.concatenate(terms), np.cumsum(lengths) - lengths)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    scored = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that the model does not call toxic, with their columns as they are; rows with a null id stay."""
    model = fit_toxicity(docs, labels, id_col, text_col)
    rejected = toxicity_scores(docs, model, id_col, text_col).where("predicted = 1").select(id_col).distinct()
    return docs.join(stored(rejected, "toxic"), id_col, "left_anti").select(docs.columns)


def document_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
