"""Token counts of whole texts, where most words count as one token without being encoded."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import SPACE, UnitNumbers, Vocabulary, model_path, read_model, sums_by_text
from quarry.llm.texts import portions
from quarry.sources.tables import read_table


def whole_tokens(model: bytes) -> frozenset[str]:
    """Vocabulary strings that begin with a space and are proved to encode alone as one token.

    Being in the vocabulary is not enough: the merges that lead to a piece can
    lose to others on the way.  Each string is encoded once to see.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = Vocabulary.of(model)
    texts = [piece.replace(SPACE, " ") for piece in vocabulary.ids if piece.startswith(SPACE) and len(piece) > 1]
    encoded = processor.encode([text[1:] for text in texts], num_threads=1)
    return frozenset(text for text, ids in zip(texts, encoded) if len(ids) == 1)


class TokenCounter:
    """Counts tokens word by word; words that are not whole tokens are merged once and remembered."""

    def __init__(self, model: bytes, whole: frozenset[str], remembered: int = 1 << 20):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole, self.remembered = sorted(whole), remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers = UnitNumbers((unit, number) for number, unit in enumerate(self.whole))
        self.lengths = np.ones(len(self.whole), np.int64)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.numbers) > self.remembered:
            self._forget()
        numbers, counts = self.numbers.of_texts([text.replace(SPACE, " ") for text in texts])
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.lengths)))[::-1]
        # The library puts a space in front, which is the unit's own first one or, before a line break, a token too many.
        encoded = self.processor.encode([unit.removeprefix(" ") for unit in new], num_threads=1)
        merged = [len(ids) - (unit[0] != " ") or 1 for unit, ids in zip(new, encoded)]  # a space alone is one token
        self.lengths = np.concatenate([self.lengths, np.array(merged, np.int64)])
        return sums_by_text(self.lengths[numbers], counts)


def token_counts(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row's text.

    ``model`` is the path of a merge-type SentencePiece model.  Counts equal
    what the library gives for the whole text without begin or end tokens;
    strings such as ``<s>`` inside a text are ordinary text.  A null text
    counts as an empty one, with no bytes and no tokens.
    """
    proto = read_model(model)
    whole = whole_tokens(proto)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(proto, whole)
        for batch in portions(batches, "text", 1 << 22):
            counts = pa.array(counter.counts(batch.column("text").to_pylist()))
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, counts], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with the model that ``TOKENIZER_DIR`` holds."""
    return token_counts(read_table(spark, data_dir, "documents"), model_path(None))
