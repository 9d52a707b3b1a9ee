"""SentencePiece encoding with seeded merge-dropout, and lossless decoding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from quarry.llm.pieces import SPACE, UnitNumbers, Vocabulary, model_path, read_model, sums_by_text
from quarry.llm.texts import portions
from quarry.sources.tables import read_table

NEVER = np.iinfo(np.int32).max
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Longer units, such as text without spaces, are merged one by one with a heap.
LONG = 32
# Units that are segmented at once.
PART = 50_000


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hash of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class DropoutEncoder:
    """Encodes text by the merges of a vocabulary, skipping each candidate merge with probability ``rate``.

    Merges come from an agenda, best score first and leftmost on ties.  Whether
    one is skipped is decided by a hash of the seed, the text's own key, the
    word's position and the number of merges tried before in the word, so
    every occurrence of a word is drawn anew and a run can be repeated exactly.
    Only the model's own segmentation is remembered, for occurrences that skip
    nothing.  With ``rate`` 0 that is the result everywhere.
    """

    def __init__(self, model: bytes, rate: float, seed: int, remembered: int = 1 << 18):
        vocabulary = Vocabulary.of(model)
        # A space stands for the piece's space mark; a mark in a text is then a character like any other.
        self.ids = {piece.replace(SPACE, " "): i for piece, i in vocabulary.ids.items()}
        self.byte_ids, self.bytes_of = vocabulary.byte_ids, vocabulary.bytes_of
        self.skip_below, self.seed = int(rate * 2**32), seed
        self.remembered = remembered
        scores = np.array([vocabulary.scores.get(piece, 0.0) for piece in vocabulary.pieces])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        halves = {
            (self.ids[piece[:cut]] << 32 | self.ids[piece[cut:]]): i
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        }
        self.pairs = np.array(sorted(halves), np.int64)
        self.merged = np.array([halves[pair] for pair in self.pairs.tolist()], np.int32)
        self.symbol = np.full(0x110000, -1, np.int32)
        self.symbol[:128] = self.byte_ids[:128]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.units = UnitNumbers(), []
        self.starts, self.lengths, self.merges = (np.zeros(0, np.int64) for _ in range(3))
        self.tokens = np.zeros(0, np.int32)

    def _skips(self, keys: np.ndarray, tried: Sequence[int]) -> np.ndarray:
        """Whether the units with these keys skip the merge that comes after ``tried`` others."""
        return _mixed(keys + np.asarray(tried, np.uint64) * GOLDEN) >> np.uint64(32) < self.skip_below

    def _skips_in_turn(self, key: int) -> Iterator[bool]:
        """The same for one unit, merge after merge."""
        for start in count(0, 256):
            yield from self._skips(np.array([key], np.uint64), range(start, start + 256)).tolist()

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece that each pair of neighbours merges to, and its rank: ``NEVER`` if there is none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merged = self.merged[at]
        return merged, np.where((self.pairs[at] == pair) & (right >= 0), self.rank[merged], NEVER)

    def segment(self, units: list[str], keys: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all ``units`` in a row, the order in which the units come, and how many each has.

        Without ``keys`` no merge is skipped.
        """
        sizes = np.array([len(unit) for unit in units])
        symbols = self.symbol[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(sizes)
        unknown = np.concatenate([[0], np.cumsum(symbols < 0)])
        apart = (sizes > LONG) | (unknown[ends] > unknown[ends - sizes])
        lengths = np.zeros(len(units), np.int64)
        order, found = [], []
        for i in np.flatnonzero(apart).tolist():
            found.append(np.array(self._segment_one(units[i], None if keys is None else keys[i]), np.int32))
            lengths[i] = len(found[-1])
            order.append([i])
        # Units of like length share a narrow table.
        rows = np.flatnonzero(~apart)
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        every_key = None if keys is None else np.array(keys, np.uint64)
        for start in range(0, len(rows), 8192):
            part = rows[start : start + 8192]
            columns = np.arange(sizes[part[-1]])
            place = np.minimum((ends - sizes)[part][:, None] + columns, len(symbols) - 1)
            part_keys = None if keys is None else every_key[part]
            grid = self._merge_rows(np.where(columns < sizes[part][:, None], symbols[place], -1), part_keys)
            lengths[part] = (grid >= 0).sum(axis=1)
            found.append(grid[grid >= 0])
            order.append(part)
        return np.concatenate(found), np.concatenate(order), lengths

    def _merge_rows(self, grid: np.ndarray, keys: np.ndarray | None) -> np.ndarray:
        """Take the best candidate of every row of symbols at once until no row has one; -1 fills the rows up."""
        result = np.full_like(grid, -1)
        rows = np.arange(len(grid))
        merged, rank = self._candidates(grid, np.pad(grid[:, 1:], ((0, 0), (0, 1)), constant_values=-1))
        columns = np.arange(grid.shape[1])
        for tried in count():
            if not len(rows):
                return result
            every = np.arange(len(rows))
            at = rank.argmin(axis=1)
            open_ = rank[every, at] != NEVER
            if not open_.all():
                result[rows[~open_]] = grid[~open_]
                rows, grid, merged, rank, at = (x[open_] for x in (rows, grid, merged, rank, at))
                keys = None if keys is None else keys[open_]
                every = np.arange(len(rows))
            piece = merged[every, at]
            skipped = np.zeros(len(rows), bool) if keys is None else self._skips(keys, [tried])
            rank[every[skipped], at[skipped]] = NEVER
            take = np.flatnonzero(~skipped)
            place = at[take]
            source = np.minimum(columns + (columns > place[:, None]), len(columns) - 1)
            for table, fill in ((grid, -1), (merged, 0), (rank, NEVER)):
                moved = np.take_along_axis(table[take], source, axis=1)
                moved[:, -1] = fill
                table[take] = moved
            grid[take, place] = piece[take]
            last = np.minimum(place + 1, len(columns) - 1)
            right = np.where(place + 1 < len(columns), grid[take, last], -1)
            merged[take, place], rank[take, place] = self._candidates(piece[take], right)
            take, place = take[place > 0], place[place > 0]
            merged[take, place - 1], rank[take, place - 1] = self._candidates(grid[take, place - 1], grid[take, place])

    def _segment_one(self, unit: str, key: int | None) -> list[int]:
        """The same merges for one unit of any length, with a heap as agenda and linked neighbours."""
        parts = list(unit)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs = map(str.__add__, parts, parts[1:])
        agenda = [(int(self.rank[self.ids[pair]]), i, pair) for i, pair in enumerate(pairs) if pair in self.ids]
        heapify(agenda)
        skips = repeat(False) if key is None else self._skips_in_turn(key)
        while agenda:
            _, at, pair = heappop(agenda)
            right = after[at]
            # One side may have been merged since the pair was put on the agenda.
            if not parts[at] or right == len(parts) or len(parts[at]) + len(parts[right]) != len(pair):
                continue
            if next(skips):
                continue
            parts[at], parts[right] = pair, ""
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (at, before[at]):
                if left >= 0 and after[left] < len(parts):
                    longer = parts[left] + parts[after[left]]
                    if longer in self.ids:
                        heappush(agenda, (int(self.rank[self.ids[longer]]), left, longer))
        return [i for part in parts if part for i in self._piece_ids(part)]

    def _piece_ids(self, part: str) -> list[int]:
        return [self.ids[part]] if part in self.ids else [self.byte_ids[byte] for byte in part.encode()]

    def _remember(self, units: list[str]) -> None:
        """Add the segmentations without dropout of new units."""
        self.units += units
        for start in range(0, len(units), PART):
            part = units[start : start + PART]
            ids, order, lengths = self.segment(part)
            starts = np.empty_like(lengths)
            starts[order] = len(self.tokens) + np.cumsum(lengths[order]) - lengths[order]
            # Outside ASCII a character may take several tokens, so the merges are at most as many as characters.
            merges = [len(unit) - n if unit.isascii() else len(unit) for unit, n in zip(part, lengths.tolist())]
            self.starts = np.concatenate([self.starts, starts])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.merges = np.concatenate([self.merges, np.array(merges, np.int64)])
            self.tokens = np.concatenate([self.tokens, ids])

    def _with_skips(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Places of the units that skip one of their first ``merges`` merges, and of those with more than ``LONG``."""
        found, left = [], np.arange(len(keys))
        for tried in range(LONG):
            left = left[merges[left] > tried]
            skipped = self._skips(keys[left], [tried])
            found.append(left[skipped])
            left = left[~skipped]
        return np.concatenate([*found, left])

    def encode(self, texts: list[str], keys: list[object]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts`` in a row, and how many each has; ``keys`` are such as document ids."""
        if len(self.numbers) > self.remembered:
            self._forget()
        numbers, counts = self.numbers.of_texts(texts)
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.units)))[::-1]
        self._remember(new)
        lengths, starts, tokens = self.lengths[numbers], self.starts[numbers], [self.tokens]
        if self.skip_below:
            texts_keys = np.array([xxh64_intdigest(str(key), self.seed & (1 << 64) - 1) for key in keys], np.uint64)
            place = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = _mixed(np.repeat(texts_keys, counts) + place.astype(np.uint64) * GOLDEN)
            redrawn, total = self._with_skips(own, self.merges[numbers]), len(self.tokens)
            for start in range(0, len(redrawn), PART):
                part = redrawn[start : start + PART]
                ids, order, sizes = self.segment([self.units[i] for i in numbers[part].tolist()], own[part].tolist())
                lengths[part], starts[part[order]] = sizes, total + np.cumsum(sizes[order]) - sizes[order]
                tokens.append(ids)
                total += len(ids)
        ends = np.cumsum(lengths)
        ids = np.concatenate(tokens)[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]
        return ids, sums_by_text(lengths, counts)

    def decode(self, ids: Sequence[int]) -> str:
        """The text that was encoded, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def encode_documents(
    docs: DataFrame,
    model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rate: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """``tokens`` (ids), ``n_tokens`` and ``lossless`` (decoding gives the text back) of every row.

    ``model`` is the path of a merge-type SentencePiece model.  A null text is
    encoded like an empty one: no tokens.  Rows with equal ids and texts get
    equal tokens, whatever the partitioning.
    """
    proto = read_model(model)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DropoutEncoder(proto, rate, seed)
        for batch in portions(batches, "text", 1 << 22):
            texts = batch.column("text").to_pylist()
            ids, lengths = encoder.encode(texts, batch.column("id").to_pylist())
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            numbers = ids.tolist()
            lossless = [encoder.decode(numbers[a:b]) == text for a, b, text in zip(offsets, offsets[1:], texts)]
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            columns = [batch.column("id"), tokens, pa.array(lengths.astype(np.int32)), pa.array(lossless)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "tokens", "n_tokens", "lossless"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, tokens array<int>, n_tokens int, lossless boolean").withColumnRenamed("id", id_col)


def decode_documents(
    encoded: DataFrame, model: str, id_col: str = "doc_id", tokens_col: str = "tokens"
) -> DataFrame:
    """The ``text`` of every row of token ids; null for null tokens."""
    proto = read_model(model)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DropoutEncoder(proto, 0.0, 0)
        for batch in batches:
            texts = [None if row is None else encoder.decode(row) for row in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def document_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document with merge-dropout, checked by decoding."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_path(None))
