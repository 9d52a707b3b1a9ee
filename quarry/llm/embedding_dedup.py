"""Near-duplicate vectors, found by spherical-cap filters and verified by cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, join_roots
from quarry.llm.stored import stored
from quarry.sources.tables import read_table

WIDEST = 0.8  # no cap has a larger cosine at its edge


@dataclass(frozen=True)
class CapFilters:
    """Structured random product codes whose words are the centres of spherical caps.

    A code word joins one of ``words`` random unit vectors from each of
    ``blocks`` parts of the space, so a code has ``words ** blocks`` directions
    but only ``words * blocks`` vectors to compare with.  A vector belongs to
    each filter whose direction it exceeds ``threshold`` in cosine with.  The
    directions of one code resemble each other, so there are several ``codes``,
    each in a rotated space: a vector far from one code is close to another.
    """

    codes: int
    blocks: int
    words: int
    threshold: float
    seed: int = 42

    @classmethod
    def for_size(cls, rows: int, dimension: int, filters_per_vector: float = 32.0, codes: int = 8) -> CapFilters:
        """Filters so narrow that one holds about a hundred of ``rows`` unrelated vectors.

        ``rows`` are the vectors of this ``dimension``.  Each falls into about
        ``filters_per_vector`` filters at any table size.  Two vectors at cosine 0.98 share each of them with a
        probability above one half, so about one pair in a thousand shares none.
        """
        directions = max(2048.0, rows * filters_per_vector / 100)
        # The angle to a random direction has a density in proportion to sin(angle) ** (dimension - 2).
        angles = np.linspace(0, math.pi, 1 << 16)[1:-1]
        shares = np.cumsum(np.sin(angles) ** (dimension - 2))
        shares /= shares[-1]
        # In few dimensions so narrow caps would part close vectors, so there are fewer and wider ones.
        at = max(np.searchsorted(shares, filters_per_vector / directions), np.searchsorted(-np.cos(angles), -WIDEST))
        directions = min(directions, filters_per_vector / shares[at]) / codes
        blocks = 1 if dimension < 16 else 2 if directions <= 1 << 20 else 3
        words = math.ceil(min(directions, 1 << 14) if blocks == 1 else directions ** (1 / blocks))
        return cls(codes, blocks, words, float(np.cos(angles[at])))

    def codebooks(self, dimension: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
        """Of each code, its random rotation and the unit vectors of its blocks."""
        random = np.random.default_rng(self.seed)
        parts = np.array_split(np.arange(dimension), min(self.blocks, dimension))
        found = []
        for _ in range(self.codes):
            rotation = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
            books = [random.standard_normal((self.words, len(part))) for part in parts]
            found.append((rotation, [book / np.linalg.norm(book, axis=1, keepdims=True) for book in books]))
        return found

    def decode(self, unit: np.ndarray, codebooks: list) -> tuple[np.ndarray, np.ndarray]:
        """All (row, filter) pairs of the unit vectors in ``unit``, ordered by row and filter."""
        found = [self._decode_one(unit @ rotation, books) for rotation, books in codebooks]
        rows = np.concatenate([rows for rows, _ in found])
        filters = np.concatenate([words + code * self.words**self.blocks for code, (_, words) in enumerate(found)])
        order = np.lexsort((filters, rows))
        return rows[order], filters[order]

    def _decode_one(self, turned: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code block by block.

        A partial code word is dropped as soon as even the best words of the
        blocks to come cannot lift it over the threshold.
        """
        scores, start = [], 0
        for book in books:
            scores.append(turned[:, start : start + book.shape[1]] @ book.T)
            start += book.shape[1]
        best = np.cumsum([score.max(axis=1) for score in reversed(scores)], axis=0)[::-1]
        needed = self.threshold * math.sqrt(len(books))
        rows, codes, sums = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.zeros(len(turned))
        for block, score in enumerate(scores):
            total = sums[:, None] + score[rows]
            rest = best[block + 1][rows][:, None] if block + 1 < len(books) else 0.0
            at, word = np.nonzero(total + rest >= needed)
            rows, codes, sums = rows[at], codes[at] * self.words + word, total[at, word]
        return rows, codes


def _unit_vectors(column: pa.Array) -> np.ndarray:
    rows = np.stack([np.asarray(row, np.float64) for row in column.to_numpy(zero_copy_only=False)])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _decode_mixed(filters: dict[int, CapFilters], column: pa.Array, codebooks: dict[int, list]) -> tuple[np.ndarray, np.ndarray]:
    """Decode vectors of any mix of dimensions; only those of one dimension are ever compared."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    found = []
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        if size not in codebooks:
            codebooks[size] = filters[size].codebooks(size)
        rows, codes = filters[size].decode(_unit_vectors(column.take(pa.array(own))), codebooks[size])
        found.append((own[rows], codes))
    rows, codes = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], codes[order].astype(np.int32)


def _filtered(vectors: DataFrame, filters: dict[int, CapFilters]) -> DataFrame:
    """One row per vector and filter, with the vector's whole filter list; ``filters`` go by the vectors' length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks: dict[int, list] = {}  # by dimension
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                rows, codes = _decode_mixed(filters, batch.column("vector"), codebooks)
                ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(codes))
                out = batch.append_column("filters", lists).take(pa.array(rows))
                yield out.append_column("filter", pa.array(codes))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{columns}, filters array<int>, filter int")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys``, where the rows come sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table.column(key).to_numpy() for key in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if last is not None and (values[0] != last).any():
            yield pa.concat_tables(held)
            held = []
        starts = [0, *cuts.tolist()]
        for start, end in zip(starts, starts[1:]):
            yield pa.concat_tables([*held, table.slice(start, end - start)])
            held = []
        held.append(table.slice(starts[-1]))
        last = values[-1]
    if held:
        yield pa.concat_tables(held)


def _verify_group(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links inside one filter: for each linked row its index, linked copies and the first row it is connected to.

    A pair that shares several filters counts in the first of them alone.
    """
    size = group.num_rows
    if size < 2:
        return None
    unit = _unit_vectors(group.column("vector").combine_chunks())
    chunk = group.column("chunk").to_numpy()
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    lists = copies = None
    linked, roots, pairs = np.zeros(size), np.arange(size), 0
    for start in range(0, size, 512):
        close = unit[start : start + 512] @ unit.T >= min_cosine
        i, j = np.nonzero(close)
        i += start
        fresh = (i < j) & ((chunk[i] != chunk[j]) if low != high else True)
        if not fresh.any():
            continue
        i, j = i[fresh], j[fresh]
        if lists is None:
            filters = group.column("filters").combine_chunks()
            lengths = np.diff(filters.offsets.to_numpy())
            lists = np.full((size, lengths.max()), -1)
            lists[np.arange(lists.shape[1]) < lengths[:, None]] = filters.flatten().to_numpy()
            copies = group.column("copies").to_numpy()
            here = group.column("filter")[0].as_py()
        pairs_at_once = max(1, (1 << 25) // lists.shape[1] ** 2)
        for part in range(0, len(i), pairs_at_once):
            a, b = i[part : part + pairs_at_once], j[part : part + pairs_at_once]
            shared = ((lists[a][:, :, None] == lists[b][:, None, :]) & (lists[a] >= 0)[:, :, None]).any(axis=2)
            first = lists[a, shared.argmax(axis=1)] == here
            linked += np.bincount(a[first], copies[b[first]], size) + np.bincount(b[first], copies[a[first]], size)
        roots = join_roots(roots, i, j)
        pairs += len(i)
    if not pairs:
        return None
    rows = np.flatnonzero((linked > 0) | (roots != np.arange(size)))
    return rows, linked[rows], roots[rows]


def _links(filtered: DataFrame, min_cosine: float, chunk_rows: int) -> DataFrame:
    """Per filter: ``id``, how many copies of other vectors it links with first there, and ``root``."""
    sizes = filtered.groupBy("label", "size", "filter").count()
    # Filters that hold too many rows for one task are cut into chunks, and every two chunks meet in one.
    crowded = stored(
        sizes.where(F.col("count") > chunk_rows).select(
            "label", "size", "filter", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks")
        ),
        "crowded",
    )
    rows = (
        filtered.join(crowded, ["label", "size", "filter"], "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
        .drop("chunks", "other")
    )
    keys = ["label", "size", "filter", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            found = _verify_group(group, min_cosine)
            if found is not None:
                at, linked, roots = found
                ids = group.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict({"id": ids[at], "linked": linked.astype(np.int64), "root": ids[roots]})

    return rows.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(run, "id long, linked long, root long")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked with
    it directly), ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept`` (whether it is that smallest one).  Cosines are
    computed in double precision from the whole vectors, so no pair below the
    limit is linked; a pair above it is missed only if the two share no filter.

    Rows whose label or id is null, and vectors that are null, empty, all zero
    or hold a null or non-finite component, link with nothing and are their
    own component.  Vectors of different length are never compared, and each
    length has filters of its own.  If an id stands for several vectors, all its
    rows get the links of them all.  Equal
    vectors are folded to one before the search and count as linked copies.
    Labels may be of any integer type.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    folded = stored(
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    # One row for each length that vectors have, which is one in most tables.
    filters = {size: CapFilters.for_size(count, size) for size, count in folded.groupBy("size").count().collect()}
    links = stored(_links(_filtered(folded, filters), min_cosine, chunk_rows), "vector-links")
    components = connected_components(links.select("id", "root"))
    found = (
        folded.join(links.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where(usable).join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
