"""Approximate nearest neighbours: one small-world graph per shard, every query in every shard, results merged."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.small_world import NONE, SmallWorld
from quarry.llm.stored import stored
from quarry.sources.tables import read_table

SHARD = ["size", "band", "shard"]


def _usable(vector: Column) -> Column:
    """Whether a vector has values that are all there and finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _band(vector: Column) -> Column:
    """Which power of two the length of a vector is nearest to, on a logarithmic scale."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x).cast("double")))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round(F.log2(largest) + F.log2(squares) / 2).cast("int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def _on_sphere(rows: np.ndarray) -> np.ndarray:
    """Unit vectors with one more value, whose cosine with a query is in proportion to its inner product with ``rows``."""
    scaled = rows / np.abs(rows).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest]).astype(np.float32)


def _build(links: int, beam: int):
    """The graph of one shard, a row per node; ``links`` joins the node's list of every layer it is in."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        table = table.take(pa.array(np.random.default_rng(42).permutation(len(table))))
        graph = SmallWorld.build(_on_sphere(_matrix(table.column("vector"))), links, beam)
        widths = np.zeros(len(table), np.int64)
        for layer in graph.layers:
            widths[: len(layer)] += layer.shape[1]
        ends = np.concatenate([[0], np.cumsum(widths)])
        flat, filled = np.empty(ends[-1], np.int32), ends[:-1].copy()
        for layer in graph.layers:
            at = filled[: len(layer)]
            flat[at[:, None] + np.arange(layer.shape[1])] = layer
            at += layer.shape[1]
        neighbours = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
        node = pa.array(np.arange(len(table), dtype=np.int32))
        return table.drop_columns("first").append_column("node", node).append_column("links", neighbours)

    return run


def _graph(nodes: pa.Table, links: int) -> SmallWorld:
    """Read the layers back from the nodes' lists, whose length tells in how many layers a node is."""
    lists = nodes.column("links").combine_chunks()
    starts, flat = lists.offsets.to_numpy()[:-1], lists.values.to_numpy()
    widths = np.diff(lists.offsets.to_numpy())
    layers, offset = [], 0
    while len(inside := starts[widths > offset]):
        width = links if layers else 2 * links
        layers.append(flat[inside[:, None] + offset + np.arange(width)])
        offset += width
    return SmallWorld(_on_sphere(_matrix(nodes.column("vector"))), layers)


def _search(links: int, beam: int, keep: int):
    """The ``keep`` nearest ids that one shard has for each query of a block, with exact inner products."""

    def run(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query": [], "vec_id": [], "score": []}
        if len(nodes) and len(queries):
            nodes = nodes.sort_by("node")
            graph, vectors, wanted = _graph(nodes, links), _matrix(nodes.column("vector")), _matrix(queries.column("vector"))
            ids = nodes.column("ids").combine_chunks()
            first, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            names = queries.column("query").to_numpy()
            unit = wanted / np.abs(wanted).max(axis=1, keepdims=True)
            unit = np.hstack([unit / np.linalg.norm(unit, axis=1, keepdims=True), np.zeros((len(unit), 1))]).astype(np.float32)
            for start, near in graph.search(unit, beam):
                for row, own in enumerate(near, start):
                    own = own[own != NONE]
                    scores = np.einsum("nd,d->n", vectors[own], wanted[row])
                    copies = first[own + 1] - first[own]
                    members = np.concatenate([flat[first[node] : first[node + 1]] for node in own])
                    scores = np.repeat(scores, copies)
                    best = np.lexsort((members, -scores))[:keep]
                    found["query"].append(np.full(len(best), names[row]))
                    found["vec_id"].append(members[best])
                    found["score"].append(scores[best])
        kinds = {"query": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *parts]) for name, parts in found.items()})

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    links: int = 16,
    beam: int = 160,
    shard_rows: int | None = None,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; equal scores are ranked by id.  A query
    does not find rows with its own id.  If there are fewer than ``k`` others,
    all are returned.  The search is approximate: a wider ``beam`` finds more of
    the true neighbours and takes longer.  Every row is indexed.

    Vectors are dealt over shards by a hash.  Each shard has a hierarchical
    navigable small-world graph, stored as one flat array of neighbours per
    node, and every query is searched in every shard in blocks.  By default a
    shard holds ``64 * sqrt(rows)`` vectors, so that building the graphs and
    searching them grow alike; this is what one task must hold in memory.
    Vectors of different length are never compared, and vectors that are much
    longer or shorter in norm have shards of their own.

    Equal vectors are one node with their ``k + 1`` smallest ids, and equal
    queries are searched once, so copies can't cut a graph apart.  Rows whose id
    is null and vectors that are null, empty, all zero or hold a null or
    non-finite value take no part.  If ids repeat with different vectors, each
    row is a candidate and a query of its own.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    ordered = Window.partitionBy("vector").orderBy("id")
    folded = stored(
        usable(vectors)
        .withColumn("place", F.dense_rank().over(ordered))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select("vector", "ids", F.size("vector").alias("size"), _band(F.col("vector")).alias("band")),
        "vectors",
    )
    asked = stored(usable(queries).select("id", "vector", F.xxhash64("id", "vector").alias("row")).distinct(), "queries")
    distinct = asked.groupBy("vector").agg(F.min("row").alias("query"))
    rows_in_shard = shard_rows or math.ceil(64 * math.sqrt(max(1, folded.count())))
    blocks = 1 + asked.count() // rows_in_shard

    counts = folded.groupBy("size", "band").agg(F.ceil(F.count("*") / rows_in_shard).cast("int").alias("shards"))
    # One row for each kind of vector, and below one for each shard: both grow slower than the square root of the rows.
    shards = stored(counts, "shards")
    dealt = folded.join(F.broadcast(shards), ["size", "band"]).select(
        "size", "band", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int").alias("shard"), F.col("ids")[0].alias("first"), "ids", "vector"
    )
    columns = "size int, band int, shard int, ids array<long>, vector {}, node int, links array<int>"
    kind = folded.schema["vector"].dataType.simpleString()
    graphs = stored(dealt.groupBy(*SHARD).applyInArrow(_build(links, beam), columns.format(kind)), "graphs")

    places = shards.select("size", "band", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    sent = distinct.select("query", "vector", F.size("vector").alias("size"), F.pmod("query", F.lit(blocks)).alias("block")).join(
        F.broadcast(places), "size"
    )
    copied = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    found = (
        copied.groupBy(*SHARD, "block")
        .cogroup(sent.groupBy(*SHARD, "block"))
        .applyInArrow(_search(links, beam, k + 1), "query long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    own = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(distinct, "vector")
        .select("id", "row", "query")
        .join(merged, "query")
        .where("id <> vec_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
    )


def embedding_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose number is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
