"""Sharding by a hierarchical weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Place:
    """Where a shard stands in the tree, and its weight: its share of the rows against the others'."""

    shard: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Place]:
    """Shards 0 to ``shards - 1`` of equal weight, racks and regions filled one after another."""
    return [
        Place(shard, shard // (racks_per_region * shards_per_rack), shard // shards_per_rack) for shard in range(shards)
    ]


def with_new_region(tree: list[Place], weight: float = 1.0) -> list[Place]:
    """The tree with one more shard in a region of its own, which takes rows from all others and moves none between them."""
    new = Place(max(p.shard for p in tree) + 1, max(p.region for p in tree) + 1, max(p.rack for p in tree) + 1, weight)
    return [*tree, new]


def _draw(key: Column, level: str, children: Column) -> Column:
    """The child with the smallest draw: exponential with its weight as rate, from a hash of key and child."""

    def drawn(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, drawn))["id"]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items()) if w > 0])


def shard_of(key: Column, tree: list[Place]) -> Column:
    """Shard of a key: a draw among the regions, then among the region's racks, then among the rack's shards.

    Each draw depends on the key, the child and its weight alone, so when a
    weight changes, rows move only into or out of the subtrees whose weight
    changed.  A rack stands in one region; places of weight 0 get no rows.
    """
    regions: dict[int, float] = {}
    racks: dict[int, dict[int, float]] = {}
    shards: dict[int, dict[int, float]] = {}
    for place in tree:
        if place.weight > 0:
            regions[place.region] = regions.get(place.region, 0.0) + place.weight
            inside = racks.setdefault(place.region, {})
            inside[place.rack] = inside.get(place.rack, 0.0) + place.weight
            shards.setdefault(place.rack, {})[place.shard] = place.weight

    def under(parents: dict[int, dict[int, float]], chosen: Column) -> Column:
        return F.create_map(*[part for i, own in sorted(parents.items()) for part in (F.lit(i), _children(own))])[chosen]

    region = _draw(key, "region", _children(regions))
    rack = _draw(key, "rack", under(racks, region))
    return _draw(key, "shard", under(shards, rack))


def assign_shards(
    docs: DataFrame, tree: list[Place], id_col: str = "doc_id", text_col: str = "text", rows_per_run: int = 100_000
) -> DataFrame:
    """Put every row into a shard of ``tree`` by its id, and number the rows of each shard.

    Returns the id, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2 ... within the shard) and ``grown_shard``, the
    shard after one more of average weight is added in a region of its own.  A
    null text counts as an empty one.  Rows with equal or null ids share a shard.

    Slots come from short runs: a hash of the id parts each shard into runs of
    about ``rows_per_run`` rows, which are numbered separately and follow one
    another, so no task sorts a whole shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    active = [place.weight for place in tree if place.weight > 0]
    grown = with_new_region(tree, sum(active) / len(active))
    runs = 1 + docs.count() // (rows_per_run * len(active))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
        shard_of(F.col(id_col), grown).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("run")), F.lit(runs)).alias("run"),
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "run")
        .count()
        .select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "run"])
        .select(
            F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard"
        )
    )


def document_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equal weight, chosen by document id."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), even_tree(16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
