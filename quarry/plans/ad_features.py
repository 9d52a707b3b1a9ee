"""Per-ad feature rows for the click-through-rate model.

One row per ad: ``target_audience_count``, ``has_video``, ``is_cpm``,
``is_cpc``, ``ad_cost`` (from the ad's earliest event, ties by smaller
audience), ``day_count`` (distinct dates), ``ctr`` (clicks / views, NULL
without views), and the ``split`` ('train' or 'test') from a seeded MD5
bucket of the ad id.

Plan: a single scan, folded first by (ad, date, attributes) with primitive
hash aggregates (earliest time, views, clicks), then to one row per ad.  The
attributes of the earliest event come from a struct minimum over the folded
rows, so no join is needed to attach them and the hot ad is reduced to a few
rows per map task before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import count_where, is_event, safe_ratio
from quarry.operators.splits import with_split
from quarry.sources.tables import read_table

FEATURE_COLUMNS = [
    "target_audience_count",
    "has_video",
    "is_cpm",
    "is_cpc",
    "ad_cost",
    "day_count",
]


def ad_features(ads: DataFrame) -> DataFrame:
    """One feature row per ad (without the split)."""
    attributes = ["target_audience_count", "ad_cost_type", "ad_cost", "has_video"]
    # Attributes rarely change within an ad, so grouping by them folds the log
    # to a few rows per (ad, date) with primitive, code-generated aggregates.
    folded = ads.groupBy("ad_id", "date", *attributes).agg(
        F.min("time").alias("time"),
        count_where(is_event("view")).alias("views"),
        count_where(is_event("click")).alias("clicks"),
    )
    earliest = F.min(F.struct("time", *attributes))
    per_ad = folded.groupBy("ad_id").agg(
        F.count_distinct("date").alias("day_count"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        earliest.alias("first"),
    )
    return per_ad.select(
        "ad_id",
        F.col("first.target_audience_count").alias("target_audience_count"),
        F.col("first.has_video").alias("has_video"),
        (F.col("first.ad_cost_type") == "CPM").cast("int").alias("is_cpm"),
        (F.col("first.ad_cost_type") == "CPC").cast("int").alias("is_cpc"),
        F.col("first.ad_cost").alias("ad_cost"),
        F.col("day_count"),
        safe_ratio("clicks", "views").alias("ctr"),
    )


def ad_features_split(ads: DataFrame, seed: int = 42, train: float = 0.75) -> DataFrame:
    """Feature rows with ``split`` = 'train' (bucket below ``train``) or 'test'."""
    return with_split(ad_features(ads), "ad_id", train, seed)


def ad_features_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_features_split(read_table(spark, data_dir, "ad_events"))
