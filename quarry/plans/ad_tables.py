"""Tables that ad reports are built on: attribute history, the dashboard cube and arrival lateness.

Events are folded by their keys before any window or cube sees them, so an ad
that holds a large share of the log costs one row per date, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import ad_revenue, count_where, is_event, safe_ratio
from quarry.operators.stats import exact_quantile
from quarry.session import shared_dir
from quarry.sources.tables import read_table

ATTRIBUTES = [
    "client_union_id",
    "campaign_union_id",
    "ad_cost_type",
    "ad_cost",
    "has_video",
    "target_audience_count",
]
FILTERS = ["date", "platform", "ad_cost_type", "has_video"]


def attribute_history(ads: DataFrame) -> DataFrame:
    """Versions of each ad's attributes, with the dates on which they held.

    A date's attributes are those of its latest event; among events at that
    instant, the greatest.  Successive dates with equal attributes form one
    version, which holds until the day before the next one (``valid_to`` is
    NULL for the last).  ``mixed_days`` counts the dates whose events disagree.
    """
    seen = ads.groupBy("ad_id", "date", *ATTRIBUTES).agg(F.max("time").alias("time"))
    daily = seen.groupBy("ad_id", "date").agg(
        F.max(F.struct("time", *ATTRIBUTES)).alias("latest"), (F.count(F.lit(1)) > 1).alias("mixed")
    )
    by_date = Window.partitionBy("ad_id").orderBy("date")
    held = F.struct(*[F.col("latest")[name].alias(name) for name in ATTRIBUTES])
    versions = (
        daily.select("ad_id", "date", "mixed", held.alias("held"))
        .withColumn("changed", ~F.col("held").eqNullSafe(F.lag("held").over(by_date)))
        .withColumn("version", F.sum(F.col("changed").cast("int")).over(by_date).cast("int"))
        .groupBy("ad_id", "version", "held")
        .agg(F.min("date").alias("valid_from"), F.count_if("mixed").alias("mixed_days"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("ad_id").orderBy("version"))
    return versions.select(
        "ad_id", "version", "held.*", "valid_from", F.date_sub(following, 1).alias("valid_to"), "mixed_days"
    )


def dashboard_cube(ads: DataFrame) -> DataFrame:
    """Views, clicks, distinct ads, CTR and revenue for every combination of the dashboard's filters.

    Each of date, platform, cost type and video flag is kept or totalled.  A
    totalled filter is NULL; ``level`` tells that from a missing platform: it
    adds 8, 4, 2 and 1 for the filters that are totalled.
    """
    per_ad = ads.groupBy(*FILTERS, "ad_id").agg(
        count_where(is_event("view")).alias("views"),
        count_where(is_event("click")).alias("clicks"),
        F.sum(ad_revenue()).alias("revenue"),
    )
    return (
        per_ad.cube(*FILTERS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            F.count_distinct("ad_id").alias("ads"),
            F.sum("revenue").alias("revenue"),
        )
        .select(*FILTERS, "level", "views", "clicks", "ads", safe_ratio("clicks", "views").alias("ctr"), "revenue")
    )


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Per logging date, how many events arrive late and how far behind the newest event seen before them.

    The order of arrival runs over the whole table, so it is cut into ranges:
    each range looks up the newest event of all earlier ranges, one row each,
    and then only orders its own rows.
    """
    shared_dir(arrivals.sparkSession)
    order = ["received_at", "arrival_no"]
    # Stored, so that a range keeps its rows if an executor is lost.
    ranges = (
        arrivals.select("date", "time", *order)
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    newest = ranges.groupBy("range").agg(F.max("time").alias("newest"))
    before = newest.select("range", F.max("newest").over(earlier).alias("before"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    behind = F.unix_micros(F.greatest("before", "seen")) - F.unix_micros("time")
    lags = (
        ranges.withColumn("seen", F.max("time").over(within))
        .join(before, "range")
        .select("date", F.when(behind > 0, behind / 1e6).alias("lag"))
        .checkpoint()
    )
    summary = lags.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("lag").alias("late_events"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )
    return summary.join(exact_quantile(lags, ["date"], "lag", 0.99, "p99_lag", interpolate=False), "date", "left")


def ad_attribute_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_history(read_table(spark, data_dir, "ad_events"))


def ad_dashboard_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_cube(read_table(spark, data_dir, "ad_events"))


def ad_arrival_lateness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lateness(read_table(spark, data_dir, "ad_arrivals"))
