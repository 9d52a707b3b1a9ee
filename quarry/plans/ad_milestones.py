"""How fast ads gather their first views, to judge new ads early."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import count_where, is_event
from quarry.sources.tables import read_table


def view_milestones(events: DataFrame, milestones: Sequence[int] = (1, 10, 100, 1000)) -> DataFrame:
    """When each ad had its 1st, 10th ... view, and its clicks by then.

    Returns ``ad_id``, ``milestone``, ``reached_at``, ``seconds`` since the
    first view and ``clicks``, one row per ad and milestone it has reached.

    Only the earliest views of an ad matter, as many as the last milestone, and
    each task drops the others before the shuffle.  So of an ad with most of the
    log's views, every task sends a bounded number.  (Spark does this for up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` rows, 1,000 by default.)
    """
    by_time = Window.partitionBy("ad_id").orderBy("time")
    first = (
        events.where(is_event("view"))
        .select("ad_id", "time", F.row_number().over(by_time).alias("milestone"))
        .where(F.col("milestone") <= max(milestones))
    )
    reached = first.groupBy("ad_id").agg(
        F.min("time").alias("first_view"),
        F.array_agg(F.when(F.col("milestone").isin(list(milestones)), F.struct("milestone", F.col("time").alias("reached_at")))).alias("reached"),
    )
    # Clicks are few; they are counted per ad and milestone after one join that leaves out ads without views.
    clicks = events.where(is_event("click")).select("ad_id", F.col("time").alias("clicked_at"))
    counted = (
        clicks.join(reached.select("ad_id", "reached"), "ad_id")
        .select("ad_id", "clicked_at", F.inline("reached"))
        .groupBy("ad_id", "milestone")
        .agg(count_where(F.col("clicked_at") <= F.col("reached_at")).alias("clicks"))
    )
    micros = F.unix_micros("reached_at") - F.unix_micros("first_view")
    return (
        reached.select("ad_id", "first_view", F.inline("reached"))
        .join(counted, ["ad_id", "milestone"], "left")
        .select("ad_id", "milestone", "reached_at", (micros / 1e6).alias("seconds"), F.coalesce("clicks", F.lit(0)).alias("clicks"))
    )


def ad_view_milestones_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_milestones(read_table(spark, data_dir, "ad_events"))
