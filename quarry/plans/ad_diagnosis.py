"""Why the ad log changed: what moved a day's activity, and what ads with a tracking fault share."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import count_where, is_event
from quarry.operators.relational import scalar
from quarry.sources.tables import read_table

DIMENSIONS = ("platform", "ad_id", "campaign_union_id", "client_union_id", "ad_cost_type", "has_video")
TRAITS = ("date", "platform", "campaign_union_id", "client_union_id", "ad_cost_type", "has_video")

EVENTS_PER_TASK = 1_000_000


def _biggest_move(metric: str) -> Column:
    """The value whose metric moved most; of equal moves the first value as text, NULL last."""
    order = F.struct(-F.abs(F.col(metric) - F.col(f"{metric}_before")), F.col("value").isNull(), F.col("value"))
    found = F.struct("value", F.col(f"{metric}_before").alias("before"), F.col(metric).alias("after"))
    return F.struct(
        F.lit(metric).alias("metric"),
        F.min_by(found, order).alias("found"),
        F.sum(f"{metric}_before").alias("total_before"),
        F.sum(metric).alias("total_after"),
    )


def change_drivers(events: DataFrame) -> DataFrame:
    """Per date, metric and dimension, the value that moved most since the latest earlier date with events.

    Returns ``date``, ``metric`` (views or clicks), ``dimension``, ``value``,
    ``before``, ``after``, ``total_before`` and ``total_after``.

    The log is folded to one count per date and value before anything else.
    Each count then stands for its own date and, as ``before``, for the next
    one, so two dates are compared by adding up instead of by a join.
    """
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS])
    # One row per combination of values leaves less to unfold into single values.
    folded = events.groupBy("date", *DIMENSIONS).agg(
        count_where(is_event("view")).alias("views"), count_where(is_event("click")).alias("clicks")
    )
    counts = (
        folded.select("date", "views", "clicks", F.inline(values))
        .groupBy("date", "dimension", "value")
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
    )
    # One row per date, so a single window over all of them stays small.
    in_order = Window.orderBy("date")
    dates = events.select("date").distinct().select(
        "date", F.lead("date").over(in_order).alias("next_date"), F.lag("date").over(in_order).isNull().alias("is_first")
    )
    none = F.lit(0).cast("bigint")

    def counted(date: str, views: Column, clicks: Column, views_before: Column, clicks_before: Column) -> Column:
        return F.struct(
            F.col(date).alias("date"), views.alias("views"), clicks.alias("clicks"),
            views_before.alias("views_before"), clicks_before.alias("clicks_before"),
        )

    views, clicks = F.col("views"), F.col("clicks")
    own = F.when(~F.col("is_first"), counted("date", views, clicks, none, none))
    following = F.when(F.col("next_date").isNotNull(), counted("next_date", none, none, views, clicks))
    moves = (
        counts.join(dates, "date")
        .select("dimension", "value", F.inline(F.array_compact(F.array(own, following))))
        .groupBy("date", "dimension", "value")
        .agg(*[F.sum(c).alias(c) for c in ("views", "clicks", "views_before", "clicks_before")])
    )
    return (
        moves.groupBy("date", "dimension")
        .agg(F.array(_biggest_move("views"), _biggest_move("clicks")).alias("metrics"))
        .select("date", "dimension", F.inline("metrics"))
        .select("date", "metric", "dimension", "found.value", "found.before", "found.after", "total_before", "total_after")
    )


def fault_traits(events: DataFrame) -> DataFrame:
    """What ads with clicks but no views have in common: values, and pairs of values, of the log's columns.

    Returns ``column_1``, ``value_1``, ``column_2``, ``value_2`` (both NULL for a
    single value), ``faulty_ads``, ``sound_ads`` and ``lift``, how many times
    commoner the trait is among faulty ads than among all.  An ad has a pair if
    one row holds both values; a NULL value counts like any other.

    Repeated events are folded first.  An ad then has few rows left, one for each
    combination of day, platform and attributes, and its traits are gathered ad by
    ad.  A task gets the ads of about :data:`EVENTS_PER_TASK` events, so its memory
    does not grow with the log.
    """
    kinds = [F.max(is_event(kind)).alias(kind) for kind in ("view", "click")]
    faulty = F.col("click") & ~F.col("view")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, math.ceil(events.count() / EVENTS_PER_TASK))
    rows = events.groupBy("ad_id", *TRAITS).agg(*kinds).repartition(tasks, "ad_id")

    chosen = [*((c, None) for c in TRAITS), *combinations(TRAITS, 2)]
    values = [
        F.collect_set(F.struct(F.col(first), F.col(second) if second else F.lit(None).cast("string")))
        .cast("array<struct<value_1: string, value_2: string>>")
        for first, second in chosen
    ]
    names = F.array(*[F.struct(F.lit(a).alias("column_1"), F.lit(b).cast("string").alias("column_2")) for a, b in chosen])
    found = (
        rows.groupBy("ad_id")
        .agg(*[F.max(kind).alias(kind) for kind in ("view", "click")], F.array(*values).alias("values"))
        .select(faulty.alias("faulty"), F.posexplode("values").alias("trait", "values"))
        .select("faulty", "trait", F.inline("values"))
        .groupBy("trait", "value_1", "value_2")
        .agg(count_where(F.col("faulty")).alias("faulty_ads"), count_where(~F.col("faulty")).alias("sound_ads"))
        .where("faulty_ads > 0")
        .withColumn("names", F.get(names, F.col("trait")))
        .select("names.column_1", "value_1", "names.column_2", "value_2", "faulty_ads", "sound_ads")
    )
    ads = events.groupBy("ad_id").agg(*kinds)
    share = scalar(ads, count_where(faulty) / F.count("*"))
    with_trait = F.col("faulty_ads") + F.col("sound_ads")
    return found.withColumn("lift", F.col("faulty_ads") / with_trait / share)


def ad_change_drivers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_drivers(read_table(spark, data_dir, "ad_events"))


def ad_fault_traits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fault_traits(read_table(spark, data_dir, "ad_events"))
