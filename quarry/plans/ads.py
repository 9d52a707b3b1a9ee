"""Ad event analytics: activity, click-through rate, revenue, platform share and
tracking anomalies over an event log with one row per ad view or click.

Input columns (``ad_events``): ``date`` (logging date), ``time`` (event
instant), ``event`` ('view' or 'click'), ``platform`` (may be NULL),
``ad_id``, ``client_union_id``, ``campaign_union_id``, ``ad_cost_type``
('CPM' or 'CPC'), ``ad_cost``, ``has_video``, ``target_audience_count``.

Scale notes.  Every query starts with a grouped aggregate, which Spark plans
as a partial aggregate before the shuffle, so a hot ad holding a large share
of the rows is folded to one row per map task before it moves.  Per-ad and
per-(ad, platform) aggregates are computed once and the finer questions are
answered from those small results.  Exact medians and quantiles run on per-ad
rows, never on raw events; approximate variants exist for very large inputs.
The only explicit broadcast is the top-``k`` ad list, bounded by ``k``; other
joins are left to adaptive execution, which broadcasts at run time only when
the measured side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import (
    ad_revenue,
    click_revenue,
    count_where,
    is_event,
    local_date,
    local_hour,
    safe_ratio,
    view_revenue,
)
from quarry.operators.relational import scalar, top_k
from quarry.operators.stats import exact_quantile
from quarry.sources.sinks import write_partition_files
from quarry.session import shared_dir
from quarry.sources.tables import read_table

DEFAULT_DAY = "2021-03-19"
DEFAULT_AD = 70417

EVENT_COLUMNS = [
    "date",
    "time",
    "event",
    "platform",
    "ad_id",
    "client_union_id",
    "campaign_union_id",
    "ad_cost_type",
    "ad_cost",
    "has_video",
    "target_audience_count",
]


def _day(day: str | dt.date) -> F.Column:
    return F.lit(str(day)).cast("date")


def _views() -> F.Column:
    return count_where(is_event("view"))


def _clicks() -> F.Column:
    return count_where(is_event("click"))


# ---------------------------------------------------------------- activity


def daily_activity(ads: DataFrame) -> DataFrame:
    """Events, views and clicks per logging date."""
    return ads.groupBy("date").agg(
        F.count(F.lit(1)).alias("count_events"),
        _views().alias("count_views"),
        _clicks().alias("count_clicks"),
    )


def unique_counts(ads: DataFrame) -> DataFrame:
    """Exact numbers of distinct ads and distinct campaigns."""
    return ads.agg(
        F.count_distinct("ad_id").alias("ad_id_uniqueCount"),
        F.count_distinct("campaign_union_id").alias("campaign_id_uniqueCount"),
    )


# log2 of the HyperLogLog sketch size: 2^14 slots, relative standard error about 0.8%.
SKETCH_LG_K = 14


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Distinct count from a DataSketches HyperLogLog sketch (a few KB per map task)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def unique_counts_approx(ads: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimates of the distinct ad and campaign counts.

    Each map task keeps one fixed-size sketch per column and only the
    sketches are shuffled, so the cost does not grow with the number of
    distinct values.
    """
    return ads.agg(
        approx_distinct("ad_id", lg_k).alias("ad_id_uniqueCount"),
        approx_distinct("campaign_union_id", lg_k).alias("campaign_id_uniqueCount"),
    )


def daily_distinct_sketches(ads: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per date with binary sketches of its distinct ads and campaigns.

    Sketches can be stored and merged later (:func:`distinct_from_sketches`),
    so distinct counts over any date range come from the stored daily rows
    without rescanning the events.
    """
    return ads.groupBy("date").agg(
        F.hll_sketch_agg("ad_id", lg_k).alias("ad_sketch"),
        F.hll_sketch_agg("campaign_union_id", lg_k).alias("campaign_sketch"),
    )


def distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct ad and campaign estimates over all their dates."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("ad_sketch")).alias("ad_id_uniqueCount"),
        F.hll_sketch_estimate(F.hll_union_agg("campaign_sketch")).alias("campaign_id_uniqueCount"),
    )


def activity_on_day(ads: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Interactions, views and clicks per ad on one date, busiest first.

    The date filter reaches the Parquet scan (and prunes date folders when the
    log is partitioned by date).
    """
    return (
        ads.where(F.col("date") == _day(day))
        .groupBy("ad_id")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            _views().alias("total_views"),
            _clicks().alias("total_clicks"),
        )
        .orderBy(F.desc("total_interactions"), F.asc("ad_id"))
    )


def platform_daily(ads: DataFrame) -> DataFrame:
    """Views and clicks per date and platform; NULL platform is its own group."""
    return ads.groupBy("date", "platform").agg(
        _views().alias("count_views"), _clicks().alias("count_clicks")
    )


def drilldown(ads: DataFrame, ad: int = DEFAULT_AD) -> DataFrame:
    """Clicks and views per date and platform for a single ad."""
    return (
        ads.where(F.col("ad_id") == F.lit(ad))
        .groupBy("date", "platform")
        .agg(_clicks().alias("count_clicks"), _views().alias("count_views"))
    )


def top_clicked_ads(ads: DataFrame, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The ``k`` ads with the most clicks on ``day`` (ties by smaller ad_id)."""
    per_ad = (
        ads.where((F.col("date") == _day(day)) & is_event("click"))
        .groupBy("ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_k(per_ad, [F.desc("clicks"), F.asc("ad_id")], k).select("ad_id")


def top_clicked_history(ads: DataFrame, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """Daily event counts, over the whole log, of the day's ``k`` most-clicked ads.

    Adaptive execution broadcasts the list of top ads where it is small, which
    spares the log a shuffle of its own.
    """
    top = top_clicked_ads(ads, day, k)
    return (
        ads.join(top, "ad_id", "left_semi")
        .groupBy("date", "ad_id")
        .agg(F.count(F.lit(1)).alias("count_events"))
    )


def daily_top_ad(ads: DataFrame) -> DataFrame:
    """Per date, the ad with the most events, its clicks and its share of the day.

    Counting by (date, ad) first shrinks the log to one row per pair; the
    second aggregate keeps the best pair per date with a struct maximum
    (events, then smaller ad_id), so no window has to sort a whole day.
    """
    per_pair = ads.groupBy("date", "ad_id").agg(
        F.count(F.lit(1)).alias("events"), _clicks().alias("clicks")
    )
    best = F.max(
        F.struct(
            F.col("events"),
            (-F.col("ad_id")).alias("neg_ad"),
            F.col("ad_id"),
            F.col("clicks"),
        )
    )
    return (
        per_pair.groupBy("date")
        .agg(best.alias("best"), F.sum("events").alias("day_events"))
        .select(
            "date",
            F.col("best.ad_id").alias("ad_id"),
            F.col("best.events").alias("events"),
            F.col("best.clicks").alias("clicks"),
            safe_ratio("best.events", "day_events").alias("share"),
        )
    )


# ---------------------------------------------------------------- CTR


def per_ad_counts(ads: DataFrame) -> DataFrame:
    """Clicks and views per ad over the whole log."""
    return ads.groupBy("ad_id").agg(
        _clicks().alias("count_clicks"), _views().alias("count_views")
    )


def _clicked_and_viewed(ads: DataFrame) -> DataFrame:
    return (
        per_ad_counts(ads)
        .where((F.col("count_clicks") > 0) & (F.col("count_views") > 0))
        .withColumn("CTR", safe_ratio("count_clicks", "count_views"))
    )


def top_ctr(ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ads with the highest CTR among ads with both clicks and views."""
    return top_k(_clicked_and_viewed(ads), [F.desc("CTR"), F.asc("ad_id")], k).select(
        "ad_id", "count_clicks", "count_views", "CTR"
    )


def ctr_summary(ads: DataFrame) -> DataFrame:
    """Unweighted mean and exact median of per-ad CTR (ads with clicks and views)."""
    per_ad = _clicked_and_viewed(ads)
    median = exact_quantile(per_ad, [], "CTR", 0.5, "ctr_median")
    return per_ad.agg(F.avg("CTR").alias("ctr_mean")).select("ctr_mean", scalar(median, F.first("ctr_median")).alias("ctr_median"))


def _platform_group_ctr(ads: DataFrame) -> DataFrame:
    """CTR of each (ad, video flag, platform) group that has a view."""
    return (
        ads.groupBy("ad_id", "has_video", "platform")
        .agg(_clicks().alias("clicks"), _views().alias("views"))
        .where(F.col("views") > 0)
        .withColumn("ctr", safe_ratio("clicks", "views"))
    )


def _mean_and_median(groups: DataFrame, keys: list[str]) -> DataFrame:
    means = groups.groupBy(*keys).agg(F.avg("ctr").alias("ctr_avg"))
    medians = exact_quantile(groups, keys, "ctr", 0.5, "ctr_median").withColumnsRenamed({key: f"{key}_of" for key in keys})
    same = [means[key].eqNullSafe(medians[f"{key}_of"]) for key in keys]
    return means.join(medians, same, "left").select(*keys, "ctr_avg", "ctr_median")


def ctr_by_video(ads: DataFrame) -> DataFrame:
    """Mean and exact median CTR of (ad, platform) groups per video flag."""
    return _mean_and_median(_platform_group_ctr(ads), ["has_video"])


def ctr_by_video_platform(ads: DataFrame) -> DataFrame:
    """Mean and exact median CTR of (ad, platform) groups per video flag and platform."""
    return _mean_and_median(_platform_group_ctr(ads), ["has_video", "platform"])


def _day_ctr(ads: DataFrame, day: str) -> DataFrame:
    return (
        ads.where(F.col("date") == _day(day))
        .groupBy("ad_id")
        .agg(_clicks().alias("clicks"), _views().alias("views"))
        .where(F.col("views") > 0)
        .select(safe_ratio("clicks", "views").alias("ctr"))
    )


def ctr_quantile(ads: DataFrame, day: str = DEFAULT_DAY, p: float = 0.95) -> DataFrame:
    """Exact, linearly interpolated quantile ``p`` of one day's per-ad CTR."""
    found = exact_quantile(_day_ctr(ads, day), [], "ctr", p, "q95")
    return found.agg(F.first("q95").alias("q95"))  # one row, null without any ad


def ctr_quantile_approx(
    ads: DataFrame, day: str = DEFAULT_DAY, p: float = 0.95, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantile (Greenwald-Khanna sketch; rank error about 1/accuracy)."""
    return _day_ctr(ads, day).agg(F.percentile_approx("ctr", p, accuracy).alias("q95"))


def campaign_ctr_rank(ads: DataFrame, min_views: int = 1000, k: int = 20) -> DataFrame:
    """Campaigns with at least ``min_views`` views, ranked by overall CTR."""
    per_campaign = (
        ads.groupBy("campaign_union_id")
        .agg(_views().alias("views"), _clicks().alias("clicks"))
        .where(F.col("views") >= F.lit(min_views))
        .withColumn("ctr", safe_ratio("clicks", "views"))
    )
    return top_k(
        per_campaign, [F.desc_nulls_last("ctr"), F.asc("campaign_union_id")], k
    ).select("campaign_union_id", "views", "clicks", "ctr")


# ---------------------------------------------------------------- revenue


def revenue_by_date(ads: DataFrame) -> DataFrame:
    """Revenue per date (unordered; also valid on a stream)."""
    return ads.groupBy("date").agg(F.sum(ad_revenue()).alias("profit"))


def daily_revenue(ads: DataFrame) -> DataFrame:
    """Revenue per date from CPM views and CPC clicks, highest first."""
    return revenue_by_date(ads).orderBy(F.desc("profit"), F.asc("date"))


def revenue_breakdown(ads: DataFrame, keep_partial: bool = False) -> DataFrame:
    """View, click and total revenue per date, for dates with both kinds.

    One aggregate with two conditional sums replaces joining two grouped
    subqueries, so the log is scanned once.  ``keep_partial`` keeps dates
    with only one kind of revenue as well.
    """
    per_date = ads.groupBy("date").agg(
        F.coalesce(F.sum(view_revenue()), F.lit(0.0)).alias("view_profit"),
        F.coalesce(F.sum(click_revenue()), F.lit(0.0)).alias("click_profit"),
    )
    if not keep_partial:
        per_date = per_date.where((F.col("view_profit") > 0) & (F.col("click_profit") > 0))
    return per_date.withColumn("total_profit", F.col("view_profit") + F.col("click_profit"))


def campaign_daily_summary(ads: DataFrame) -> DataFrame:
    """Views, clicks, CTR and revenue per campaign and date."""
    return (
        ads.groupBy("date", "campaign_union_id")
        .agg(
            _views().alias("views"),
            _clicks().alias("clicks"),
            F.sum(ad_revenue()).alias("revenue"),
        )
        .select(
            "date",
            "campaign_union_id",
            "views",
            "clicks",
            safe_ratio("clicks", "views").alias("ctr"),
            "revenue",
        )
    )


def client_revenue(ads: DataFrame) -> DataFrame:
    """Revenue, distinct ads and distinct active days per advertiser client.

    Rows are first folded to one per (client, ad, date), so the two distinct
    counts work on that small table instead of expanding the raw log.
    """
    folded = ads.groupBy("client_union_id", "ad_id", "date").agg(
        F.sum(ad_revenue()).alias("revenue")
    )
    return folded.groupBy("client_union_id").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("date").alias("days"),
        F.sum("revenue").alias("revenue"),
    )


# ---------------------------------------------------------------- platforms


def _share_columns() -> list[F.Column]:
    den = F.count("platform")
    shares = {p: F.try_divide(count_where(F.col("platform") == p).cast("double"), den) for p in ("ios", "android", "web")}
    return [shares["ios"].alias("ios"), shares["android"].alias("android"), shares["web"].alias("web")]


def _with_check_total(df: DataFrame) -> DataFrame:
    return df.withColumn("checkTotal", F.col("ios") + F.col("android") + F.col("web"))


def platform_share(ads: DataFrame) -> DataFrame:
    """Share of views on ios, android and web (NULL platforms left out), and their sum."""
    return _with_check_total(ads.where(is_event("view")).agg(*_share_columns()))


def platform_share_daily(ads: DataFrame) -> DataFrame:
    """Per-date share of views on ios, android and web, and their sum."""
    return _with_check_total(ads.where(is_event("view")).groupBy("date").agg(*_share_columns()))


# ---------------------------------------------------------------- anomalies


def _per_pair_event(ads: DataFrame) -> DataFrame:
    """One row per (ad, platform, event kind): earliest time and number of rows."""
    return ads.groupBy("ad_id", "platform", "event").agg(
        F.min("time").alias("time"), F.count(F.lit(1)).alias("events")
    )


def platform_first_events(ads: DataFrame) -> DataFrame:
    """One row per (ad, platform): earliest time, earliest click, earliest view, views, rows,
    and whether the first event is a click.

    A click wins a tie with any other event at the earliest time, so the first
    event is a click exactly when the earliest click time equals the earliest
    time.  Every aggregate is a primitive minimum or count, so this is one
    code-generated hash aggregate with partial aggregation before the shuffle.
    """
    return (
        ads.groupBy("ad_id", "platform")
        .agg(
            F.min("time").alias("first_time"),
            F.min(F.when(is_event("click"), F.col("time"))).alias("first_click"),
            F.min(F.when(is_event("view"), F.col("time"))).alias("first_view"),
            _views().alias("views"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("first_is_click", F.coalesce(F.col("first_click") == F.col("first_time"), F.lit(False)))
    )


def never_viewed(ads: DataFrame) -> DataFrame:
    """Ads with no view: sorted distinct non-NULL platforms and their number of rows.

    Platforms are collected from the per-(ad, platform, event) rows, so each
    set holds at most one entry per platform however many events an ad has.
    """
    return (
        _per_pair_event(ads)
        .groupBy("ad_id")
        .agg(
            F.sum(F.when(is_event("view"), F.col("events")).otherwise(0)).alias("views"),
            F.array_sort(F.collect_set("platform")).alias("platforms_list"),
            F.sum("events").alias("number_misclicks"),
        )
        .where(F.col("views") == 0)
        .select("ad_id", "platforms_list", "number_misclicks")
    )


NEVER_VIEWED_EVENT_COLUMNS = [
    "time",
    "ad_cost",
    "ad_cost_type",
    "platform",
    "target_audience_count",
    "client_union_id",
    "campaign_union_id",
    "has_video",
]


def never_viewed_events(ads: DataFrame) -> DataFrame:
    """Every raw event of the ads that were never viewed, repeats kept.

    The never-viewed ids come from one aggregate; the semi join against them
    is planned by adaptive execution, which broadcasts the id list when it is
    small and otherwise shuffles with skew splitting.  Views cannot belong to
    these ads, so they are left out before the join and never shuffled.
    """
    ids = per_ad_counts(ads).where(F.col("count_views") == 0).select("ad_id")
    others = ads.where(~F.coalesce(is_event("view"), F.lit(False)))
    return others.join(ids, "ad_id", "left_semi").select(*NEVER_VIEWED_EVENT_COLUMNS)


def click_before_view(ads: DataFrame) -> DataFrame:
    """Ads whose earliest click is strictly before their earliest view."""
    return (
        ads.groupBy("ad_id")
        .agg(
            F.min(F.when(is_event("click"), F.col("time"))).alias("firstClick"),
            F.min(F.when(is_event("view"), F.col("time"))).alias("firstView"),
        )
        .where(F.col("firstClick") < F.col("firstView"))
    )


def first_event_click(ads: DataFrame) -> DataFrame:
    """(ad, platform) groups whose earliest event is a click (a tie goes to the click)."""
    return (
        platform_first_events(ads)
        .where(F.col("first_is_click"))
        .select("ad_id", "platform", F.lit("click").alias("first_event"))
    )


def first_event_click_count(ads: DataFrame) -> DataFrame:
    """Exact number of ads having a platform whose earliest event is a click."""
    return first_event_click(ads).agg(F.count_distinct("ad_id").alias("countBugs"))


def first_event_click_count_approx(ads: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimate of :func:`first_event_click_count`."""
    return first_event_click(ads).agg(approx_distinct("ad_id", lg_k).alias("countBugs"))


def anomaly_flags(ads: DataFrame) -> DataFrame:
    """One row per ad with any tracking anomaly, and which ones it has.

    All three checks come from one per-(ad, platform) aggregate: an ad was
    never viewed when no platform group has a view, clicked before its first
    view when its earliest click precedes its earliest view, and each platform
    group whose first event is a click is counted.
    """
    return (
        platform_first_events(ads)
        .groupBy("ad_id")
        .agg(
            (F.sum("views") == 0).alias("never_viewed"),
            F.min("first_click").alias("firstClick"),
            F.min("first_view").alias("firstView"),
            count_where(F.col("first_is_click")).alias("first_click_platforms"),
        )
        .withColumn(
            "click_before_view",
            F.coalesce(F.col("firstClick") < F.col("firstView"), F.lit(False)),
        )
        .where(
            F.col("never_viewed")
            | F.col("click_before_view")
            | (F.col("first_click_platforms") > 0)
        )
        .select("ad_id", "never_viewed", "click_before_view", "first_click_platforms")
    )


# ---------------------------------------------------------------- data quality


def duplicate_events(ads: DataFrame) -> DataFrame:
    """Per logging date: all rows, distinct rows, and exact repeats (resent events).

    Rows are grouped on every column; no key is hot, because a hot ad still has
    distinct times.  Nearly all rows differ, so they are shuffled first: folding
    them before would hold a whole input split in memory and save little.
    """
    per_row = ads.repartition(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("date")
        .agg(F.sum("copies").alias("events"), F.count(F.lit(1)).alias("distinct_events"))
        .withColumn("repeated_rows", F.col("events") - F.col("distinct_events"))
    )


def hourly_activity(ads: DataFrame, tz: str = "+00:00") -> DataFrame:
    """Events, views and clicks per hour of day (in ``tz``), to see when spikes start."""
    return ads.groupBy(local_hour("time", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("count_events"),
        _views().alias("count_views"),
        _clicks().alias("count_clicks"),
    )


def logging_date_mismatch(ads: DataFrame) -> DataFrame:
    """Per logging date: events, events whose logging date is not the UTC date of
    their time, and the longest delay of an event logged after its own date ended.

    ``max_delay_seconds`` is the start of the logging date (UTC midnight) minus
    the event time in whole seconds (rounded down), over events logged on a
    later date than they happened; NULL when there are none.  A few minutes
    means midnight spill-over, days mean late delivery.
    """
    event_day = local_date("time", "+00:00")
    day_start_us = F.unix_date(F.col("date")).cast("bigint") * F.lit(86_400_000_000)
    delay = F.floor((day_start_us - F.unix_micros(F.col("time"))) / F.lit(1_000_000)).cast("bigint")
    later = F.col("date") > event_day
    return ads.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        count_where(event_day != F.col("date")).alias("mismatched"),
        F.max(F.when(later, delay)).alias("max_delay_seconds"),
    )


def spike_days(ads: DataFrame, ratio: float = 20.0, min_events: int = 100) -> DataFrame:
    """(date, ad) pairs whose events are at least ``ratio`` times that date's median ad.

    The median is over the per-ad event counts of all ads active that date;
    ``min_events`` keeps quiet days from flagging ads with a handful of rows.
    Events are folded per (date, ad) and kept in the shared checkpoint folder, so
    the log is read once; the per-date medians are one row per date, so
    attaching them is a join against a tiny table.
    """
    shared_dir(ads.sparkSession)
    per_pair = ads.groupBy("date", "ad_id").agg(
        F.count(F.lit(1)).alias("events"), _clicks().alias("clicks")
    ).checkpoint()
    medians = exact_quantile(per_pair, ["date"], "events", 0.5, "day_median_events")
    return (
        per_pair.join(medians, "date")
        .where(
            (F.col("events") >= F.lit(ratio) * F.col("day_median_events"))
            & (F.col("events") >= F.lit(min_events))
        )
        .withColumn("ratio", F.col("events") / F.col("day_median_events"))
    )


def platform_ctr_daily(ads: DataFrame) -> DataFrame:
    """Views, clicks and CTR per date and platform (NULL platform its own group)."""
    return platform_daily(ads).withColumn("ctr", safe_ratio("count_clicks", "count_views"))


# ---------------------------------------------------------------- layout


def spread(ads: DataFrame, n: int = 4, shuffle: bool = True) -> DataFrame:
    """Spread the log over exactly ``n`` partitions, or merge into at most ``n``.

    With ``shuffle`` rows are dealt out in turn (a full shuffle);
    without, neighbouring partitions are merged in place, which moves no data.

    The ``n`` tasks may have much to read, so rows of one ad are brought together
    and sorted first, in tasks of bounded size, which makes them compress well.
    As all columns are sorted by, a task that runs again deals its rows out the
    same way.
    """
    if not shuffle:
        return ads.coalesce(n)
    first = ["ad_id", "platform", "event", "time"]
    in_order = ads.hint("rebalance", "ad_id").sortWithinPartitions(*first, *[c for c in ads.columns if c not in first])
    turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n)).cast("int")
    return in_order.withColumn("__turn", turn).repartitionById(n, F.col("__turn")).drop("__turn")


# ---------------------------------------------------------------- runners


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def ad_daily_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity(_events(spark, data_dir))


def ad_unique_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_counts(_events(spark, data_dir))


def ad_unique_counts_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_counts_approx(_events(spark, data_dir))


def ad_activity_on_day_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return activity_on_day(_events(spark, data_dir), day)


def ad_platform_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_daily(_events(spark, data_dir))


def ad_drilldown_query(spark: SparkSession, data_dir: str, ad: int = DEFAULT_AD) -> DataFrame:
    return drilldown(_events(spark, data_dir), ad)


def ad_top_clicked_history_query(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, k: int = 10
) -> DataFrame:
    return top_clicked_history(_events(spark, data_dir), day, k)


def ad_top_ctr_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_ctr(_events(spark, data_dir), k)


def ad_ctr_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_summary(_events(spark, data_dir))


def ad_never_viewed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return never_viewed(_events(spark, data_dir))


def ad_never_viewed_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return never_viewed_events(_events(spark, data_dir))


def ad_ctr_by_video_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_by_video(_events(spark, data_dir))


def ad_ctr_by_video_platform_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_by_video_platform(_events(spark, data_dir))


def ad_ctr_quantile_query(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, p: float = 0.95
) -> DataFrame:
    return ctr_quantile(_events(spark, data_dir), day, p)


def ad_ctr_quantile_approx_query(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, p: float = 0.95
) -> DataFrame:
    return ctr_quantile_approx(_events(spark, data_dir), day, p)


def ad_daily_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(_events(spark, data_dir))


def ad_revenue_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_breakdown(_events(spark, data_dir))


def ad_platform_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_share(_events(spark, data_dir))


def ad_platform_share_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_share_daily(_events(spark, data_dir))


def ad_click_before_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_before_view(_events(spark, data_dir))


def ad_first_event_click_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_click(_events(spark, data_dir))


def ad_first_event_click_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_click_count(_events(spark, data_dir))


def ad_first_event_click_count_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_click_count_approx(_events(spark, data_dir))


def ad_anomaly_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_flags(_events(spark, data_dir))


def ad_campaign_ctr_rank_query(
    spark: SparkSession, data_dir: str, min_views: int = 1000, k: int = 20
) -> DataFrame:
    return campaign_ctr_rank(_events(spark, data_dir), min_views, k)


def ad_daily_top_ad_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_ad(_events(spark, data_dir))


def ad_campaign_daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_daily_summary(_events(spark, data_dir))


def ad_client_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_revenue(_events(spark, data_dir))


def ad_duplicate_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_events(_events(spark, data_dir))


def ad_hourly_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_activity(_events(spark, data_dir))


def ad_logging_date_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return logging_date_mismatch(_events(spark, data_dir))


def ad_spike_days_query(spark: SparkSession, data_dir: str, ratio: float = 20.0, min_events: int = 100) -> DataFrame:
    return spike_days(_events(spark, data_dir), ratio, min_events)


def ad_platform_ctr_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_ctr_daily(_events(spark, data_dir))


def ad_events_repartition_query(
    spark: SparkSession,
    data_dir: str,
    n: int = 4,
    shuffle: bool = True,
    out: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The log over ``n`` partitions; with ``out``, also written as one file per partition."""
    spread_out = spread(_events(spark, data_dir), n, shuffle)
    if out is not None:
        write_partition_files(spread_out, out, fmt)
    return spread_out
