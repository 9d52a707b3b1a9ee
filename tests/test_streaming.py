"""Streaming reports over files landed in waves: restart resumes, results match batch."""

import datetime as dt

import pytest

from quarry.plans import ads
from quarry.session import fresh_dir
from quarry.streaming.ad_stream import run_report

COLUMNS = (
    "date date, time timestamp, event string, platform string, ad_id bigint, client_union_id bigint, "
    "campaign_union_id bigint, ad_cost_type string, ad_cost double, has_video int, target_audience_count bigint"
)


def ev(ad, event, minute, day=2, platform="ios", cost_type="CPM", cost=10.0):
    t = dt.datetime(2021, 3, day, 12, minute)
    return (t.date(), t, event, platform, ad, 1, 1, cost_type, cost, 0, 100)


WAVE_1 = [ev(1, "view", 5), ev(1, "click", 6), ev(2, "click", 1, cost_type="CPC"), ev(2, "click", 1, cost_type="CPC")]
# The late view of ad 2 is earlier than its click, so ad 2 stops starting with a click.
WAVE_2 = [ev(2, "view", 0), ev(3, "click", 0, day=1, platform=None), ev(1, "view", 3, day=3)]


def rows(df):
    """Rows as sorted tuples, floats rounded so summation order does not matter."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "report,batch",
    [
        ("daily_activity", ads.daily_activity),
        ("daily_revenue", ads.revenue_by_date),
        ("first_event_click", ads.first_event_click),
    ],
)
def test_stream_survives_restart_and_matches_batch(spark, report, batch):
    landing = fresh_dir(spark, "t-landing")
    checkpoint = fresh_dir(spark, "t-state")
    result = fresh_dir(spark, "t-result")
    schema = spark.createDataFrame(WAVE_1, COLUMNS).schema
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, COLUMNS).write.mode("append").parquet(landing)
        out = run_report(spark, report, landing, schema, checkpoint, result)
    expected = batch(spark.createDataFrame(WAVE_1 + WAVE_2, COLUMNS))
    assert rows(out) == rows(expected)
    # A third run with nothing new leaves the result unchanged (no row counted twice).
    again = run_report(spark, report, landing, schema, checkpoint, result)
    assert rows(again) == rows(expected)


def test_compacted_snapshot_gives_the_same_result(spark):
    from quarry.streaming.ad_stream import compact, read_daily_activity

    landing, checkpoint, result = fresh_dir(spark, "t-l"), fresh_dir(spark, "t-s"), fresh_dir(spark, "t-r")
    schema = spark.createDataFrame(WAVE_1, COLUMNS).schema
    spark.createDataFrame(WAVE_1, COLUMNS).write.mode("append").parquet(landing)
    run_report(spark, "daily_activity", landing, schema, checkpoint, result)
    snapshot = fresh_dir(spark, "t-snap")
    compact(spark, result, ["date"], snapshot)
    spark.createDataFrame(WAVE_2, COLUMNS).write.mode("append").parquet(landing)
    full = run_report(spark, "daily_activity", landing, schema, checkpoint, result)
    assert rows(read_daily_activity(spark, result, snapshot)) == rows(full)
    expected = ads.daily_activity(spark.createDataFrame(WAVE_1 + WAVE_2, COLUMNS))
    assert rows(full) == rows(expected)
