"""Ad queries on small hand-built event tables with the tricky cases spelled out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import ads
from quarry.plans.ad_features import ad_features
from quarry.sources.tables import read_table

COLUMNS = (
    "date date, time timestamp, event string, platform string, ad_id bigint, client_union_id bigint, "
    "campaign_union_id bigint, ad_cost_type string, ad_cost double, has_video int, target_audience_count bigint"
)

T0 = dt.datetime(2021, 3, 2, 10, 0, 0)


def ev(ad, event, minutes, platform="ios", cost_type="CPM", cost=100.0, video=0, audience=1000, day=None):
    t = T0 + dt.timedelta(minutes=minutes)
    return (day or t.date(), t, event, platform, ad, ad // 10, ad // 2, cost_type, cost, video, audience)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        # ad 1: clicks only, never viewed, platforms ios and NULL
        ev(1, "click", 0),
        ev(1, "click", 5, platform=None),
        # ad 2: views only
        ev(2, "view", 0),
        ev(2, "view", 1, platform="web"),
        # ad 3: click and view at the same instant
        ev(3, "click", 10),
        ev(3, "view", 10),
        # ad 4: view on web first, then a click on ios later
        ev(4, "view", 0, platform="web"),
        ev(4, "click", 3, platform="ios"),
        # ad 5: click strictly before first view, repeated row kept
        ev(5, "click", 1, platform="android", cost_type="CPC", cost=2.0),
        ev(5, "click", 1, platform="android", cost_type="CPC", cost=2.0),
        ev(5, "view", 7, platform="android", cost_type="CPC", cost=2.0),
        # ad 6: audience changes midway; earliest row decides the attributes
        ev(6, "view", 30, audience=500, cost_type="CPC", cost=9.0),
        ev(6, "view", 20, audience=700, cost_type="CPM", cost=8.0),
        ev(6, "click", 40, audience=500, cost_type="CPC", cost=9.0),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def ids(df):
    return sorted(r["ad_id"] for r in df.select("ad_id").distinct().collect())


def test_never_viewed(events):
    out = {r["ad_id"]: r for r in ads.never_viewed(events).collect()}
    assert list(out) == [1]
    assert out[1]["platforms_list"] == ["ios"]
    assert out[1]["number_misclicks"] == 2
    raw = ads.never_viewed_events(events).collect()
    # Only ad 1 has campaign 0 (ad_id // 2) in this table.
    assert len(raw) == 2 and {r["campaign_union_id"] for r in raw} == {0}
    assert {r["platform"] for r in raw} == {"ios", None}


def test_first_click_tie_goes_to_click_but_not_strictly_before(events):
    first = {(r["ad_id"], r["platform"]) for r in ads.first_event_click(events).collect()}
    assert (3, "ios") in first
    assert (1, "ios") in first and (1, None) in first
    assert (5, "android") in first
    assert (4, "ios") in first and (4, "web") not in first
    assert ids(ads.click_before_view(events)) == [5]
    assert ads.first_event_click_count(events).first()["countBugs"] == 4


def test_anomaly_flags_agree_with_parts(events):
    flags = {r["ad_id"]: r for r in ads.anomaly_flags(events).collect()}
    assert sorted(flags) == [1, 3, 4, 5]
    assert flags[1]["never_viewed"] and flags[1]["first_click_platforms"] == 2
    assert flags[5]["click_before_view"] and not flags[5]["never_viewed"]
    assert not flags[3]["click_before_view"] and flags[3]["first_click_platforms"] == 1


def test_top_ctr_needs_clicks_and_views(events):
    top = ads.top_ctr(events, k=10).collect()
    assert [r["ad_id"] for r in top] == [5, 3, 4, 6]
    assert top[0]["CTR"] == 2.0


def test_revenue_repeats_count_and_breakdown_needs_both(events):
    daily = {r["date"]: r["profit"] for r in ads.daily_revenue(events).collect()}
    # CPM views earn cost/1000, CPC clicks earn cost (the repeated click twice).
    views = 100.0 / 1000 * 4 + 8.0 / 1000
    clicks = 2.0 * 2 + 9.0
    assert daily[T0.date()] == pytest.approx(views + clicks)
    both = ads.revenue_breakdown(events).collect()
    assert both[0]["total_profit"] == pytest.approx(daily[T0.date()])


def test_platform_shares_sum_to_one(events):
    row = ads.platform_share(events).first()
    assert row["checkTotal"] == pytest.approx(1.0)


def test_ctr_quantile_interpolates(spark):
    # Per-ad CTRs of 1, 2, 3 and 10 (one view each): median 2.5, 0.95 quantile 8.95.
    rows = []
    for ad, clicks in [(1, 1), (2, 2), (3, 3), (4, 10)]:
        rows.append(ev(ad, "view", 0, day=dt.date(2021, 3, 19)))
        rows += [ev(ad, "click", 1 + i, day=dt.date(2021, 3, 19)) for i in range(clicks)]
    df = spark.createDataFrame(rows, COLUMNS)
    assert ads.ctr_quantile(df, "2021-03-19", 0.95).first()["q95"] == pytest.approx(8.95)
    assert ads.ctr_quantile(df, "2021-03-19", 0.5).first()["q95"] == pytest.approx(2.5)
    assert ads.ctr_summary(df).first()["ctr_median"] == pytest.approx(2.5)
    assert ads.ctr_quantile(df, "2021-03-20").first()["q95"] is None


def test_ad_features_take_earliest_row(events):
    f = {r["ad_id"]: r for r in ad_features(events).collect()}
    assert f[6]["target_audience_count"] == 700 and f[6]["is_cpm"] == 1 and f[6]["ad_cost"] == 8.0
    assert f[1]["ctr"] is None
    assert f[2]["ctr"] == 0.0


def test_top_clicked_tie_prefers_smaller_ad(spark):
    day = dt.date(2021, 3, 19)
    rows = [ev(ad, "click", 0, day=day) for ad in (7, 3, 5)] + [ev(3, "view", 5, day=dt.date(2021, 3, 1))]
    df = spark.createDataFrame(rows, COLUMNS)
    hist = ads.top_clicked_history(df, "2021-03-19", k=2).orderBy("date", "ad_id").collect()
    assert [(r["date"], r["ad_id"]) for r in hist] == [(dt.date(2021, 3, 1), 3), (day, 3), (day, 5)]


def test_approx_counts_close_to_exact(spark, data_root):
    data_dir = f"{data_root}/odd"
    exact = ads.ad_unique_counts_query(spark, data_dir).first()
    approx = ads.ad_unique_counts_approx_query(spark, data_dir).first()
    for c in ("ad_id_uniqueCount", "campaign_id_uniqueCount"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    e = ads.ad_first_event_click_count_query(spark, data_dir).first()["countBugs"]
    a = ads.ad_first_event_click_count_approx_query(spark, data_dir).first()["countBugs"]
    assert abs(a - e) <= 0.05 * e


def test_approx_quantile_rank_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/odd"
    events = ads._events(spark, data_dir)
    values = sorted(r["ctr"] for r in ads._day_ctr(events, ads.DEFAULT_DAY).collect())
    q = ads.ctr_quantile_approx(events).first()["q95"]
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    assert any(abs(r - 0.95 * n) <= max(0.01 * n, 1) for r in ranks)


def test_cross_checks_on_odd_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    events = ads._events(spark, data_dir)
    first_click_ads = set(ids(ads.first_event_click(events)))
    assert set(ids(ads.click_before_view(events))) <= first_click_ads
    assert set(ids(ads.never_viewed(events))) <= first_click_ads
    daily = {r["date"]: r["profit"] for r in ads.daily_revenue(events).collect()}
    for r in ads.revenue_breakdown(events).collect():
        assert r["total_profit"] == pytest.approx(daily[r["date"]])
    per_campaign = ads.campaign_daily_summary(events).groupBy("date").agg(F.sum("revenue").alias("r"))
    for r in per_campaign.collect():
        assert r["r"] == pytest.approx(daily[r["date"]])
    total_client = ads.client_revenue(events).agg(F.sum("revenue")).first()[0]
    assert total_client == pytest.approx(sum(daily.values()))
    for r in ads.platform_share_daily(events).collect():
        assert r["checkTotal"] == pytest.approx(1.0)


def test_repartition_keeps_rows(spark, data_root):
    events = ads._events(spark, f"{data_root}/sf0.001")
    spread = ads.spread(events, 5, shuffle=True)
    assert spread.rdd.getNumPartitions() == 5
    merged = ads.spread(spread, 2, shuffle=False)
    assert merged.rdd.getNumPartitions() <= 2
    assert merged.count() == events.count()


def test_repartition_sends_rows_of_an_ad_together(spark, data_root):
    parts = ads.spread(ads._events(spark, f"{data_root}/sf0.001"), 3).select("ad_id").rdd.glom().collect()
    ids = [[row.ad_id for row in part] for part in parts]
    assert max(map(len, ids)) - min(map(len, ids)) <= 8  # one for each task that deals rows out
    for part in ids:
        assert sum(a != b for a, b in zip(part, part[1:])) < 1.2 * len(set(part))


def test_distinct_events_are_shuffled_before_they_are_grouped(spark, data_root):
    plan = ads.duplicate_events(ads._events(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    steps = [line.strip(" :+-").split("(")[0].split(" ")[0] for line in plan.splitlines()]
    assert max(i for i, step in enumerate(steps) if step == "Exchange") > max(i for i, step in enumerate(steps) if step == "HashAggregate")


def test_revenue_breakdown_keep_partial(spark):
    only_cpm = [ev(1, "view", 0, day=dt.date(2021, 3, 5)), ev(2, "click", 0, cost_type="CPC", cost=3.0)]
    df = spark.createDataFrame(only_cpm, COLUMNS)
    assert ads.revenue_breakdown(df).count() == 0
    kept = {r["date"]: r for r in ads.revenue_breakdown(df, keep_partial=True).collect()}
    assert kept[dt.date(2021, 3, 5)]["click_profit"] == 0.0
    assert kept[dt.date(2021, 3, 5)]["total_profit"] == pytest.approx(0.1)


def test_first_rows_are_real_distinct_rows(spark, data_root):
    from quarry.plans import staff

    employee = read_table(spark, f"{data_root}/odd", "employee")
    rows = staff.first_rows(employee, 10).collect()
    assert len(rows) == 10 and len({r["id"] for r in rows}) == 10
    known = {(r["id"], r["name"], r["surname"]) for r in employee.select("id", "name", "surname").collect()}
    assert all((r["id"], r["name"], r["surname"]) in known for r in rows)
    assert staff.first_rows(employee.limit(3), 10).count() == 3


def test_daily_sketches_merge_to_the_whole_range(spark, data_root):
    events = read_table(spark, f"{data_root}/odd", "ad_events")
    exact = ads.unique_counts(events).first()
    merged = ads.distinct_from_sketches(ads.daily_distinct_sketches(events)).first()
    for c in ("ad_id_uniqueCount", "campaign_id_uniqueCount"):
        assert abs(merged[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_counts_of_nothing_are_zero(spark):
    empty = spark.createDataFrame([], COLUMNS)
    row = ads.unique_counts_approx(empty).first()
    assert row["ad_id_uniqueCount"] == 0 and row["campaign_id_uniqueCount"] == 0


@pytest.mark.parametrize("fmt,suffix", [("parquet", ".parquet"), ("text", ".txt")])
def test_repartition_writes_one_file_per_partition(spark, data_root, fmt, suffix):
    from quarry.session import fresh_dir

    out = fresh_dir(spark, "t-spread")
    df = ads.ad_events_repartition_query(spark, f"{data_root}/sf0.001", n=3, out=out, fmt=fmt)
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(out)
    assert files.count() == 3 and df.rdd.getNumPartitions() == 3
    back = spark.read.parquet(out) if fmt == "parquet" else spark.read.text(out)
    assert back.count() == read_table(spark, f"{data_root}/sf0.001", "ad_events").count()
