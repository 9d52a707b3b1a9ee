"""Physical plan shapes that matter at scale: one scan, pushed filters, bounded broadcasts."""

import pytest

from quarry.plans import ad_features, ads, passengers, staff, text, trips
from quarry.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def events(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "ad_events")


@pytest.mark.parametrize(
    "build",
    [
        ads.revenue_breakdown,
        ads.click_before_view,
        ads.never_viewed,
        ads.anomaly_flags,
        ads.first_event_click,
        ads.client_revenue,
        ads.daily_top_ad,
        ad_features.ad_features,
    ],
    ids=lambda f: f.__name__,
)
def test_single_scan(events, build):
    assert plan(build(events)).count("FileScan parquet") == 1


def test_day_filter_reaches_the_scan(events):
    p = plan(ads.activity_on_day(events, "2021-03-19"))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2021-03-19)]" in p
    assert "ReadSchema: struct<date:date,event:string,ad_id:bigint>" in p


def test_top_k_list_is_broadcast(events):
    p = plan(ads.top_clicked_history(events))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p and "TakeOrderedAndProject(limit=10" in p


def test_trips_fold_per_taxi_before_the_car_join(spark, data_root):
    d = f"{data_root}/sf0.001"
    p = plan(trips.top_car_model(read_table(spark, d, "taxi_trips"), read_table(spark, d, "taxi_cars")))
    join_at = p.index("Join")
    assert "HashAggregate(keys=[taxi_id" in p[join_at:]
    assert "ReadSchema: struct<taxi_id:bigint>" in p


def test_no_cross_join_for_global_figures(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in [
        staff.above_average_salary(read_table(spark, d, "employee")),
        passengers.features(read_table(spark, d, "passengers")),
        trips.make_share(read_table(spark, d, "taxi_trips"), read_table(spark, d, "taxi_cars")),
    ]:
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "Subquery" in p


@pytest.mark.parametrize(
    "build",
    [ads.daily_activity, ads.top_ctr, ads.ctr_summary, ads.never_viewed_events, ad_features.ad_features_split],
    ids=lambda f: f.__name__,
)
def test_no_python_in_ad_plans(events, build):
    p = plan(build(events))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_word_count_stays_in_the_jvm(spark, data_root):
    p = plan(text.word_count(read_table(spark, f"{data_root}/sf0.001", "text_lines")))
    assert "EvalPython" not in p
    assert "partial_count" in p


def test_medians_and_quantiles_hold_no_group_in_one_map(events):
    for report in (ads.spike_days, ads.ctr_summary, ads.ctr_by_video, ads.ctr_by_video_platform, ads.ctr_quantile):
        text = plan(report(events))
        assert "percentile_approx(" in text and "median(" not in text and "percentile(" not in text


def test_views_never_reach_the_never_viewed_join(events):
    assert "NOT coalesce((event" in plan(ads.never_viewed_events(events))
