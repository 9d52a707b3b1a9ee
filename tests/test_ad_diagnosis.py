"""Drivers of change, traits of faulty ads and the log without resent events, on made-up rows with known answers."""

import datetime as dt

from quarry.plans import ad_diagnosis
from quarry.plans.ad_diagnosis import change_drivers, fault_traits
from quarry.streaming.ad_stream import EVENT_COLUMNS, run_report

SCHEMA = (
    "date date, event string, platform string, ad_id long, campaign_union_id long, client_union_id long, "
    "ad_cost_type string, has_video int"
)


def day(n):
    return dt.date(2021, 3, n)


def test_biggest_move_with_ties_gaps_and_null(spark):
    rows = (
        [(day(1), "view", "ios", 1, 1, 1, "CPM", 0)] * 3
        + [(day(1), "view", None, 2, 1, 1, "CPM", 0)]
        + [(day(4), "view", None, 2, 1, 1, "CPM", 0)] * 4
        + [(day(4), "click", "web", 2, 1, 1, "CPM", 0)]
    )
    found = {(r.date, r.metric, r.dimension): tuple(r)[3:] for r in change_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {key[0] for key in found} == {day(4)} and len(found) == 12
    # ios lost three views and the missing platform gained three: the named one comes first.
    assert found[day(4), "views", "platform"] == ("ios", 3, 0, 4, 4)
    assert found[day(4), "views", "ad_id"] == ("1", 3, 0, 4, 4)
    assert found[day(4), "clicks", "platform"] == ("web", 0, 1, 0, 1)


def test_faulty_ads_share_a_pair_of_values(spark):
    rows = [
        (day(2), "click", "ios", 1, 7, 1, "CPC", 0),
        (day(2), "click", "ios", 1, 7, 1, "CPC", 0),
        (day(2), "click", None, 2, 7, 1, "CPC", 0),
        (day(2), "view", "ios", 3, 8, 1, "CPC", 0),
        (day(3), "click", "ios", 3, 7, 1, "CPC", 0),
        (day(3), "view", "web", 4, 8, 1, "CPC", 0),
    ]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in fault_traits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["date", "2021-03-02", None, None] == (2, 1, (2 / 3) / (2 / 4))
    # Ad 3 was seen on that day and in that campaign, but never both in one row.
    assert found["date", "2021-03-02", "campaign_union_id", "7"] == (2, 0, 2.0)
    assert found["platform", None, None, None] == (1, 0, 2.0)
    assert not any("web" in key for key in found)


def test_no_faulty_ads_no_traits(spark):
    rows = [(day(2), "view", "ios", 1, 7, 1, "CPC", 0)]
    assert fault_traits(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert fault_traits(spark.createDataFrame([], SCHEMA)).count() == 0
    assert change_drivers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_that_gather_traits_follow_the_number_of_events(spark, monkeypatch, capsys):
    monkeypatch.setattr(ad_diagnosis, "EVENTS_PER_TASK", 2, raising=False)
    rows = [(day(2), "click", "ios", ad, 7, 1, "CPC", 0) for ad in range(200)]
    found = fault_traits(spark.createDataFrame(rows, SCHEMA))
    found.explain("extended")
    assert "RepartitionByExpression [ad_id" in (plan := capsys.readouterr().out) and "], 100" in plan
    assert {(r.faulty_ads, r.sound_ads, r.lift) for r in found.collect()} == {(200, 0, 1.0)}


def test_resent_events_stand_once_in_the_clean_log(spark, tmp_path):
    moment = [dt.datetime(2021, 3, 1, 12, m) for m in range(4)]
    event = (day(1), moment[0], "view", None, 1, 1, 1, "CPM", 2.5, 0, 100)
    other = (day(1), moment[0], "click", None, 1, 1, 1, "CPM", 2.5, 0, 100)
    schema = (
        "arrival_no long, received_at timestamp, date date, time timestamp, event string, platform string, ad_id long, "
        "client_union_id long, campaign_union_id long, ad_cost_type string, ad_cost double, has_video int, target_audience_count long"
    )
    landing, state, result = (str(tmp_path / name) for name in ("landing", "state", "result"))
    waves = [[(1, moment[2], *event), (2, moment[2], *other)], [(3, moment[3], *event), (4, moment[1], *event)]]
    for wave in waves:
        arrivals = spark.createDataFrame(wave, schema)
        arrivals.write.mode("append").parquet(landing)
        log = run_report(spark, "clean_log", landing, arrivals.schema, state, result)
    assert log.columns[:11] == list(EVENT_COLUMNS)
    assert sorted(map(tuple, log.collect())) == [(*other, moment[2], moment[2], 1), (*event, moment[1], moment[3], 3)]
