"""Results that are kept between runs: the incremental ad report and saved survival pipelines."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.jobs import ad_report_job, passenger_survival_job
from quarry.ml import model_store
from quarry.plans import ad_tables_sql
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

COLUMNS = ", ".join(f"{name} {kind}" for name, kind in ad_report_job.EVENT.items()) + ", arrival_no long, received_at timestamp"


def arrival(day, event, number, platform="web", cost=1000.0, logged=1):
    time = datetime(2021, 3, logged, 12, tzinfo=timezone.utc)
    kind = "CPC" if event == "click" else "CPM"
    return (date(2021, 3, logged), time, event, platform, 7, 1, 1, kind, cost, 0, 10, number, datetime(2021, 3, day, 23, 59, tzinfo=timezone.utc))


def report(spark, store):
    return {r.date.day: tuple(r)[1:] for r in ad_report_job.current_report(spark, store).collect()}


def test_report_counts_each_event_in_the_run_that_first_brings_it(spark):
    store = fresh_dir(spark, "t-report")
    days = {
        1: [arrival(1, "view", 1), arrival(1, "view", 2), arrival(1, "click", 3, None), arrival(1, "click", 4, None)],
        2: [arrival(2, "view", 5), arrival(2, "click", 6, None), arrival(2, "other", 7, logged=2)],
        3: [arrival(3, "view", 8, "ios"), arrival(3, "other", 9, logged=2)],
    }
    for day, rows in days.items():
        run_date, arrivals = date(2021, 3, day), spark.createDataFrame(rows, COLUMNS)
        assert ad_report_job.refresh(arrivals, run_date, store)
        before = report(spark, store)
        assert not ad_report_job.refresh(arrivals, run_date, store) and report(spark, store) == before
    assert before == {1: (3, 2, 1, 1002.0, 2, date(2021, 3, 3)), 2: (1, 0, 0, 0.0, 1, date(2021, 3, 2))}
    written = spark.read.parquet(f"{store}/report").groupBy("date").count().collect()
    assert {r.date.day: r["count"] for r in written} == {1: 2, 2: 1}  # no run rewrites dates it does not change


@pytest.mark.parametrize("broadcast_rows", [0, ad_report_job.BROADCAST_ROWS])
def test_late_arrivals_are_compared_with_the_events_they_may_repeat(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ad_report_job, "BROADCAST_ROWS", broadcast_rows)
    compared, find = [], ad_report_job._known_events
    monkeypatch.setattr(ad_report_job, "_known_events", lambda *given: compared.append(find(*given)) or compared[-1])
    store, second = fresh_dir(spark, "t-report"), timedelta(seconds=1)
    first = [row[:1] + (row[1] + n * second,) + row[2:] for n in range(50) for row in [arrival(1, "view", n, None)]]
    late = [arrival(2, "view", 50, None), arrival(2, "click", 51, None), arrival(2, "view", 52, logged=2)]
    assert ad_report_job.refresh(spark.createDataFrame(first, COLUMNS), date(2021, 3, 1), store)
    assert ad_report_job.refresh(spark.createDataFrame(late, COLUMNS), date(2021, 3, 2), store)
    assert report(spark, store) == {1: (51, 50, 1, 1050.0, 2, date(2021, 3, 2)), 2: (1, 1, 0, 1.0, 1, date(2021, 3, 2))}
    assert [known.count() for known in compared] == [0, 1]


def test_a_run_that_died_leaves_no_trace(spark, monkeypatch):
    store, arrivals = fresh_dir(spark, "t-report"), spark.createDataFrame([arrival(1, "view", 1)], COLUMNS)
    with monkeypatch.context() as broken:
        broken.setattr(ad_report_job.F, "greatest", lambda *_: F.raise_error(F.lit("stopped for the test")).cast("date"))
        with pytest.raises(Exception, match="stopped for the test"):
            ad_report_job.refresh(arrivals, date(2021, 3, 1), store)
    assert spark.read.parquet(f"{store}/events").count() == 1 and report(spark, store) == {}
    assert ad_report_job.refresh(arrivals, date(2021, 3, 1), store)
    assert report(spark, store) == {1: (1, 1, 0, 1.0, 1, date(2021, 3, 1))}


def test_daily_runs_equal_a_full_rebuild(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same(ad_report_job.ad_daily_report_refresh_query(spark, data_dir), data_dir, ad_tables_sql.DAILY_REPORT)


def test_saved_pipeline_scores_passengers_without_a_label(spark, data_root):
    passengers, store = read_table(spark, f"{data_root}/sf0.01", "passengers"), fresh_dir(spark, "t-survival")
    fitted = passenger_survival_job.train(passengers, store)
    odd = [(-1, None, 3, "n", "other", None, 0, 0, "t", 8.0, None, "X"), (-2, 0, 1, "n", "male", 4.0, 0, 0, "t", None, None, "S")]
    rows = passengers.unionByName(spark.createDataFrame(odd, passengers.schema))
    got = {r.PassengerId: r for r in passenger_survival_job.score(rows.drop("Survived"), model_store.load_current(spark, store)).collect()}
    assert len(got) == rows.count() and 0 <= got[-1].probability <= 1 and got[-2].probability is got[-2].prediction is None
    assert got == {r.PassengerId: r for r in passenger_survival_job.score(rows, fitted).collect()}
    known = {r.PassengerId: r.Survived for r in passengers.collect() if got[r.PassengerId].prediction is not None}
    assert all(got[i].prediction == (got[i].probability > 0.5) for i in known)
    right = sum(got[i].prediction == label for i, label in known.items())
    assert right >= max(sum(known.values()), len(known) - sum(known.values()))
    ages = passengers.where("Age is null").select("PassengerId").limit(1)
    alone = passenger_survival_job.score(passengers.join(ages, "PassengerId", "left_semi"), fitted).first()
    assert alone == got[alone.PassengerId]  # other rows that are scored change nothing


def test_a_new_pipeline_takes_the_place_of_the_old_one(spark, data_root):
    passengers, store = read_table(spark, f"{data_root}/odd", "passengers"), fresh_dir(spark, "t-survival")
    passenger_survival_job.train(passengers, store, numTrees=2)
    first = spark.read.parquet(f"{store}/published").first().version
    passenger_survival_job.train(passengers, store, numTrees=3)
    assert model_store.load_current(spark, store).stages[-1].getNumTrees == 3
    model_store.make_current(spark, store, first)
    assert model_store.load_current(spark, store).stages[-1].getNumTrees == 2
