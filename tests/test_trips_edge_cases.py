"""Trip queries on hand-built rows: zones, NULL taxis, ties and statistics."""

import datetime as dt

import pytest

from quarry.operators.stats import correlation
from quarry.plans import trips

COLUMNS = (
    "taxi_id bigint, trip_start_timestamp timestamp, trip_end_timestamp timestamp, trip_seconds bigint, "
    "trip_miles double, fare double, tips double, trip_total double, payment_type string"
)


def trip(taxi, start, seconds=600, miles=1.0, fare=10.0, tips=1.0, payment="Cash", end=True):
    e = start + dt.timedelta(seconds=seconds) if end else None
    return (taxi, start, e, seconds, miles, fare, tips, fare + (tips or 0), payment)


def test_hours_and_dates_use_the_zone_not_the_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([trip(1, dt.datetime(2018, 1, 1, 22, 30, tzinfo=dt.timezone.utc))], COLUMNS)
        assert trips.peak_hour(df).first()["hour"] == 1
        assert trips.busiest_date(df).first()["date"] == dt.date(2018, 1, 2)
        assert trips.hourly_profile(df, tz="+00:00").first()["hour"] == 22
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_taxi_competes_and_known_only_mean(spark):
    t = dt.datetime(2018, 1, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = [trip(None, t)] * 3 + [trip(7, t)] * 3 + [trip(9, t, miles=2000.0)]
    df = spark.createDataFrame(rows, COLUMNS)
    top = trips.busiest_taxi(df, k=2).collect()
    assert [r["taxi_id"] for r in top] == [7, None]
    assert trips.high_mileage_taxis(df, 1000).first()["count"] == 1
    assert trips.mean_taxi_revenue(df).first()["avg_taxi_total"] == pytest.approx((33.0 + 11.0) / 2)


def test_correlation_skips_null_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (None, 9.0)], "x double, y double")
    row = correlation(df, "x", "y").first()
    assert row["corr"] == pytest.approx(0.98198, abs=1e-5)
    assert row["cov"] == pytest.approx(1.5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert correlation(const, "x", "y").first()["corr"] is None


def test_longest_tie_prefers_more_miles(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([trip(1, t, 900, None), trip(2, t, 900, 3.0), trip(3, t, 100, 50.0)], COLUMNS)
    assert trips.longest(df).first()["trip_miles"] == 3.0


def test_car_joins_multiply_and_shares_sum_to_one(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([trip(1, t), trip(1, t), trip(2, t), trip(None, t), trip(3, t)], COLUMNS)
    cars = spark.createDataFrame(
        [(1, "Norvik Eco"), (1, "norvik Van"), (2, "Sorensa"), (2, "Sorensa")], "taxi_id bigint, car_model string"
    )
    top = trips.top_car_model(df, cars, k=3).collect()
    assert [(r["car_model"], r["count"]) for r in top] == [("Norvik Eco", 2), ("Sorensa", 2), ("norvik Van", 2)]
    share = {r["make"]: r["share"] for r in trips.make_share(df, cars).collect()}
    assert sum(share.values()) == pytest.approx(1.0)
    assert share["Sorensa"] == pytest.approx(2 / 6)
    assert trips.top_make(cars).first()["make"] == "Sorensa"


def test_known_only_drops_the_null_taxi(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows = [trip(None, t, miles=600.0)] * 3 + [trip(7, t, miles=10.0)]
    df = spark.createDataFrame(rows, COLUMNS)
    assert trips.busiest_taxi(df).first()["taxi_id"] is None
    assert trips.busiest_taxi(df, known_only=True).first()["taxi_id"] == 7
    assert trips.high_mileage_taxis(df, 1000).first()["count"] == 1
    assert trips.high_mileage_taxis(df, 1000, known_only=True).first()["count"] == 0
