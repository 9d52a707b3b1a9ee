"""Taxi trip analytics: counts, statistics, busiest taxis, hours and dates, car models.

Input ``taxi_trips``: ``taxi_id`` (may be NULL), ``trip_start_timestamp``,
``trip_end_timestamp``, ``trip_seconds``, ``trip_miles``, ``fare``, ``tips``,
``trip_total``, ``payment_type``.  ``taxi_cars``: ``taxi_id``, ``car_model``.

Hours and dates are wall-clock values in an explicit zone (a fixed UTC+3 by
default), computed from the instant itself, so results do not depend on the
session time zone.  Questions about car models first fold trips to one count
per taxi and only then meet the car table: the join sees one row per taxi,
however skewed the trip counts are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import DEFAULT_TZ, first_word, local_date, local_hour
from quarry.operators.relational import top_k, with_share
from quarry.operators.stats import correlation, describe_columns
from quarry.sources.tables import read_table


def trip_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("count"))


def miles_total_correlation(trips: DataFrame) -> DataFrame:
    return correlation(trips, "trip_miles", "trip_total")


def describe(trips: DataFrame) -> DataFrame:
    return describe_columns(trips, ["trip_total", "trip_miles"])


def rarest_payment(trips: DataFrame, k: int = 1) -> DataFrame:
    counts = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.asc("count"), F.asc_nulls_last("payment_type")], k)


def _known(trips: DataFrame, known_only: bool) -> DataFrame:
    return trips.where(F.col("taxi_id").isNotNull()) if known_only else trips


def busiest_taxi(trips: DataFrame, k: int = 1, known_only: bool = False) -> DataFrame:
    """Taxis with the most trips; the NULL taxi rows compete as one group unless ``known_only``."""
    counts = _known(trips, known_only).groupBy("taxi_id").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("taxi_id")], k)


def payment_averages(trips: DataFrame, payment: str = "Cash") -> DataFrame:
    return trips.where(F.col("payment_type") == F.lit(payment)).agg(
        *[
            F.avg(c).alias(f"avg_{c}")
            for c in ("trip_seconds", "trip_miles", "fare", "tips", "trip_total")
        ]
    )


def high_mileage_taxis(trips: DataFrame, miles: float = 1000, known_only: bool = False) -> DataFrame:
    """Number of taxis whose summed mileage is above ``miles`` (NULL taxi counts unless ``known_only``)."""
    per_taxi = _known(trips, known_only).groupBy("taxi_id").agg(F.sum("trip_miles").alias("miles"))
    return per_taxi.where(F.col("miles") > F.lit(miles)).agg(F.count(F.lit(1)).alias("count"))


def longest(trips: DataFrame, k: int = 1) -> DataFrame:
    known = trips.where(F.col("trip_seconds").isNotNull())
    return top_k(
        known, [F.desc("trip_seconds"), F.desc_nulls_last("trip_miles")], k
    ).select("trip_seconds", "trip_miles")


def mean_taxi_revenue(trips: DataFrame) -> DataFrame:
    per_taxi = (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(F.sum("trip_total").alias("total"))
    )
    return per_taxi.agg(F.avg("total").alias("avg_taxi_total"))


def peak_hour(trips: DataFrame, tz: str = DEFAULT_TZ, k: int = 1) -> DataFrame:
    counts = trips.groupBy(local_hour("trip_start_timestamp", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("hour")], k)


def count_in_hours(trips: DataFrame, tz: str = DEFAULT_TZ, lo: int = 6, hi: int = 12) -> DataFrame:
    hour = local_hour("trip_start_timestamp", tz)
    return trips.where((hour >= lo) & (hour < hi)).agg(F.count(F.lit(1)).alias("count"))


def top_tip_dates(trips: DataFrame, tz: str = DEFAULT_TZ, k: int = 3) -> DataFrame:
    """Dates (by trip end, in ``tz``) with the largest summed tips."""
    per_date = trips.groupBy(local_date("trip_end_timestamp", tz).alias("date")).agg(
        F.sum("tips").alias("tips_total")
    )
    return top_k(per_date, [F.desc_nulls_last("tips_total"), F.asc_nulls_last("date")], k)


def busiest_date(trips: DataFrame, tz: str = DEFAULT_TZ, k: int = 1) -> DataFrame:
    per_date = trips.groupBy(local_date("trip_start_timestamp", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(per_date, [F.desc("count"), F.asc_nulls_last("date")], k)


def hourly_profile(trips: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return trips.groupBy(
        local_date("trip_start_timestamp", tz).alias("date"),
        local_hour("trip_start_timestamp", tz).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("trip_total"))


def earnings_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("trip_miles"), F.lit(0.0)).alias("miles"),
        F.sum("fare").alias("fare_total"),
        F.coalesce(F.sum("tips"), F.lit(0.0)).alias("tips"),
        F.sum("trip_total").alias("trip_total"),
    )


def quality_flags(trips: DataFrame, absurd_miles: float = 1000.0) -> DataFrame:
    """Per taxi (NULL taxi as one group), trips with zero duration, a missing end
    time or an absurd mileage; only taxis with at least one such trip."""
    flags = trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("trip_seconds") == 0).alias("zero_seconds"),
        F.count_if(F.col("trip_end_timestamp").isNull()).alias("missing_end"),
        F.count_if(F.col("trip_miles") > F.lit(absurd_miles)).alias("absurd_miles"),
    )
    return flags.where((F.col("zero_seconds") + F.col("missing_end") + F.col("absurd_miles")) > 0)


def top_make(cars: DataFrame, k: int = 1) -> DataFrame:
    counts = cars.groupBy(first_word("car_model").alias("make")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("make")], k)


def _trips_per_car_row(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Trip counts paired with every car row of the same taxi.

    Trips are folded to one count per taxi before the join, so the join input
    is the fleet, not the trip log, and a busy taxi cannot skew it.
    """
    per_taxi = (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return per_taxi.join(cars.select("taxi_id", "car_model"), "taxi_id", "inner")


def top_car_model(trips: DataFrame, cars: DataFrame, k: int = 1) -> DataFrame:
    per_model = _trips_per_car_row(trips, cars).groupBy("car_model").agg(
        F.sum("trips").alias("count")
    )
    return top_k(per_model, [F.desc("count"), F.asc_nulls_last("car_model")], k)


def normalised_car_models(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Trip-car pairs per car model after trimming spaces and folding case.

    ``spellings`` is how many distinct stored spellings fold into the model,
    so a count above 1 shows where the as-stored ranking splits one model.
    NULL models stay one NULL group.
    """
    model = F.lower(F.trim(F.col("car_model")))
    return (
        _trips_per_car_row(trips, cars)
        .groupBy(model.alias("model"))
        .agg(F.sum("trips").alias("trips"), F.count_distinct("car_model").alias("spellings"))
    )


def shifts(trips: DataFrame, gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """Working shifts of each taxi, with trips, driving time and takings.

    A shift ends when no trip starts within ``gap`` after the latest end so
    far.  A trip without an end, or with one before its start, ends where it
    starts.  Trips without a taxi are left out.  A taxi's trips are folded to
    one row per start before they are put in order.
    """
    start = F.col("trip_start_timestamp")
    starts = (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id", start.alias("start"))
        .agg(
            F.max(F.greatest(start, "trip_end_timestamp")).alias("end"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_seconds").alias("seconds"),
            F.sum("trip_total").alias("total"),
        )
    )
    in_order = Window.partitionBy("taxi_id").orderBy("start")
    free_since = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        starts.withColumn("begins", F.coalesce(F.col("start") > free_since + F.lit(gap), F.lit(True)))
        .withColumn("shift", F.sum(F.col("begins").cast("int")).over(in_order))
        .groupBy("taxi_id", "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("trips"),
            F.coalesce(F.sum("seconds"), F.lit(0)).alias("driving_seconds"),
            F.sum("total").alias("takings"),
        )
        .drop("shift")
    )


def make_share(trips: DataFrame, cars: DataFrame) -> DataFrame:
    per_make = (
        _trips_per_car_row(trips, cars)
        .groupBy(first_word("car_model").alias("make"))
        .agg(F.sum("trips").alias("trips"))
    )
    return with_share(per_make, "trips")


# ---------------------------------------------------------------- runners


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_cars")


def taxi_trip_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_count(_trips(spark, data_dir))


def trip_miles_total_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return miles_total_correlation(_trips(spark, data_dir))


def trip_describe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_trips(spark, data_dir))


def trip_rarest_payment_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return rarest_payment(_trips(spark, data_dir), k)


def trip_busiest_taxi_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return busiest_taxi(_trips(spark, data_dir), k)


def trip_payment_averages_query(spark: SparkSession, data_dir: str, payment: str = "Cash") -> DataFrame:
    return payment_averages(_trips(spark, data_dir), payment)


def trip_high_mileage_taxis_query(spark: SparkSession, data_dir: str, miles: float = 1000) -> DataFrame:
    return high_mileage_taxis(_trips(spark, data_dir), miles)


def trip_longest_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return longest(_trips(spark, data_dir), k)


def trip_mean_taxi_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_taxi_revenue(_trips(spark, data_dir))


def trip_peak_hour_query(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, k: int = 1) -> DataFrame:
    return peak_hour(_trips(spark, data_dir), tz, k)


def trip_count_in_hours_query(
    spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, lo: int = 6, hi: int = 12
) -> DataFrame:
    return count_in_hours(_trips(spark, data_dir), tz, lo, hi)


def trip_top_tip_dates_query(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, k: int = 3) -> DataFrame:
    return top_tip_dates(_trips(spark, data_dir), tz, k)


def trip_busiest_date_query(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, k: int = 1) -> DataFrame:
    return busiest_date(_trips(spark, data_dir), tz, k)


def trip_hourly_profile_query(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return hourly_profile(_trips(spark, data_dir), tz)


def taxi_earnings_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings_summary(_trips(spark, data_dir))


def trip_quality_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_flags(_trips(spark, data_dir))


def car_top_make_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_make(_cars(spark, data_dir), k)


def trip_top_car_model_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_car_model(_trips(spark, data_dir), _cars(spark, data_dir), k)


def trip_car_model_normalised_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalised_car_models(_trips(spark, data_dir), _cars(spark, data_dir))


def trip_make_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_share(_trips(spark, data_dir), _cars(spark, data_dir))


def taxi_shifts_query(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    return shifts(_trips(spark, data_dir), gap)
