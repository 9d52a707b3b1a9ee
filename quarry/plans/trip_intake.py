"""Checks of the trip log before use: against itself, against the car register, and for impossible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table


def trip_faults(trips: DataFrame, cars: DataFrame, max_speed: float = 100.0) -> DataFrame:
    """Every trip row with ``faults``, the names of what is wrong with it, empty for a sound trip.

    - ``repeated``: the row equals another one; one of the copies is free of this fault.
    - ``no_taxi``: the taxi is null.
    - ``unknown_taxi``: the taxi is not in the register.
    - ``incomplete``: another value is null.
    - ``ends_early``: the trip ends before it starts.
    - ``too_fast``: it went faster than ``max_speed`` miles an hour; any distance in no time is.

    Copies are folded before the shuffle and dealt out again at the end, so a
    taxi with very many trips or copies needs no task of its own.
    """
    columns = trips.columns
    folded = trips.groupBy(*columns).agg(F.count("*").alias("copies"))
    register = cars.where("taxi_id is not null").select(F.col("taxi_id").alias("registered")).distinct()
    checked = folded.join(register, folded["taxi_id"] == F.col("registered"), "left")
    others = [F.col(name).isNull() for name in columns if name != "taxi_id"]
    incomplete = F.exists(F.array(*others), lambda missing: missing)
    faults = {
        "no_taxi": F.col("taxi_id").isNull(),
        "unknown_taxi": F.col("taxi_id").isNotNull() & F.col("registered").isNull(),
        "incomplete": incomplete,
        "ends_early": F.col("trip_end_timestamp") < F.col("trip_start_timestamp"),
        "too_fast": F.col("trip_miles") * 3600 > F.col("trip_seconds") * max_speed,
    }
    own = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in faults.items()]))
    each = checked.select(*columns, own.alias("own"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return each.select(*columns, F.when(F.col("copy") > 1, F.array_prepend("own", F.lit("repeated"))).otherwise(F.col("own")).alias("faults"))


def take_in(trips: DataFrame, cars: DataFrame, target: str, max_speed: float = 100.0) -> None:
    """Write sound trips to ``target/clean``, the others to ``target/quarantine``, and the rows per fault to ``target/faults``."""
    kept = fresh_dir(trips.sparkSession, "trip-faults")
    trip_faults(trips, cars, max_speed).write.parquet(kept)
    checked = trips.sparkSession.read.parquet(kept)
    write_parquet(checked.where("size(faults) = 0").drop("faults"), f"{target}/clean")
    write_parquet(checked.where("size(faults) > 0"), f"{target}/quarantine")
    write_parquet(checked.select(F.explode("faults").alias("fault")).groupBy("fault").agg(F.count("*").alias("trips")), f"{target}/faults")


def taxi_trip_intake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantined trips, read back from both tables."""
    target = fresh_dir(spark, "trip-intake")
    take_in(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_cars"), target)
    clean = spark.read.parquet(f"{target}/clean").withColumn("faults", F.array().cast("array<string>"))
    return clean.unionByName(spark.read.parquet(f"{target}/quarantine"))
