"""Storage layout jobs over the given tables: format round trips and date folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir
from quarry.sources.roundtrip import csv_roundtrip, export_roundtrip, partitioned_roundtrip
from quarry.sources.tables import read_table, table_path


def passenger_export_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers through CSV (with header), JSON lines and Parquet and back."""
    return export_roundtrip(read_table(spark, data_dir, "passengers"), fresh_dir(spark, "passenger-export"))


def taxi_trip_csv_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rewritten as headed CSV files, written in parallel, re-read without a schema, compared."""
    return csv_roundtrip(spark, table_path(data_dir, "taxi_trips"), fresh_dir(spark, "trips-csv"))


def ad_events_by_date_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad event log rewritten with one folder per date and read back."""
    return partitioned_roundtrip(read_table(spark, data_dir, "ad_events"), fresh_dir(spark, "ads-by-date"))
