"""Sinks, round trips and splits: every row survives, splits are stable."""

import pytest
from pyspark.sql import functions as F
from quarry.session import fresh_dir
from quarry.sources.roundtrip import compare_multiset, csv_roundtrip, export_roundtrip, partitioned_roundtrip
from quarry.sources.tables import read_table, table_path

# Rows made up for the test: NULLs, an exact repeat, empty text, quotes and commas, non-ASCII.
ODD_ROWS = [
    (1, "plain", 1.5),
    (2, None, None),
    (2, None, None),  # exact repeat
    (3, "", 0.0),
    (4, "comma, and \"quotes\"", -2.25),
    (5, "ünïcödé", 1e300),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ODD_ROWS, "id long, s string, x double")


def test_export_roundtrip_keeps_rows(spark, small):
    out = {r["format"]: r for r in export_roundtrip(small, fresh_dir(spark, "t-export")).collect()}
    assert set(out) == {"csv", "json", "parquet"}
    for r in out.values():
        assert r["rows"] == len(ODD_ROWS) and r["same_rows"]


def test_compare_multiset_sees_a_missing_repeat(spark, small):
    fewer = small.dropDuplicates()
    row = compare_multiset(small, fewer).first()
    assert row["rows"] == len(ODD_ROWS) - 1 and not row["same"]


def test_partitioned_roundtrip_prunes_dates(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.001", "ad_events")
    path = fresh_dir(spark, "t-bydate")
    back = partitioned_roundtrip(events, path)
    assert back.schema == events.schema
    assert compare_multiset(events, back).first()["same"]
    plan = back.where(F.col("date") == "2021-03-19")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_csv_roundtrip_reports_types(spark, data_root):
    out = {r["format"]: r for r in csv_roundtrip(spark, table_path(f"{data_root}/sf0.001", "taxi_trips"), fresh_dir(spark, "t-tcsv")).collect()}
    assert out["parquet"]["string_columns"] == 1 and out["csv"]["string_columns"] == 9
    assert out["parquet"]["rows"] == out["csv"]["rows"]
    assert out["csv"]["bytes"] > 0 and out["parquet"]["bytes"] > 0


def test_bounded_files_per_date(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.001", "ad_events").repartition(6)
    path = fresh_dir(spark, "t-bydate-spread")
    back = partitioned_roundtrip(events, path, files_per_value=2)
    assert compare_multiset(events, back).first()["same"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(path)
    per_date = files.select(F.regexp_extract("path", "date=([0-9-]+)", 1).alias("d")).groupBy("d").count()
    assert per_date.agg(F.max("count")).first()[0] <= 2
