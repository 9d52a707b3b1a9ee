"""Small operators and column functions, checked on hand-built rows."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import (
    array_element,
    array_sorted_distinct,
    concat_text,
    first_word,
    safe_ratio,
    split_bucket,
    split_token,
)
from quarry.operators.relational import (
    anti_join,
    filter_above_average,
    filter_map_sum,
    semi_join,
    sql_over_views,
    top_k,
    union_all,
)
from quarry.operators.stats import describe_columns
from quarry.operators.stats import exact_quantile
from quarry.plans import ads
from quarry.sources.tables import read_table, scan_images


def test_sql_over_views_matches_dataframe_plan(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.001", "ad_events")
    text = """
        select date, count(*) as count_events,
               count_if(event = 'view') as count_views, count_if(event = 'click') as count_clicks
        from {ads_data} group by date
    """
    got = sorted(map(tuple, sql_over_views(spark, text, ads_data=events).collect()))
    assert got == sorted(map(tuple, ads.daily_activity(events).collect()))


def test_filter_map_sum(spark):
    df = spark.range(0, 1000)
    # Sum of squares of the even numbers below 1000.
    row = filter_map_sum(df, F.col("id") % 2 == 0, F.col("id") * F.col("id")).first()
    assert row["total"] == sum(i * i for i in range(0, 1000, 2))


def test_joins_with_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    keys = spark.createDataFrame([(1,), (None,)], "k long")
    assert [r["k"] for r in semi_join(left, keys, "k").collect()] == [1]
    # A NULL among the keys does not empty the anti join (unlike NOT IN).
    assert sorted(r["k"] for r in anti_join(left, keys, "k").collect() if r["k"] is not None) == [2]


def test_top_k_tie_prefers_smaller_key(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 4)], "k long, v long")
    assert [r["k"] for r in top_k(df, [F.desc("v"), F.asc("k")], 1).collect()] == [1]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("Alex", None, "a b  c", [3, 1, 3, 2]), ("Kate", "Smith", "x", [])],
        "name string, surname string, text string, arr array<int>",
    )
    rows = df.select(
        concat_text("name", F.lit(" "), "surname").alias("full"),
        split_token("text", " ", 1).alias("second"),
        split_token("text", " ", 5).alias("missing"),
        first_word("text").alias("first"),
        array_sorted_distinct("arr").alias("sorted"),
        array_element("arr", 1).alias("head"),
    ).collect()
    assert rows[0]["full"] == "Alex " and rows[1]["full"] == "Kate Smith"
    assert rows[0]["second"] == "b" and rows[0]["missing"] is None
    assert rows[0]["first"] == "a" and rows[1]["first"] == "x"
    assert rows[0]["sorted"] == [1, 2, 3] and rows[0]["head"] == 3 and rows[1]["head"] is None
    ratio = spark.createDataFrame([(1, 0), (1, 4)], "a long, b long").select(safe_ratio("a", "b").alias("r"))
    assert [r["r"] for r in ratio.collect()] == [None, 0.25]


def test_split_bucket_matches_python_md5(spark):
    import hashlib

    df = spark.createDataFrame([(7,), (123456,)], "k long").select("k", split_bucket("k").alias("b"))
    for r in df.collect():
        digest = hashlib.md5(f"42:{r['k']}".encode()).hexdigest()
        assert r["b"] == pytest.approx(int(digest[:8], 16) / 2**32)


def test_describe_and_above_average(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (5.0,)], "x double")
    row = describe_columns(df, ["x"]).first()
    assert row["count"] == 3 and row["mean"] == pytest.approx(8 / 3) and row["max"] == 5.0
    assert row["stddev"] == pytest.approx(np.std([1.0, 2.0, 5.0], ddof=1))
    assert [r["x"] for r in filter_above_average(df, "x").collect()] == [5.0]
    assert union_all([df, df]).count() == 8


def _bmp(seed):
    """A made-up 24x24 24-bit BMP image for the tests."""
    pixels = np.random.default_rng(seed).integers(0, 256, size=24 * 72, dtype=np.uint8).tobytes()
    header = b"BM" + struct.pack("<IHHI", 54 + len(pixels), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, 24, 24, 1, 24, 0, len(pixels), 2835, 2835, 0, 0)
    return header + info + pixels


def test_scan_images_reads_folders_and_drops_corrupt_files(spark, tmp_path):
    # Image files made up for the test, one of them deliberately not an image.
    rows = [("cats", "a.bmp", _bmp(1)), ("cats", "bad.bmp", b"not an image"), ("dogs", "b.bmp", _bmp(2))]
    for folder, name, content in rows:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_bytes(content)
    images = scan_images(spark, {0: str(tmp_path / "cats"), 1: str(tmp_path / "dogs")})
    got = sorted((r["label"], r["image"]["height"], r["image"]["nChannels"]) for r in images.collect())
    assert got == [(0, 24, 3), (1, 24, 3)]


def test_fixed_offset_and_region_zones_agree_with_convert_timezone(spark, data_root):
    from quarry.functions.columns import fixed_offset_seconds, local_date, local_hour, utc_wall_clock

    assert fixed_offset_seconds("+03:00") == 10800 and fixed_offset_seconds("UTC-5") == -18000
    assert fixed_offset_seconds("UTC") == 0 and fixed_offset_seconds("Europe/Moscow") is None
    trips = read_table(spark, f"{data_root}/odd", "taxi_trips")
    for tz in ["+03:00", "-05:30", "UTC", "America/New_York"]:
        slow = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock("trip_start_timestamp"))
        diff = trips.where(
            (local_hour("trip_start_timestamp", tz) != F.hour(slow))
            | (local_date("trip_start_timestamp", tz) != slow.cast("date"))
        )
        assert diff.count() == 0, tz


def test_exact_quantile_on_ties_even_counts_and_large_groups(spark):
    groups = {"one": [7.0], "even": [1.0, 2.0, 3.0, 10.0], "ties": [5.0] * 9 + [6.0], "big": [float(i * i % 7919) for i in range(9001)], None: [1.0, 2.0]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [("none", None), ("even", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.0, 0.5, 0.95, 1.0):
        got = {r["g"]: r["q"] for r in exact_quantile(df, ["g"], "v", p, "q").collect()}
        assert got == pytest.approx({key: float(np.quantile(values, p)) for key, values in groups.items()})
    assert exact_quantile(df, [], "v", 0.5, "q").collect()[0]["q"] == np.median([v for _, v in rows if v is not None])
    assert exact_quantile(df.where("false"), [], "v", 0.5, "q").collect() == []
