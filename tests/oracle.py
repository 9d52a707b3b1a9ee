"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "ad_events",
    "ad_arrivals",
    "taxi_trips",
    "taxi_cars",
    "passengers",
    "employee",
    "company",
    "office",
    "text_lines",
    "pet_images",
    "wine_samples",
    "flower_samples",
    "regression_points",
]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def duck_rows(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    d = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        assert s == d
    else:
        cs, cd = Counter(s), Counter(d)
        assert cs == cd, (
            f"only in spark: {list((cs - cd).items())[:5]}; only in duckdb: {list((cd - cs).items())[:5]}"
        )
    return len(s)
