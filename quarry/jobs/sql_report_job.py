"""Batch job: run an analyst's SQL text over named tables and store the result.

Usage::

    python -m quarry.jobs.sql_report_job <sql_text> <target_folder> <name>=<parquet_path> ...

The text may use every table under the name given for it.  The names hold for
this query alone: it runs in a session of its own, so tables of the same name
elsewhere stay as they are.  A text with an error stores nothing, and an
existing target is an error.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.session import build_session, fresh_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import table_path

USAGE = "usage: sql_report_job <sql_text> <target_folder> <name>=<parquet_path> ..."
DAYS_PER_AD = "select ad_id, count(distinct date) as day_count from ad_log group by ad_id"


def run(spark: SparkSession, text: str, tables: Mapping[str, str], target: str) -> DataFrame:
    """Store the result of ``text`` over ``tables`` (name to Parquet path) in ``target`` and read it back."""
    own = spark.newSession()
    for name, path in tables.items():
        own.read.parquet(path).createOrReplaceTempView(name)
    write_parquet(own.sql(text), target)
    return spark.read.parquet(target)


def sql_text_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many dates each ad was logged, asked as SQL text."""
    return run(spark, DAYS_PER_AD, {"ad_log": table_path(data_dir, "ad_events")}, fresh_dir(spark, "sql-report"))


def main(argv: list[str]) -> int:
    if len(argv) < 3 or not all("=" in table for table in argv[2:]):
        print(USAGE, file=sys.stderr)
        return 2
    run(build_session("sql_report_job"), argv[0], dict(table.split("=", 1) for table in argv[2:]), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
