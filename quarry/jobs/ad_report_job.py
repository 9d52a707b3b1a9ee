"""Daily batch job: bring the stored ad report up to date with one day's arrivals.

Usage::

    python -m quarry.jobs.ad_report_job <arrivals_parquet> <run_date> <report_store>

The store is a folder with three tables that are only ever added to:

- ``events``: every distinct event with the run that brought it, in a folder for each date;
- ``report``: the report rows that each run changed;
- ``runs``: one row per finished run, written last.

A run reads the stored events of the dates it has arrivals for, and writes new
rows for the dates it changes, so its cost follows the day's arrivals, not the
age of the report.  Of a date with few late arrivals, only the stored events
that these may repeat are compared with them.  What a run has written counts only once the run is listed:
a run that died is simply repeated, and repeating a finished one does nothing.
One run at a time may write to a store.
"""

from __future__ import annotations

import sys
import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ad_revenue, count_where, is_event, local_date
from quarry.session import build_session, fresh_dir
from quarry.sources.tables import read_table

USAGE = "usage: ad_report_job <arrivals_parquet> <run_date> <report_store>"

EVENT = {
    "date": "date",
    "time": "timestamp",
    "event": "string",
    "platform": "string",
    "ad_id": "long",
    "client_union_id": "long",
    "campaign_union_id": "long",
    "ad_cost_type": "string",
    "ad_cost": "double",
    "has_video": "int",
    "target_audience_count": "long",
}
REPORT = {"date": "date", "events": "long", "views": "long", "clicks": "long", "revenue": "double", "runs": "long", "last_run": "date"}
SCHEMAS = {
    "events": EVENT | {"run": "string"},
    "report": REPORT | {"run": "string"},
    "runs": {"number": "long", "run_date": "date", "run": "string"},
}

# Late arrivals of a run that are sent to every task, at most; more are shuffled.
BROADCAST_ROWS = 200_000


def _schema(name: str) -> str:
    return ", ".join(f"{column} {kind}" for column, kind in SCHEMAS[name].items())


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(_schema(name)).parquet(f"{store}/{name}")


def _finished_runs(spark: SparkSession, store: str) -> list[Row]:
    """One row for each day since the report began; a new store begins with empty tables."""
    try:
        return _table(spark, store, "runs").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    for name in SCHEMAS:
        empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(column) for column, kind in SCHEMAS[name].items()])
        empty.write.mode("ignore").parquet(f"{store}/{name}")
    return []


def received_on(received_at: str = "received_at") -> Column:
    """The UTC date on which a row arrived."""
    return local_date(received_at, "+00:00")


def current_report(spark: SparkSession, store: str) -> DataFrame:
    """The report as of the last finished run: of each date, the row written last."""
    rows = _table(spark, store, "report").join(_table(spark, store, "runs").select("run", "number"), "run")
    latest = rows.groupBy("date").agg(F.max_by(F.struct(*REPORT), "number").alias("row"))
    return latest.select("row.*")


def _known_events(arrivals: DataFrame, days: list[Row], stored: DataFrame) -> DataFrame:
    """The stored events that ``arrivals`` may repeat.

    ``days`` has the number of arrivals and of stored events of each date.  Where
    more events are stored than arrived, which is so for late arrivals, only those
    of the same ad and time are taken, so that the rest need not be shuffled.
    """
    late = [day for day in days if (day.events or 0) > day.arrived]
    others = [day.date for day in days if day.events and day not in late]
    known = stored.where(F.col("date").isin(others))
    if not late:
        return known
    in_late = F.col("date").isin([day.date for day in late])
    wanted = arrivals.where(in_late).select("time", "ad_id").distinct()
    if sum(day.arrived for day in late) <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    older = stored.where(in_late)
    same = [older[name].eqNullSafe(wanted[name]) for name in wanted.columns]
    return known.unionByName(older.join(wanted, same, "left_semi"))


def refresh(arrivals: DataFrame, run_date: date, store: str) -> bool:
    """Add one day's arrivals to the report; returns False if that run was finished before.

    ``arrivals`` holds the rows received on ``run_date``.  Rows that are equal
    in all columns of the event, null platforms included, are one event, and it
    is new only in the first run that brings it.  Runs go in the order of their
    dates; of a run that is made up for later, the events count as new then.
    """
    spark = arrivals.sparkSession
    runs = _finished_runs(spark, store)
    if any(run.run_date == run_date for run in runs):
        return False
    number, run = 1 + max((run.number for run in runs), default=0), f"{run_date}-{uuid.uuid4().hex[:8]}"

    arrived = arrivals.groupBy("date").agg(F.count("*").alias("arrived"))
    days = arrived.join(current_report(spark, store).select("date", "events"), "date", "left").collect()
    known = _known_events(arrivals, days, _table(spark, store, "events").where(F.col("run").isin([run.run for run in runs])))
    both = arrivals.select(*EVENT, F.lit(False).alias("known")).unionByName(known.select(*EVENT, F.lit(True).alias("known")))
    # Few rows are copies, so all are shuffled before they are folded.
    folded = both.repartition(*EVENT).groupBy(*EVENT).agg(F.bool_or("known").alias("known"))
    fresh = folded.where(~F.col("known")).select(*EVENT, F.lit(run).alias("run"))
    fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(f"{store}/events")

    added = (
        _table(spark, store, "events")
        .where(F.col("run") == run)
        .groupBy("date")
        .agg(
            F.count("*").alias("more_events"),
            count_where(is_event("view")).alias("more_views"),
            count_where(is_event("click")).alias("more_clicks"),
            F.sum(ad_revenue()).alias("more_revenue"),
        )
    )
    totals = [
        (F.coalesce(name, F.lit(0)) + F.col(f"more_{name}")).cast(REPORT[name]).alias(name) for name in ("events", "views", "clicks", "revenue")
    ]
    changed = added.join(current_report(spark, store), "date", "left").select(
        "date",
        *totals,
        (F.coalesce("runs", F.lit(0)) + 1).cast("long").alias("runs"),
        F.greatest("last_run", F.lit(run_date)).alias("last_run"),
        F.lit(run).alias("run"),
    )
    changed.coalesce(1).write.mode("append").parquet(f"{store}/report")  # a row for each changed date
    row = {"number": number, "run_date": run_date, "run": run}
    finished = spark.range(1).select(*[F.lit(row[column]).cast(kind).alias(column) for column, kind in SCHEMAS["runs"].items()])
    finished.write.mode("append").parquet(f"{store}/runs")
    return True


def ad_daily_report_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after one run for every day on which events arrived."""
    landed, store = fresh_dir(spark, "arrivals"), fresh_dir(spark, "ad-report")
    arrivals = read_table(spark, data_dir, "ad_arrivals").withColumn("day", received_on())
    arrivals.hint("rebalance", "day").write.partitionBy("day").parquet(landed)
    by_day = spark.read.parquet(landed)
    for row in by_day.select("day").distinct().orderBy("day").collect():
        refresh(by_day.where(F.col("day") == row.day), row.day, store)
    return current_report(spark, store)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    run_date = date.fromisoformat(argv[1])
    spark = build_session("ad_report_job")
    arrivals = spark.read.parquet(argv[0]).where(received_on() == F.lit(run_date))
    print("added" if refresh(arrivals, run_date, argv[2]) else "nothing to do: this day is in the report")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
