"""Structured Streaming versions of the daily activity, revenue and first-click reports, and a log without resent events.

The ad event log arrives as Parquet files in a landing folder.  Each report
is the same grouped aggregate as its batch form in :mod:`quarry.plans.ads`,
run as a stateful streaming aggregation in *update* mode: every micro-batch
emits only the groups whose value changed.

Output model.  A ``foreachBatch`` sink appends each micro-batch's changed
rows to ``<result>/batch_id=<n>``.  Spark re-runs a failed batch with the same
offsets and the same state version, so a replay appends an identical copy of
rows already there; readers take one row per key from the highest batch id
(:func:`read_latest`), so copies never change the result and nothing is ever
deleted.  The result is exactly-once without a transactional table format.

Late rows.  There is no watermark: an event counts toward its own date (or
corrects its pair's first event) however late it arrives.  State is one row
per date for the daily reports and one row per (ad, platform) for the
first-click report; on a large cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives on local disk instead of executor heap.

Progress (source offsets, state, committed batches) lives in the checkpoint
folder, which must be on shared storage; restarting with the same checkpoint
resumes after the last committed batch, counting no file twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.functions.columns import is_event
from quarry.plans import ads as ad_reports


# What makes an ad event; a resent one is equal in all of them.
EVENT_COLUMNS = (
    "date", "time", "event", "platform", "ad_id", "client_union_id", "campaign_union_id",
    "ad_cost_type", "ad_cost", "has_video", "target_audience_count",
)


def read_event_stream(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder.

    A micro-batch takes all files that have landed, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def daily_activity_updates(events: DataFrame) -> DataFrame:
    return ad_reports.daily_activity(events)


def daily_revenue_updates(events: DataFrame) -> DataFrame:
    return ad_reports.revenue_by_date(events)


def first_event_updates(events: DataFrame) -> DataFrame:
    """Earliest time and earliest click time per (ad, platform).

    A pair's first event is a click exactly when its earliest click time equals
    its earliest time (a click tied with a view counts first).  Both are
    primitive minimums, so the state per pair is two timestamps.
    """
    return events.groupBy("ad_id", "platform").agg(
        F.min("time").alias("first_time"),
        F.min(F.when(is_event("click"), F.col("time"))).alias("first_click_time"),
    )


def clean_log_updates(arrivals: DataFrame) -> DataFrame:
    """Every event once, with when its first and last copy came in and how many there were.

    Rows are copies of one event if they differ in nothing but ``arrival_no`` and
    ``received_at``.  State is one row per event and is never dropped, as a copy
    may come at any time; it belongs in the RocksDB state store.
    """
    return arrivals.groupBy(*EVENT_COLUMNS).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("*").alias("copies"),
    )


def _batch_writer(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{result_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def start_updates(
    updates: DataFrame,
    checkpoint_dir: str,
    result_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate, appending its changed rows per batch to ``result_dir``.

    ``available_now`` processes everything that has landed and stops (a
    scheduled catch-up run); otherwise the query runs continuously with the
    given ``processing_time`` trigger.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(result_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def _latest_rows(written: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values, F.col("batch_id")), F.col("batch_id")).alias("latest")
    return written.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"latest.{v}").alias(v) for v in values], F.col("latest.batch_id").alias("batch_id")
    )


def read_latest(
    spark: SparkSession, result_dir: str, keys: Sequence[str], snapshot: str | None = None
) -> DataFrame:
    """The current result: for every key, the row written by the latest batch.

    With a ``snapshot`` from :func:`compact`, only batch folders newer than it
    are read (the filter on ``batch_id`` prunes the older folders) and merged
    with the snapshot rows.
    """
    written = spark.read.parquet(result_dir)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        covered = snap.select(F.max("batch_id")).scalar()
        written = written.where(F.col("batch_id") > covered).unionByName(snap.select(*written.columns))
    return _latest_rows(written, keys).drop("batch_id")


def compact(spark: SparkSession, result_dir: str, keys: Sequence[str], snapshot: str) -> None:
    """Write the current result, tagged with the last batch it covers, to ``snapshot``.

    Readers given the snapshot skip every batch folder it covers, so reading
    stays proportional to the keys plus the batches since the last compaction.
    The batch folders themselves are left in place for the storage's own
    retention rules.
    """
    _latest_rows(spark.read.parquet(result_dir), keys).write.parquet(snapshot)


def read_daily_activity(spark: SparkSession, result_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_latest(spark, result_dir, ["date"], snapshot)


def read_daily_revenue(spark: SparkSession, result_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_latest(spark, result_dir, ["date"], snapshot)


def read_first_event_click(spark: SparkSession, result_dir: str, snapshot: str | None = None) -> DataFrame:
    """Pairs whose current first event is a click."""
    return (
        read_latest(spark, result_dir, ["ad_id", "platform"], snapshot)
        .where(F.col("first_click_time") == F.col("first_time"))
        .select("ad_id", "platform", F.lit("click").alias("first_event"))
    )


def read_clean_log(spark: SparkSession, result_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_latest(spark, result_dir, EVENT_COLUMNS, snapshot)


REPORTS = {
    "clean_log": (clean_log_updates, read_clean_log),
    "daily_activity": (daily_activity_updates, read_daily_activity),
    "daily_revenue": (daily_revenue_updates, read_daily_revenue),
    "first_event_click": (first_event_updates, read_first_event_click),
}


def run_report(
    spark: SparkSession,
    report: str,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    result_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Catch a report up with everything in ``source_dir`` and return its current result.

    Calling it again after more files have landed resumes from the checkpoint
    and processes only the new files.
    """
    build, read = REPORTS[report]
    events = read_event_stream(spark, source_dir, schema, files_per_batch)
    query = start_updates(build(events), checkpoint_dir, result_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read(spark, result_dir)
