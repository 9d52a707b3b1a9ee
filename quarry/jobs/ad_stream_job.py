"""Streaming job: keep one ad report current as event files land.

Usage::

    python -m quarry.jobs.ad_stream_job <report> <landing> <checkpoint> <result> [--continuous]

``report`` is ``daily_activity``, ``daily_revenue``, ``first_event_click`` or
``clean_log``, which reads event arrivals and keeps each event once.
The event schema is taken from the Parquet files already in ``landing``.
Without ``--continuous`` the job processes every file that has landed and
stops (run it on a schedule); with it, the job keeps running and picks up
new files every minute.  Progress and state live in ``checkpoint``; the
changed rows of every batch are written under ``result`` (see
:mod:`quarry.streaming.ad_stream`).
"""

from __future__ import annotations

import sys

from quarry.session import build_session
from quarry.streaming.ad_stream import REPORTS, read_event_stream, run_report, start_updates

USAGE = "usage: ad_stream_job <report> <landing> <checkpoint> <result> [--continuous]"


def main(argv: list[str]) -> int:
    continuous = "--continuous" in argv
    args = [a for a in argv if a != "--continuous"]
    if len(args) != 4 or args[0] not in REPORTS:
        print(USAGE, file=sys.stderr)
        print(f"reports: {', '.join(sorted(REPORTS))}", file=sys.stderr)
        return 2
    report, landing, checkpoint, result = args
    spark = build_session(f"ad_stream_job-{report}")
    schema = spark.read.parquet(landing).schema
    if not continuous:
        run_report(spark, report, landing, schema, checkpoint, result)
        return 0
    build, _ = REPORTS[report]
    query = start_updates(
        build(read_event_stream(spark, landing, schema)), checkpoint, result, available_now=False
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
