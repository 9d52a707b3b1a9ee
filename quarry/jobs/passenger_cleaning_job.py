"""Batch job: clean a headed passenger CSV export and write it back as CSV.

Usage::

    python -m quarry.jobs.passenger_cleaning_job <input_csv> <target_folder> [--multi-line]
    spark-submit --py-files quarry.zip quarry/jobs/passenger_cleaning_job.py <input_csv> <target_folder>

The export is read as text (every column a string), cast to the passenger
types, cleaned by :func:`quarry.plans.passengers.clean` (drop Ticket, Name,
Fare, Cabin and Sex; add ``FamilySize``; fill missing ages with the mean;
encode sex as the flags ``M`` and ``W``) and written as CSV with a header.
The job fails if the target folder exists, or if a number cannot be read; the
import job (:mod:`quarry.jobs.csv_import_job`) sets such rows aside.

``--multi-line`` reads text with line breaks, for which a file cannot be split
between tasks.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.passengers import CLEANED_SCHEMA, clean, unreadable_counts
from quarry.session import build_session
from quarry.sources.sinks import write_csv
from quarry.sources.tables import cast_columns, scan_csv

USAGE = "usage: passenger_cleaning_job <input_csv> <target_folder> [--multi-line]"


def run(
    spark: SparkSession, input_path: str, target: str, single_file: bool = False, multi_line: bool = False
) -> None:
    passengers = scan_csv(spark, input_path, header=True, multi_line=multi_line)
    unreadable = unreadable_counts(passengers)
    if unreadable:
        raise ValueError(f"values that are no numbers, by column: {unreadable}")
    write_csv(clean(passengers), target, header=True, single_file=single_file)


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """Read the job's CSV output back with the cleaned column types."""
    return cast_columns(scan_csv(spark, target, header=True), CLEANED_SCHEMA)


def main(argv: list[str]) -> int:
    paths = [arg for arg in argv if arg != "--multi-line"]
    if len(paths) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    run(build_session("passenger_cleaning_job"), *paths, multi_line="--multi-line" in argv)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
