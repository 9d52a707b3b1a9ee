"""Batch job: count every word over all lines and write ``word<TAB>count`` lines.

Usage::

    python -m quarry.jobs.word_count_job <input> <target_folder>
    spark-submit --py-files quarry.zip quarry/jobs/word_count_job.py <input> <target_folder>

``input`` is a folder of text files, or a Parquet table with a ``value``
column of lines.  Words are maximal runs of non-whitespace characters with
case and punctuation kept (:mod:`quarry.plans.text`).  Output is one text
file per partition, each line a word and its count separated by a tab.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.text import word_count
from quarry.session import build_session, fresh_dir
from quarry.sources.sinks import write_tsv
from quarry.sources.tables import read_table, scan_text

USAGE = "usage: word_count_job <input> <target_folder>"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else scan_text(spark, path)


def run_on(lines: DataFrame, target: str) -> None:
    write_tsv(word_count(lines), target)


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """Parse the job's tab-separated output back into (word, count)."""
    parts = F.split(F.col("value"), "\t")
    return scan_text(spark, target).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count")
    )


def word_count_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the ``text_lines`` table into a fresh folder and read the result."""
    target = fresh_dir(spark, "word-count")
    run_on(read_table(spark, data_dir, "text_lines"), target)
    return read_counts(spark, target)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session("word_count_job")
    run_on(read_lines(spark, argv[0]), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
