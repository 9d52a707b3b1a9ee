"""Batch job: per-ad feature rows from the ad event log, split 75/25 and written.

Usage::

    python -m quarry.jobs.ad_feature_job <input_parquet> <target_folder>
    spark-submit --py-files quarry.zip quarry/jobs/ad_feature_job.py <input_parquet> <target_folder>

Reads the event log with its own Parquet schema, builds one feature row per
ad (:mod:`quarry.plans.ad_features`), and writes the training ads to
``<target>/train`` and the test ads to ``<target>/test`` as Parquet.  The
split comes from a seeded hash of the ad id, so both parts are produced by
one plan and rerunning the job gives the same split.  The job writes nothing
and fails if one of the two folders already exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ad_features import ad_features_split
from quarry.session import build_session, fresh_dir, shared_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import path_exists, table_path

USAGE = "usage: ad_feature_job <input_parquet> <target_folder>"


def run(spark: SparkSession, input_path: str, target: str, seed: int = 42) -> None:
    """Build the features once, persist them to the shared checkpoint folder, and
    write both splits from that copy so the event log is scanned only once."""
    folders = {part: f"{target.rstrip('/')}/{part}" for part in ("train", "test")}
    taken = [folder for folder in folders.values() if path_exists(spark, folder)]
    if taken:
        raise FileExistsError(f"already there: {', '.join(taken)}")
    shared_dir(spark)
    features = ad_features_split(spark.read.parquet(input_path), seed=seed).checkpoint()
    for part, folder in folders.items():
        write_parquet(features.where(F.col("split") == part).drop("split"), folder)


def read_splits(spark: SparkSession, target: str) -> DataFrame:
    """Read both written splits back, labelled with ``split``."""
    parts = [
        spark.read.parquet(f"{target.rstrip('/')}/{part}").withColumn("split", F.lit(part))
        for part in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


def ad_feature_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the ``ad_events`` table into a fresh folder and read the result."""
    target = fresh_dir(spark, "ad-features")
    run(spark, table_path(data_dir, "ad_events"), target)
    return read_splits(spark, target)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session("ad_feature_job")
    run(spark, argv[0], argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
