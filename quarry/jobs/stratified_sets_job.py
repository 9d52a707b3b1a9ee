"""Batch job: training and test passengers, and folds, that all hold the same share of survivors.

Usage::

    python -m quarry.jobs.stratified_sets_job <passengers_parquet> <target_folder>

Whole rows go to ``target/train``, with the fold they belong to in
cross-validation, and to ``target/test``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.splits import class_positions
from quarry.session import build_session, fresh_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

USAGE = "usage: stratified_sets_job <passengers_parquet> <target_folder>"


def stratified_sets(rows: DataFrame, label: str, key: str, train_percent: int = 70, folds: int = 3) -> DataFrame:
    """Add ``split`` and ``fold``: of each class, exactly ``train_percent`` (rounded down) train, dealt over the folds in turn."""
    placed = class_positions(rows, label, key)
    trains = F.col("position") < F.floor(F.col("class_size") * train_percent / 100)
    return placed.select(
        *rows.columns,
        F.when(trains, "train").otherwise("test").alias("split"),
        F.when(trains, F.col("position") % folds).cast("int").alias("fold"),
    )


def run(passengers: DataFrame, target: str) -> None:
    """Write both sets; the passengers are numbered once."""
    kept = fresh_dir(passengers.sparkSession, "stratified")
    stratified_sets(passengers, "Survived", "PassengerId").write.parquet(kept)
    rows = passengers.sparkSession.read.parquet(kept)
    write_parquet(rows.where("split = 'train'").drop("split"), f"{target}/train")
    write_parquet(rows.where("split = 'test'").drop("split", "fold"), f"{target}/test")


def passenger_stratified_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which set and fold every passenger is in, read from both written sets."""
    target = fresh_dir(spark, "stratified-sets")
    run(read_table(spark, data_dir, "passengers"), target)
    train = spark.read.parquet(f"{target}/train").withColumn("split", F.lit("train"))
    test = spark.read.parquet(f"{target}/test").withColumns({"split": F.lit("test"), "fold": F.lit(None).cast("int")})
    return train.unionByName(test).select("PassengerId", "Survived", "split", "fold")


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    run(build_session("stratified_sets_job").read.parquet(argv[0]), argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
