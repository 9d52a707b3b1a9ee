"""Batch job: tune the CTR regressors on ad feature splits and save the best model.

Usage::

    python -m quarry.jobs.ad_ctr_training_job <train_parquet> <test_parquet> <model_path>
    spark-submit --py-files quarry.zip quarry/jobs/ad_ctr_training_job.py <train_parquet> <test_parquet> <model_path>

``train`` and ``test`` are the folders written by the ad feature job.  Ads
with an unknown CTR are left out of both.  The tuned model of the family with
the lowest test RMSE is saved to ``model_path`` (which must not exist) and
the per-family RMSE table is printed.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import ad_feature_job
from quarry.ml.ad_ctr import categorical_slots, train_ctr_model
from quarry.plans.ad_features import ad_features_split
from quarry.session import build_session, fresh_dir
from quarry.sources.tables import read_table, table_path

USAGE = "usage: ad_ctr_training_job <train_parquet> <test_parquet> <model_path>"


def run(spark: SparkSession, train_path: str, test_path: str, model_path: str) -> DataFrame:
    return train_ctr_model(spark.read.parquet(train_path), spark.read.parquet(test_path), model_path)


def ad_ctr_model_training_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job, then tuning of all four families; returns the per-family table."""
    target = fresh_dir(spark, "ad-features")
    ad_feature_job.run(spark, table_path(data_dir, "ad_events"), target)
    return run(spark, f"{target}/train", f"{target}/test", fresh_dir(spark, "ad-ctr-model"))


def ad_feature_categorical_slots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot statistics over the training ads, taken from the same split the job writes."""
    features = ad_features_split(read_table(spark, data_dir, "ad_events"))
    return categorical_slots(features.where(F.col("split") == "train").drop("split"))


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session("ad_ctr_training_job")
    run(spark, *argv).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
