"""Batch job: score ad feature rows with the saved CTR model.

Usage::

    python -m quarry.jobs.ad_ctr_scoring_job <model_path> <input_parquet> <output_folder>
    spark-submit --py-files quarry.zip quarry/jobs/ad_ctr_scoring_job.py <model_path> <input_parquet> <output_folder>

Every input row is scored, including ads with an unknown CTR (the label is
not used).  The output is CSV without a header: ``ad_id,prediction``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.ml.ad_ctr import batch_predict, read_predictions
from quarry.session import build_session

USAGE = "usage: ad_ctr_scoring_job <model_path> <input_parquet> <output_folder>"


def run(spark: SparkSession, model_path: str, input_path: str, output_path: str) -> DataFrame:
    """Score the rows at ``input_path`` with a saved model, without training, and read the CSV back."""
    batch_predict(spark, model_path, input_path, output_path)
    return read_predictions(spark, output_path)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session("ad_ctr_scoring_job")
    batch_predict(spark, *argv)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
