"""Batch job: train a model of passenger survival and keep it, or score passengers with the one that is kept.

Usage::

    python -m quarry.jobs.passenger_survival_job train <passengers_parquet> <model_store>
    python -m quarry.jobs.passenger_survival_job score <passengers_parquet> <model_store> <target_folder>

Everything that is learned from the training passengers, the age that fills
missing ones and the order of categories included, is part of the saved
pipeline, so scoring needs neither the training rows nor the label.  Training
again puts the new pipeline in the place of the old one
(:mod:`quarry.ml.model_store`).
"""

from __future__ import annotations

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import model_store, models
from quarry.operators.splits import with_split
from quarry.session import build_session, fresh_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

USAGE = "usage: passenger_survival_job train <passengers> <model_store> | score <passengers> <model_store> <target>"

INPUTS = ["PassengerId", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
MEASURES = ["Pclass", "Age_filled", "SibSp", "Parch", "Fare", "Family_Size"]
CATEGORIES = ["Sex", "Port"]

# The imputer learns the mean age; as a fill it is rounded to a whole number, halves to even.
DERIVED = """
SELECT *, COALESCE(Age, BROUND(Age_mean, 0)) AS Age_filled, COALESCE(Embarked, 'S') AS Port, SibSp + Parch AS Family_Size
FROM __THIS__
"""


def survival_pipeline(**params) -> Pipeline:
    """Fills, category indexes, feature vector and random forest; categories unseen in training have an index of their own."""
    indexes = [f"{name}_index" for name in CATEGORIES]
    return Pipeline(
        stages=[
            Imputer(inputCols=["Age"], outputCols=["Age_mean"]),
            SQLTransformer(statement=DERIVED),
            models.string_indexer(CATEGORIES),
            VectorAssembler(inputCols=MEASURES + indexes, outputCol="features", handleInvalid="keep"),
            models.forest_classifier(**params),
        ]
    )


def train(passengers: DataFrame, store: str, **params) -> PipelineModel:
    """Fit the pipeline on four fifths of the passengers, chosen by a hash of their id, and publish it.

    Passengers without a label, class, fare or number of relatives do not train.
    """
    rows = with_split(passengers, "PassengerId", train=0.8).where("split = 'train'")
    rows = rows.select(*INPUTS, F.col("Survived").cast("double").alias("label"))
    model = survival_pipeline(**params).fit(rows.dropna(subset=["label", "Pclass", "SibSp", "Parch", "Fare"]))
    model_store.publish(passengers.sparkSession, model, store)
    return model


def score(passengers: DataFrame, model: PipelineModel) -> DataFrame:
    """``PassengerId``, ``prediction`` (1.0 for survival) and ``probability`` of survival, one row per passenger.

    Both values are null where a measure that is not filled is missing.
    """
    found = model.transform(passengers.select(*INPUTS))
    known = F.array(*[F.col(name).cast("double") for name in MEASURES])
    complete = ~F.exists(known, lambda x: x.isNull())
    return found.select(
        "PassengerId",
        F.when(complete, F.col("prediction")).alias("prediction"),
        F.when(complete, vector_to_array("probability")[1]).alias("probability"),
    )


def passenger_survival_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training run keeps its pipeline; a scoring run loads it and scores all passengers without their label."""
    passengers, store = read_table(spark, data_dir, "passengers"), fresh_dir(spark, "survival-model")
    train(passengers, store)
    return score(passengers.drop("Survived"), model_store.load_current(spark, store))


def main(argv: list[str]) -> int:
    if [len(argv), *argv[:1]] not in ([3, "train"], [4, "score"]):
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session("passenger_survival_job")
    passengers = spark.read.parquet(argv[1])
    if argv[0] == "train":
        train(passengers, argv[2])
    else:
        write_parquet(score(passengers, model_store.load_current(spark, argv[2])), argv[3])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
