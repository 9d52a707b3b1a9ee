"""Spark ML estimators, search grids and evaluation used by the workflows.

All fitting is Spark ML: data stays partitioned on the executors and only
model parameters and summary statistics come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


# ---------------------------------------------------------------- features


def assembler(cols: Sequence[str], output: str = "features", skip_invalid: bool = False) -> VectorAssembler:
    """Pack numeric columns into one vector; NULLs fail unless ``skip_invalid``."""
    return VectorAssembler(
        inputCols=list(cols), outputCol=output, handleInvalid="skip" if skip_invalid else "error"
    )


def string_indexer(cols: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """Category to index: commonest first, ties alphabetical; unseen values get an extra index."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}{suffix}" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def vector_indexer(max_categories: int = 2, input_col: str = "features", output: str = "indexed") -> VectorIndexer:
    """Treat vector slots with at most ``max_categories`` distinct values as categorical.

    A value not seen when fitting (for example a flag value present only in
    rows scored later) gets an extra category instead of failing the job.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output, maxCategories=max_categories, handleInvalid="keep")


# ---------------------------------------------------------------- estimators


def linear_regression(features: str = "features", label: str = "label", **params) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, **params)


def tree_regression(features: str = "features", label: str = "label", **params) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, seed=SEED, **params)


def forest_regression(features: str = "features", label: str = "label", **params) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=features, labelCol=label, seed=SEED, **params)


def gbt_regression(features: str = "features", label: str = "label", **params) -> GBTRegressor:
    return GBTRegressor(featuresCol=features, labelCol=label, seed=SEED, **params)


def logistic_regression(features: str = "features", label: str = "label", **params) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, **params)


def tree_classifier(features: str = "features", label: str = "label", **params) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, seed=SEED, **params)


def forest_classifier(features: str = "features", label: str = "label", **params) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol=label, seed=SEED, **params)


def gbt_classifier(features: str = "features", label: str = "label", **params) -> GBTClassifier:
    return GBTClassifier(featuresCol=features, labelCol=label, seed=SEED, **params)


def kmeans(features: str = "features", k: int = 3, seed: int = 1, **params) -> KMeans:
    return KMeans(featuresCol=features, k=k, seed=seed, **params)


# ---------------------------------------------------------------- grids


def _tree_grid(builder: ParamGridBuilder, est) -> ParamGridBuilder:
    # maxBins 24 to 40 by 4; maxDepth 3 to 7.
    return builder.addGrid(est.maxBins, [24, 28, 32, 36, 40]).addGrid(est.maxDepth, [3, 4, 5, 6, 7])


def linear_grid(est: LinearRegression) -> list:
    # maxIter 10, 20, 40, 80, 150, 300; regParam .1, .2, .4, .6, .8, .9; elasticNet .5 to .9 by .1.
    return (
        ParamGridBuilder()
        .addGrid(est.maxIter, [10, 20, 40, 80, 150, 300])
        .addGrid(est.regParam, [0.1, 0.2, 0.4, 0.6, 0.8, 0.9])
        .addGrid(est.elasticNetParam, [0.5, 0.6, 0.7, 0.8, 0.9])
        .build()
    )


def tree_grid(est) -> list:
    return _tree_grid(ParamGridBuilder(), est).build()


def forest_grid(est: RandomForestRegressor) -> list:
    # The tree grid; numTrees 10 to 30 by 5.
    return _tree_grid(ParamGridBuilder(), est).addGrid(est.numTrees, [10, 15, 20, 25, 30]).build()


def boosted_grid(est: GBTRegressor) -> list:
    # The tree grid; stepSize .05, .1, .2.
    return _tree_grid(ParamGridBuilder(), est).addGrid(est.stepSize, [0.05, 0.1, 0.2]).build()


def forest_classifier_grid(est: RandomForestClassifier) -> list:
    # impurity entropy, gini; maxDepth 2 to 5; numTrees 3 to 21 by 3.
    return (
        ParamGridBuilder()
        .addGrid(est.impurity, ["entropy", "gini"])
        .addGrid(est.maxDepth, [2, 3, 4, 5])
        .addGrid(est.numTrees, [3, 6, 9, 12, 15, 18, 21])
        .build()
    )


# ---------------------------------------------------------------- evaluation


def rmse_evaluator(label: str = "label", prediction: str = "prediction") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse")


def f1_evaluator(label: str = "label", prediction: str = "prediction") -> MulticlassClassificationEvaluator:
    """Weighted F1 over classes (Spark's default multiclass metric)."""
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="f1")


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE and R squared of predictions, as one distributed aggregate.

    R squared is ``1 - SSE / SST`` with SST around the label mean, which equals
    ``1 - rmse^2 / population variance of the label``.
    """
    err = F.col(label) - F.col(prediction)
    return pred.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(label))).alias("r2"),
    )


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and error (1 - accuracy) as one distributed aggregate."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return pred.agg(F.avg(hit).alias("accuracy")).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def silhouette(pred: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean silhouette with squared Euclidean distance (0 for one-sample clusters)."""
    return ClusteringEvaluator(
        featuresCol=features, predictionCol=prediction, metricName="silhouette", distanceMeasure="squaredEuclidean"
    ).evaluate(pred)
