"""Model workflows over the lab and passenger tables: fit, tune, evaluate.

Each function trains with Spark ML on the distributed table and returns a
small DataFrame of results (metrics, parameters or per-row predictions).
Train/test membership comes from the seeded MD5 bucket of each row's id
(:func:`quarry.operators.splits.with_split`), so splits are reproducible on
any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quarry.ml import model_store, models
from quarry.operators.splits import with_split
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

WINE_MEASURES = [
    "alcohol_pct",
    "malic",
    "ash",
    "alkalinity",
    "magnesium",
    "phenols_total",
    "flavonoid",
    "nonflavonoid",
    "tannin",
    "color_depth",
    "tint",
    "diluted_ratio",
    "proline_mg",
]

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

PASSENGER_FEATURES = [
    "Pclass",
    "Age",
    "SibSp",
    "Parch",
    "Fare",
    "Family_Size",
    "Alone",
    "Sex_index",
    "Embarked_index",
]


# ---------------------------------------------------------------- regression


def linear_fit(points: DataFrame, max_iter: int = 20, reg: float = 0.5, mix: float = 0.75) -> DataFrame:
    """Elastic-net linear regression with intercept on ``features`` (array) and ``label``.

    Returns the intercept, the coefficients in feature order, and RMSE and R
    squared of the model on the same rows.
    """
    data = points.select(array_to_vector("features").alias("features"), F.col("label").cast("double"))
    model = models.linear_regression(maxIter=max_iter, regParam=reg, elasticNetParam=mix).fit(data)
    metrics = models.regression_metrics(model.transform(data))
    coefficients = F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()])
    return metrics.select(
        F.lit(float(model.intercept)).alias("intercept"),
        coefficients.cast(ArrayType(DoubleType())).alias("coefficients"),
        "rmse",
        "r2",
    )


# ---------------------------------------------------------------- clustering


def wine_clusters(wine: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 100) -> DataFrame:
    """Cluster samples on the unscaled measures; one row per sample with its cluster."""
    data = models.assembler(WINE_MEASURES).transform(wine)
    model = models.kmeans(k=k, seed=seed, maxIter=max_iter).fit(data)
    return model.transform(data).select("sample_id", F.col("prediction").cast("int").alias("cluster"))


def wine_silhouette(wine: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 100) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the ``k``-cluster assignments."""
    data = models.assembler(WINE_MEASURES).transform(wine)
    model = models.kmeans(k=k, seed=seed, maxIter=max_iter).fit(data)
    score = models.silhouette(model.transform(data))
    schema = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType())])
    return wine.sparkSession.createDataFrame([(k, float(score))], schema)


# ---------------------------------------------------------------- classification


def _flower_split(flowers: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = with_split(flowers, "sample_id", train=0.8)
    return tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


def _flower_stages(classifier) -> list:
    return [
        models.string_indexer(["species"]).setHandleInvalid("keep"),
        models.assembler(FLOWER_MEASURES),
        classifier,
    ]


def _train_test_accuracy(train: DataFrame, test: DataFrame, pipeline: Pipeline) -> DataFrame:
    model = pipeline.fit(train)
    acc = models.classification_metrics(model.transform(test), label="species_index").select("accuracy")
    return acc.select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
        "accuracy",
    )


def flower_tree(flowers: DataFrame) -> DataFrame:
    """Decision tree of species on the four measures; 80/20 split; test accuracy."""
    train, test = _flower_split(flowers)
    clf = models.tree_classifier(label="species_index")
    return _train_test_accuracy(train, test, Pipeline(stages=_flower_stages(clf)))


def flower_forest(flowers: DataFrame, trees: int = 10) -> DataFrame:
    """Random forest of ``trees`` trees; same split and accuracy as :func:`flower_tree`."""
    train, test = _flower_split(flowers)
    clf = models.forest_classifier(label="species_index", numTrees=trees)
    return _train_test_accuracy(train, test, Pipeline(stages=_flower_stages(clf)))


def flower_forest_tuning(flowers: DataFrame, parallelism: int = 8) -> DataFrame:
    """Holdout search over the 56-point forest grid by weighted F1, then test accuracy.

    Each point is fitted on 75% of the training rows and scored on the other
    25%; the best (first in grid order on ties) is refit on all training rows.
    """
    train, test = _flower_split(flowers)
    indexer = models.string_indexer(["species"]).fit(train)
    assemble = models.assembler(FLOWER_MEASURES)
    train_vec = assemble.transform(indexer.transform(train)).select("features", "species_index").cache()
    clf = models.forest_classifier(label="species_index")
    grid = models.forest_classifier_grid(clf)
    tvs = TrainValidationSplit(
        estimator=clf,
        estimatorParamMaps=grid,
        evaluator=models.f1_evaluator(label="species_index"),
        trainRatio=0.75,
        seed=models.SEED,
        parallelism=parallelism,
    )
    fitted = tvs.fit(train_vec)
    metrics = list(fitted.validationMetrics)
    best_index = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    best = fitted.bestModel
    pred = best.transform(assemble.transform(indexer.transform(test)))
    acc = models.classification_metrics(pred, label="species_index")
    train_vec.unpersist()
    return acc.select(
        F.lit(best.getOrDefault("impurity")).alias("impurity"),
        F.lit(int(best.getOrDefault("maxDepth"))).alias("maxDepth"),
        F.lit(int(best.getNumTrees)).alias("numTrees"),
        F.lit(float(metrics[best_index])).alias("validation_f1"),
        F.col("accuracy").alias("test_accuracy"),
    )


# ---------------------------------------------------------------- passengers


def passenger_prep(age_fill: float) -> SQLTransformer:
    """Fill age and port, add family size and the alone flag, drop rows with a NULL feature.

    The age fill value is fixed when the transformer is built (from training
    rows), so the saved pipeline applies the same value to any later rows.
    """
    return SQLTransformer(
        statement=(
            "SELECT PassengerId, CAST(Survived AS DOUBLE) AS label, Pclass, Sex, "
            f"COALESCE(Age, CAST({float(age_fill)!r} AS DOUBLE)) AS Age, SibSp, Parch, Fare, "
            "COALESCE(Embarked, 'S') AS Embarked, SibSp + Parch AS Family_Size, "
            "CASE WHEN SibSp + Parch = 0 THEN 1 ELSE 0 END AS Alone "
            "FROM __THIS__ "
            "WHERE Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL "
            "AND Fare IS NOT NULL AND Sex IS NOT NULL"
        )
    )


def passenger_pipeline(age_fill: float, classifier) -> Pipeline:
    """Preparation, category indexes, feature vector and ``classifier`` as one pipeline."""
    return Pipeline(
        stages=[
            passenger_prep(age_fill),
            models.string_indexer(["Sex", "Embarked"]),
            models.assembler(PASSENGER_FEATURES),
            classifier,
        ]
    )


def training_age_fill(train: DataFrame) -> float:
    """Mean known age of the training rows, rounded half to even (0 when none is known)."""
    value = train.select(F.bround(F.avg("Age"), 0)).first()[0]
    return 0.0 if value is None else float(value)


def passenger_classifiers(
    passengers: DataFrame, model_root: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Accuracy and error of four survival classifiers on one 80/20 split.

    Filling and indexing are fitted on the training rows only.  With
    ``model_root`` every fitted pipeline is published to the store
    ``model_root/<model>``, where it takes the place of an earlier one.
    """
    tagged = with_split(passengers, "PassengerId", train=0.8)
    # The training rows feed the age fill and four concurrent fits; keep them cached meanwhile.
    train = tagged.where(F.col("split") == "train").drop("split").cache()
    test = tagged.where(F.col("split") == "test").drop("split")
    age_fill = training_age_fill(train)
    classifiers = {
        "logistic": models.logistic_regression(),
        "tree": models.tree_classifier(),
        "forest": models.forest_classifier(),
        "boosted": models.gbt_classifier(maxIter=10),
    }
    chosen = [(n, c) for n, c in classifiers.items() if names is None or n in names]

    def fit_and_score(item):
        name, clf = item
        model = passenger_pipeline(age_fill, clf).fit(train)
        if model_root is not None:
            model_store.publish(passengers.sparkSession, model, f"{model_root.rstrip('/')}/{name}")
        acc = models.classification_metrics(model.transform(test)).first()["accuracy"]
        return name, acc, None if acc is None else 1.0 - acc

    # The four fits are independent Spark jobs; submitting them from threads
    # lets the scheduler overlap them instead of running one after another.
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        rows = list(pool.map(fit_and_score, chosen))
    train.unpersist()
    schema = StructType(
        [StructField("model", StringType()), StructField("accuracy", DoubleType()), StructField("error", DoubleType())]
    )
    return passengers.sparkSession.createDataFrame(rows, schema)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------- runners


def regression_linear_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_fit(read_table(spark, data_dir, "regression_points"))


def wine_kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_clusters(read_table(spark, data_dir, "wine_samples"))


def wine_kmeans_silhouette_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_silhouette(read_table(spark, data_dir, "wine_samples"))


def flower_species_tree_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flower_tree(read_table(spark, data_dir, "flower_samples"))


def flower_species_forest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flower_forest(read_table(spark, data_dir, "flower_samples"))


def flower_forest_tuning_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flower_forest_tuning(read_table(spark, data_dir, "flower_samples"))


def passenger_survival_classifiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_classifiers(read_table(spark, data_dir, "passengers"), fresh_dir(spark, "passenger-models"))

