"""Click-through-rate regression on per-ad features: tuning, model choice, scoring.

Training rows are the ad feature rows (:mod:`quarry.plans.ad_features`) with a
known ``ctr``; the six features are never the id or the label.  Four families
are tuned by k-fold cross-validation on RMSE: linear (elastic net), decision
tree, random forest and gradient-boosted trees, each over its preset grid.
Vectors are assembled once, before tuning; for the tree families, slots with
at most two distinct values (the flags) are declared categorical by a vector
indexer fitted on the training rows.  Each family's best grid point is refit
on all training rows and scored on the test rows; the family with the lowest
test RMSE (ties by name) is saved as a single pipeline model that takes
feature rows and adds ``prediction``; an existing model path is an error,
never replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from quarry.functions.columns import split_bucket
from quarry.ml import model_store, models
from quarry.ml.elastic_net import cross_validate, moments_by_fold
from quarry.plans.ad_features import FEATURE_COLUMNS, ad_features_split_query
from quarry.session import fresh_dir, shared_dir
from quarry.sources.sinks import write_csv

LABEL = "ctr"

RESULT_SCHEMA = StructType(
    [
        StructField("family", StringType()),
        StructField("test_rmse", DoubleType()),
        StructField("chosen", BooleanType()),
    ]
)


def _families() -> dict[str, tuple[Callable, Callable, bool]]:
    """name -> (estimator factory, grid builder, uses categorical slots)."""
    return {
        "boosted": (lambda f: models.gbt_regression(f, LABEL), models.boosted_grid, True),
        "forest": (lambda f: models.forest_regression(f, LABEL), models.forest_grid, True),
        "linear": (lambda f: models.linear_regression(f, LABEL), models.linear_grid, False),
        "tree": (lambda f: models.tree_regression(f, LABEL), models.tree_grid, True),
    }


def labelled(features: DataFrame) -> DataFrame:
    """Rows usable for training or evaluation: the label is known."""
    return features.where(F.col(LABEL).isNotNull())


def categorical_slots(train: DataFrame) -> DataFrame:
    """Per feature slot, its number of distinct values and whether it is categorical (<= 2).

    One aggregate computes every slot's distinct count in a single pass.
    """
    counts = labelled(train).agg(*[F.count_distinct(c).alias(c) for c in FEATURE_COLUMNS])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.lit(c).alias("feature"),
                F.col(c).cast("bigint").alias("distinct_values"),
                (F.col(c) <= 2).alias("categorical"),
            )
            for i, c in enumerate(FEATURE_COLUMNS)
        ]
    )
    return counts.select(F.inline(rows))


def tune_families(
    train: DataFrame,
    test: DataFrame,
    folds: int = 3,
    parallelism: int = 8,
    families: list[str] | None = None,
) -> dict[str, tuple[PipelineModel, float]]:
    """Tune each family by cross-validation; return its refit pipeline and test RMSE.

    Each pipeline takes feature rows (the six feature columns) and adds
    ``prediction``.
    """
    assemble = models.assembler(FEATURE_COLUMNS, "features")
    train_vec = assemble.transform(labelled(train)).select("features", LABEL).cache()
    indexer = models.vector_indexer(2, "features", "indexed").fit(train_vec)
    train_idx = indexer.transform(train_vec).cache()

    evaluator = models.rmse_evaluator(LABEL)
    test_rows = labelled(test).select(*FEATURE_COLUMNS, LABEL)
    chosen_families = [
        (name, spec) for name, spec in sorted(_families().items()) if families is None or name in families
    ]

    def tune(item):
        name, (factory, grid, categorical) = item
        feature_col = "indexed" if categorical else "features"
        est = factory(feature_col)
        cv = CrossValidator(
            estimator=est,
            estimatorParamMaps=grid(est),
            evaluator=evaluator,
            numFolds=folds,
            seed=models.SEED,
            parallelism=parallelism,
        )
        best = cv.fit(train_idx if categorical else train_vec).bestModel
        stages = [assemble, indexer, best] if categorical else [assemble, best]
        pipeline = PipelineModel(stages)
        return name, pipeline, float(evaluator.evaluate(pipeline.transform(test_rows)))

    # Families are tuned concurrently: each cross-validation submits many small
    # jobs, and overlapping them keeps the executors busy.
    with ThreadPoolExecutor(max_workers=max(1, len(chosen_families))) as pool:
        tuned = list(pool.map(tune, chosen_families))
    train_vec.unpersist()
    train_idx.unpersist()
    return {name: (pipeline, rmse) for name, pipeline, rmse in tuned}


def choose(tuned: dict[str, tuple[PipelineModel, float]]) -> str:
    """The family with the lowest test RMSE, ties by name."""
    return min(tuned, key=lambda name: (tuned[name][1], name))


def train_ctr_model(
    train: DataFrame,
    test: DataFrame,
    model_path: str,
    folds: int = 3,
    parallelism: int = 8,
    families: list[str] | None = None,
) -> DataFrame:
    """Tune each family by cross-validation, compare on the test rows, save the best.

    Returns one row per family with its test RMSE and whether it was chosen.
    The chosen model is saved to ``model_path``, which must not exist yet.
    """
    tuned = tune_families(train, test, folds, parallelism, families)
    chosen = choose(tuned)
    tuned[chosen][0].write().save(model_path)
    rows = [(name, rmse, name == chosen) for name, (_, rmse) in sorted(tuned.items())]
    return train.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


LINEAR_REGS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9)
LINEAR_MIXES = (0.5, 0.6, 0.7, 0.8, 0.9)


def tune_linear(train: DataFrame, folds: int = 3, regs: Sequence[float] = LINEAR_REGS, mixes: Sequence[float] = LINEAR_MIXES) -> DataFrame:
    """Validation error of every elastic-net setting; the feature rows are read once for the whole grid.

    Returns ``reg``, ``mix`` and ``rmse``, the mean over the folds, which come
    from a hash of the ad.
    """
    fold = F.floor(split_bucket("ad_id", seed=7) * folds)
    points = cross_validate(moments_by_fold(train, FEATURE_COLUMNS, LABEL, fold), regs, mixes)
    return train.sparkSession.createDataFrame(points, "reg double, mix double, rmse double")


def choose_model(train: DataFrame, test: DataFrame, store: str, most_trees: int = 50) -> DataFrame:
    """Fit one regressor of each family at fixed settings, and publish the one with the least error on ``test``.

    The linear one takes the best setting of :func:`tune_linear`.  Boosting adds
    trees until a fifth of the training ads, kept aside for this, is predicted
    no better.  Returns ``family``, ``trees`` (null for the linear one),
    ``test_rmse`` and ``chosen``.
    """
    best = tune_linear(train).orderBy("rmse").first()
    assemble = models.assembler(FEATURE_COLUMNS, "features")
    rows = labelled(train).withColumn("kept_aside", split_bucket("ad_id", seed=11) < 0.2)
    rows = assemble.transform(rows).select("features", LABEL, "kept_aside").cache()
    families = {
        "boosted": models.gbt_regression("features", LABEL, maxIter=most_trees, validationIndicatorCol="kept_aside"),
        "forest": models.forest_regression("features", LABEL),
        "linear": models.linear_regression("features", LABEL, regParam=best.reg, elasticNetParam=best.mix),
        "tree": models.tree_regression("features", LABEL),
    }
    held_out = labelled(test).select(*FEATURE_COLUMNS, LABEL)

    def fit(item):
        name, estimator = item
        pipeline = PipelineModel([assemble, estimator.fit(rows)])
        trees = {"linear": None, "tree": 1}.get(name, getattr(pipeline.stages[-1], "getNumTrees", None))
        return name, trees, float(models.rmse_evaluator(LABEL).evaluate(pipeline.transform(held_out))), pipeline

    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        fitted = list(pool.map(fit, families.items()))
    rows.unpersist()
    chosen = min(fitted, key=lambda item: (item[2], item[0]))
    model_store.publish(train.sparkSession, chosen[3], store)
    found = [(name, trees, rmse, name == chosen[0]) for name, trees, rmse, _ in fitted]
    return train.sparkSession.createDataFrame(found, "family string, trees int, test_rmse double, chosen boolean")


def _split_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    shared_dir(spark)
    features = ad_features_split_query(spark, data_dir).checkpoint()
    return features.where("split = 'train'"), features.where("split = 'test'")


def ad_ctr_linear_tuning_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every elastic-net setting for the CTR of new ads with its cross-validated error."""
    return tune_linear(ad_features_split_query(spark, data_dir).where("split = 'train'"))


def ad_ctr_model_choice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of four CTR regressors; the best is kept for scoring."""
    return choose_model(*_split_features(spark, data_dir), fresh_dir(spark, "ctr-model"))


def score(model_path: str, features: DataFrame, id_col: str = "ad_id") -> DataFrame:
    """Load a saved model and add its prediction to every feature row (label unused)."""
    model = PipelineModel.load(model_path)
    return model.transform(features.select(id_col, *FEATURE_COLUMNS)).select(
        id_col, F.col("prediction").cast("double").alias("prediction")
    )


def batch_predict(spark: SparkSession, model_path: str, input_path: str, output_path: str, single_file: bool = False) -> None:
    """Score a Parquet folder of feature rows and write headerless ``id,prediction`` CSV."""
    write_csv(score(model_path, spark.read.parquet(input_path)), output_path, header=False, single_file=single_file)


PREDICTION_SCHEMA = StructType(
    [StructField("ad_id", LongType()), StructField("prediction", DoubleType())]
)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).option("header", False).csv(path)
