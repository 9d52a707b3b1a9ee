"""Grid search from sums of products, model choice, and splits with equal shares of each class."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from quarry.ml import ad_ctr, elastic_net, model_store
from quarry.session import fresh_dir


@pytest.fixture(scope="module")
def points(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal((400, 3)) * [1.0, 50.0, 0.01] + [0.0, 1e5, 0.0]
    y = 3 * x[:, 0] + 0.1 * x[:, 1] + random.standard_normal(400)
    rows = [(i, *map(float, row), 7.0, float(label)) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, same double, y double").cache()


def test_solutions_equal_converged_fits(points):
    names = ["a", "b", "c", "same"]
    folds = elastic_net.moments_by_fold(points, names, "y", F.col("id") % 3)
    whole = folds[0] + folds[1] + folds[2]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points)
    for reg, mix in ((0.0, 0.5), (0.1, 0.5), (0.9, 0.9), (50.0, 1.0)):
        model = LinearRegression(labelCol="y", regParam=reg, elasticNetParam=mix, maxIter=500, tol=1e-12).fit(vectors)
        found = elastic_net.solve(whole, reg, mix)
        assert found.coefficients == pytest.approx(model.coefficients.toArray(), rel=1e-4, abs=1e-6)
        assert found.rmse(whole) == pytest.approx(model.summary.rootMeanSquaredError, rel=1e-6)


def test_cross_validation_equals_separate_fits(points):
    names, settings = ["a", "b", "c"], ((0.1, 0.5), (0.1, 0.9), (5.0, 0.5), (5.0, 0.9))
    got = elastic_net.cross_validate(elastic_net.moments_by_fold(points, names, "y", F.col("id") % 3), (0.1, 5.0), (0.5, 0.9))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points)
    want = {}
    for reg, mix in settings:
        errors = []
        for fold in range(3):
            model = LinearRegression(labelCol="y", regParam=reg, elasticNetParam=mix, maxIter=300, tol=1e-10).fit(vectors.where(f"id % 3 <> {fold}"))
            errors.append(model.evaluate(vectors.where(f"id % 3 = {fold}")).rootMeanSquaredError)
        want[reg, mix] = np.mean(errors)
    assert {(reg, mix): rmse for reg, mix, rmse in got} == pytest.approx(want, rel=1e-5)
    assert [rmse for *_, rmse in got] == sorted(rmse for *_, rmse in got)


def test_best_ctr_model_is_kept(spark):
    features = spark.range(600).selectExpr(
        "id as ad_id", "id % 50 * 100 as target_audience_count", "cast(id % 2 as int) as has_video", "1 as is_cpm", "0 as is_cpc",
        "cast(id % 7 as double) as ad_cost", "id % 5 as day_count", "if(id % 50 > 25, 0.5, 0.1) + id % 2 * 0.2 as ctr",
    )
    store = fresh_dir(spark, "t-ctr")
    found = {r.family: r for r in ad_ctr.choose_model(features.where("ad_id < 450"), features.where("ad_id >= 450"), store, most_trees=8).collect()}
    assert [r.family for r in found.values() if r.chosen] == [min(found, key=lambda name: (found[name].test_rmse, name))]
    assert found["tree"].test_rmse < 0.01 < found["linear"].test_rmse and 1 <= found["boosted"].trees <= 8
    predictions = model_store.load_current(spark, store).transform(features.drop("ctr"))
    assert predictions.count() == 600
