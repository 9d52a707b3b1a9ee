"""Spark ML workflows: metrics against formulas, model laws, save and reload."""

import math
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.ml import models, workflows
from quarry.ml.ad_ctr import (
    batch_predict,
    categorical_slots,
    read_predictions,
    score,
    train_ctr_model,
    tune_families,
)
from quarry.plans import passengers
from quarry.plans.ad_features import FEATURE_COLUMNS
from quarry.ml.model_store import load_current
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def test_regression_and_classification_metrics(spark):
    pred = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)], "label double, prediction double")
    row = models.regression_metrics(pred).first()
    errs = [0.5, 0.0, 1.0, 1.0]
    rmse = math.sqrt(sum(e * e for e in errs) / 4)
    var = np.var([1.0, 2.0, 3.0, 4.0])
    assert row["rmse"] == pytest.approx(rmse)
    assert row["r2"] == pytest.approx(1 - rmse**2 / var)
    assert models.rmse_evaluator().evaluate(pred) == pytest.approx(rmse)
    cls = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)], "label double, prediction double")
    m = models.classification_metrics(cls).first()
    assert m["accuracy"] == 0.75 and m["error"] == pytest.approx(0.25)


def test_linear_fit_law(spark, data_root):
    points = read_table(spark, f"{data_root}/sf0.01", "regression_points")
    row = workflows.linear_fit(points).first()
    labels = np.array([r["label"] for r in points.select("label").collect()])
    assert len(row["coefficients"]) == 10
    assert row["r2"] == pytest.approx(1 - row["rmse"] ** 2 / labels.var(), abs=1e-9)
    assert row["r2"] > 0


def test_kmeans_assignment_law_and_silhouette(spark, data_root):
    wine = read_table(spark, f"{data_root}/odd", "wine_samples")
    clusters = workflows.wine_clusters(wine)
    joined = wine.join(clusters, "sample_id").orderBy("sample_id").collect()
    x = np.array([[r[c] for c in workflows.WINE_MEASURES] for r in joined])
    lab = np.array([r["cluster"] for r in joined])
    means = np.stack([x[lab == c].mean(axis=0) for c in range(3)])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest != lab).mean() <= 0.01
    # Brute-force silhouette over the same assignments, squared Euclidean distances.
    d = ((x[:, None, :] - x[None]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in range(3) if c != lab[i] and (lab == c).any())
        s.append((b - a) / max(a, b))
    got = workflows.wine_silhouette(wine).first()
    assert got["k"] == 3 and got["silhouette"] == pytest.approx(np.mean(s), abs=1e-3)


def test_flower_classifiers_beat_chance(spark, data_root):
    flowers = read_table(spark, f"{data_root}/sf0.01", "flower_samples")
    tree = workflows.flower_tree(flowers).first()
    assert tree["train_rows"] + tree["test_rows"] == flowers.count()
    assert tree["accuracy"] > 0.5
    forest = workflows.flower_forest(flowers).first()
    assert forest["accuracy"] > 0.5


def test_category_index_matches_string_indexer(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "passengers")
    ours = {(r["column"], r["value"]): r["index"] for r in passengers.category_index(df).collect()}
    filled = df.fillna({"Embarked": "S"})
    model = models.string_indexer(["Sex", "Embarked"]).fit(filled)
    for col, labels in zip(["Sex", "Embarked"], model.labelsArray):
        for i, value in enumerate(labels):
            assert ours[(col, value)] == float(i)


def test_passenger_pipeline_reloads_and_predicts_the_same(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.01", "passengers")
    root = fresh_dir(spark, "t-passenger-models")
    out = workflows.passenger_classifiers(df, root, names=["logistic"]).first()
    assert out["model"] == "logistic" and out["accuracy"] + out["error"] == pytest.approx(1.0)
    assert out["accuracy"] > 0.6
    assert len(load_current(spark, f"{root}/logistic").stages) == 4
    fitted = workflows.passenger_pipeline(workflows.training_age_fill(df), models.tree_classifier()).fit(df)
    path = fresh_dir(spark, "t-passenger-tree")
    fitted.write().save(path)
    reloaded = workflows.load_pipeline(path)

    def predictions(model):
        return model.transform(df).select("PassengerId", "prediction").orderBy("PassengerId").collect()

    assert predictions(reloaded) == predictions(fitted)
    assert len(predictions(reloaded)) > 0


def test_ctr_training_chooses_lowest_rmse_and_reloads(spark):
    # Made-up feature rows with a planted CTR signal in the cost and the video flag.
    rng = np.random.default_rng(3)
    rows = []
    for ad in range(400):
        video = int(rng.integers(0, 2))
        cpm = int(rng.integers(0, 2))
        cost = float(rng.uniform(1, 100))
        ctr = 0.01 + 0.002 * cost + 0.1 * video + float(rng.normal(0, 0.005))
        rows.append((ad, int(rng.integers(100, 5000)), video, cpm, 1 - cpm, cost, int(rng.integers(1, 30)), ctr))
    rows.append((999, 100, 0, 1, 0, 1.0, 1, None))
    df = spark.createDataFrame(rows, "ad_id long, target_audience_count long, has_video int, is_cpm int, is_cpc int, ad_cost double, day_count long, ctr double")
    train, test = df.where("ad_id % 4 != 0 or ctr is null"), df.where("ad_id % 4 = 0")
    path = fresh_dir(spark, "t-ctr-model")
    result = {r["family"]: r for r in train_ctr_model(train, test, path, families=["linear", "tree"]).collect()}
    chosen = [f for f, r in result.items() if r["chosen"]]
    assert chosen == [min(result, key=lambda f: (result[f]["test_rmse"], f))]
    scored = score(path, train).orderBy("ad_id").collect()
    assert len(scored) == train.count()
    # The saved model predicts what the same pipeline predicts in memory.
    tuned = tune_families(train, test, families=chosen)
    in_memory = tuned[chosen[0]][0].transform(train.select("ad_id", *FEATURE_COLUMNS))
    expected = in_memory.select("ad_id", "prediction").orderBy("ad_id").collect()
    assert [(r["ad_id"], r["prediction"]) for r in scored] == [(r["ad_id"], r["prediction"]) for r in expected]
    slots = {r["feature"]: r for r in categorical_slots(train).collect()}
    assert [s for s in FEATURE_COLUMNS if slots[s]["categorical"]] == ["has_video", "is_cpm", "is_cpc"]


def bmp(width, height, seed):
    """A made-up 24-bit BMP image for the tests."""
    stride = (width * 3 + 3) // 4 * 4
    pixels = np.random.default_rng(seed).integers(0, 256, size=(height, stride), dtype=np.uint8).tobytes()
    header = b"BM" + struct.pack("<IHHI", 54 + len(pixels), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(pixels), 2835, 2835, 0, 0)
    return header + info + pixels


def test_forest_tuning_picks_a_grid_point_and_refits(spark, data_root):
    flowers = read_table(spark, f"{data_root}/odd", "flower_samples")
    row = workflows.flower_forest_tuning(flowers).first()
    assert row["impurity"] in ("entropy", "gini")
    assert row["maxDepth"] in (2, 3, 4, 5)
    assert row["numTrees"] in range(3, 22, 3)
    assert 0.0 <= row["validation_f1"] <= 1.0 and row["test_accuracy"] > 0.5


def test_batch_predict_writes_headerless_csv(spark):
    # Made-up feature rows for the test.
    rows = [(i, 100 + i, i % 2, 1, 0, float(i), 1 + i % 5, 0.01 * (i % 7)) for i in range(60)]
    rows.append((99, 5, 0, 0, 1, 2.0, 1, None))
    df = spark.createDataFrame(rows, "ad_id long, target_audience_count long, has_video int, is_cpm int, is_cpc int, ad_cost double, day_count long, ctr double")
    features_path = fresh_dir(spark, "t-score-in")
    df.write.parquet(features_path)
    model_path = fresh_dir(spark, "t-score-model")
    train_ctr_model(df, df, model_path, families=["tree"])
    out = fresh_dir(spark, "t-score-out")
    batch_predict(spark, model_path, features_path, out)
    first_line = spark.read.text(out).first()["value"]
    assert first_line.split(",")[0].isdigit()
    written = {r["ad_id"]: r["prediction"] for r in read_predictions(spark, out).collect()}
    in_memory = {r["ad_id"]: r["prediction"] for r in score(model_path, df).collect()}
    assert written.keys() == in_memory.keys() and 99 in written
    for k, v in in_memory.items():
        assert written[k] == pytest.approx(v)


def test_categorical_slots_query_matches_written_train_split(spark, data_root):
    from quarry.jobs import ad_ctr_training_job, ad_feature_job

    d = f"{data_root}/odd"
    got = {r["feature"]: r["distinct_values"] for r in ad_ctr_training_job.ad_feature_categorical_slots_query(spark, d).collect()}
    target = fresh_dir(spark, "t-slots")
    ad_feature_job.run(spark, f"{d}/ad_events.parquet", target)
    written = spark.read.parquet(f"{target}/train").where("ctr is not null")
    for feature in FEATURE_COLUMNS:
        assert got[feature] == written.select(feature).distinct().count()
