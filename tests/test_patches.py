"""Learnt image features on made-up striped images, which only their texture tells apart."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.ml import models
from quarry.ml.patches import IMAGES_AT_ONCE, draw_patches, patch_features, patch_featurizer, patches

SCHEMA = "path string, content binary"


def bmp(pixels: np.ndarray) -> bytes:
    """An uncompressed 24-bit BMP of (height, width, 3) pixels whose rows need no padding."""
    height, width, _ = pixels.shape
    sizes = [(54 + pixels.size, 4), (0, 4), (54, 4), (40, 4), (width, 4), (height, 4), (1, 2), (24, 2), (0, 24)]
    return b"BM" + b"".join(n.to_bytes(size, "little") for n, size in sizes) + pixels[::-1].astype(np.uint8).tobytes()


@pytest.fixture(scope="module")
def striped(spark):
    """Upright stripes for cats, level ones for dogs, with random phase and noise."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(160):
        wave = 128 + 90 * np.sin(np.arange(24) * 1.5 + draw.uniform(0, 6.3))
        image = np.tile(wave, (24, 1)) if i % 2 == 0 else np.tile(wave[:, None], (1, 24))
        noisy = np.clip(image[..., None] + draw.normal(0, 12, (24, 24, 3)), 0, 255)
        rows.append((f"/made-up/{'dogs' if i % 2 else 'cats'}/{i:03}.bmp", bmp(noisy)))
    return spark.createDataFrame([*rows, ("/made-up/cats/broken.bmp", b"BM")], SCHEMA)


def held_out_accuracy(features):
    rows = features.select("path", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"))
    test = F.crc32(F.col("path").cast("binary")) % 3 == 0
    model = models.logistic_regression(maxIter=30, regParam=0.01, elasticNetParam=0.0).fit(rows.where(~test))
    return model.transform(rows.where(test)).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_no_readable_image_gives_no_rows(spark):
    for rows in ([], [("/made-up/cats/broken.bmp", b"BM")]):
        assert patch_features(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_plain_and_tiny_images():
    centres = np.random.default_rng(2).normal(size=(5, 108))
    for shape in ((2, 24, 30, 3), (1, 6, 6, 3), (1, 1, 3, 3)):
        assert np.allclose(patches(np.full(shape, 0.4)), 0)
        found = patch_featurizer(centres)(np.full(shape, 0.4))
        assert found.shape == (shape[0], 20) and np.isfinite(found).all()


def test_patches_are_handed_on_every_few_images():
    images = [{"path": f"/made-up/{i}.bmp", "data": bytes([i % 256]) * 300, "height": 10, "width": 10} for i in range(2 * IMAGES_AT_ONCE + 1)]
    found = list(draw_patches(iter([pa.RecordBatch.from_pylist(images)]), per_image=4, seed=1))
    assert [part.num_rows for part in found] == [4 * IMAGES_AT_ONCE, 4 * IMAGES_AT_ONCE, 4]
    assert {len(patch) for patch in found[0]["patch"].to_pylist()} == {108}
