"""Image features from a dictionary of small patches that is learnt from the images themselves.

Where no pretrained network is at hand, k-means over patches of the images
finds their recurring edges, textures and colours.  An image is then described
by how close its patches come to each of them, quarter by quarter, which tells
textures apart that have the same average colours.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import models
from quarry.ml.images import Featurizer, colour_pixels, decoded_images, featurize
from quarry.session import shared_dir
from quarry.sources.tables import read_table

# Ship this module's code with its UDFs, as quarry.ml.images does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE = 6
STRIDE = 2
IMAGES_AT_ONCE = 100


def patches(batch: np.ndarray) -> np.ndarray:
    """Patches of (N, H, W, 3) images in [0, 1] as (N, rows, columns, values), each with its own contrast evened out.

    Images smaller than a patch are continued by their edge pixels.
    """
    short = [max(0, SIZE - side) for side in batch.shape[1:3]]
    batch = np.pad(batch, [(0, 0), (0, short[0]), (0, short[1]), (0, 0)], mode="edge")
    windows = np.lib.stride_tricks.sliding_window_view(batch, (SIZE, SIZE), axis=(1, 2))[:, ::STRIDE, ::STRIDE]
    flat = windows.reshape(*windows.shape[:3], -1)
    # The constant keeps the noise of plain areas from being blown up to full contrast.
    return (flat - flat.mean(axis=-1, keepdims=True)) / np.sqrt(flat.var(axis=-1, keepdims=True) + 0.001)


def draw_patches(batches: Iterator[pa.RecordBatch], per_image: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Some patches of every image, one row each, handed on every :data:`IMAGES_AT_ONCE` images."""
    for batch in batches:
        for start in range(0, batch.num_rows, IMAGES_AT_ONCE):
            out = []
            for row in batch.slice(start, IMAGES_AT_ONCE).to_pylist():
                found = patches(colour_pixels(row["data"], row["height"], row["width"])[None] / 255.0)
                found = found.reshape(-1, found.shape[-1])
                draw = np.random.default_rng([seed, zlib.crc32(row["path"].encode())])
                out.append(found[draw.permutation(len(found))[:per_image]].astype(np.float32))
            values = np.concatenate(out)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, values.ravel())], names=["patch"])


def learn_dictionary(images: DataFrame, words: int = 48, per_image: int = 16, seed: int = 42) -> np.ndarray:
    """Centres of a distributed k-means over patches of all images, one row each.

    ``images`` has ``path`` and the decoded ``image``.  Every image gives
    ``per_image`` patches (all, if it has fewer), drawn by its path, so that
    large images do not outweigh small ones.  Only the ``words`` centres come to
    Spark's driver.
    """

    shared_dir(images.sparkSession)
    rows = images.select("path", "image.data", "image.height", "image.width").mapInArrow(
        lambda batches: draw_patches(batches, per_image, seed), "patch array<float>"
    ).checkpoint()
    vectors = rows.select(array_to_vector("patch").alias("features"))
    return np.array(models.kmeans(k=words, seed=seed).fit(vectors).clusterCenters())


def patch_featurizer(centres: np.ndarray) -> Featurizer:
    """Per quarter of the image and word of the dictionary, how much closer than average its patches come to the word."""

    def run(batch: np.ndarray) -> np.ndarray:
        out = []
        for image in batch:  # one at a time, so that memory does not grow with the batch
            found = patches(image[None])[0]
            squares = (found**2).sum(axis=-1)[..., None] + (centres**2).sum(axis=1) - 2 * found @ centres.T
            distance = np.sqrt(np.maximum(squares, 0))
            near = np.maximum(distance.mean(axis=-1, keepdims=True) - distance, 0)
            rows, columns = (-(-side // 2) for side in near.shape[:2])
            quarters = [near[y : y + rows, x : x + columns] for y in (0, near.shape[0] - rows) for x in (0, near.shape[1] - columns)]
            out.append(np.concatenate([quarter.mean(axis=(0, 1)) for quarter in quarters]))
        return np.array(out)

    return run


def patch_features(files: DataFrame, words: int = 48) -> DataFrame:
    """Image files that decode, with ``path``, ``label`` and ``features`` from a dictionary learnt on all of them.

    A table without any such file gives no rows.
    """
    shared_dir(files.sparkSession)
    images = decoded_images(files).where(F.col("image.data").isNotNull()).checkpoint()
    if images.isEmpty():
        return images.select("path", "label", F.lit(None).cast("array<double>").alias("features"))
    return featurize(images, patch_featurizer(learn_dictionary(images, words))).select("path", "label", "features")


def pet_image_patch_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return patch_features(read_table(spark, data_dir, "pet_images"))
