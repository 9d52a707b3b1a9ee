"""Fitted pipelines in a folder that keeps every version and knows the current one.

A store folder holds one folder per saved pipeline under ``versions`` and a
small append-only table, ``published``, with one row per publication.  A new
pipeline takes the place of the old one when its row is written, which happens
only after it is saved whole: readers never see half a model, and a run that
dies on the way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def publish(spark: SparkSession, model: PipelineModel, store: str) -> str:
    """Save ``model`` as a new version and make it the current one; returns the version's name."""
    version = uuid.uuid4().hex
    model.write().save(f"{store}/versions/{version}")
    make_current(spark, store, version)
    return version


def make_current(spark: SparkSession, store: str, version: str) -> None:
    """Point the store to a saved version, for example to go back to an earlier one."""
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{store}/published")


def load_current(spark: SparkSession, store: str) -> PipelineModel:
    """The pipeline that was published last."""
    latest = spark.read.parquet(f"{store}/published").agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]
    return PipelineModel.load(f"{store}/versions/{latest}")
