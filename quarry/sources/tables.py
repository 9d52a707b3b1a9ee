"""Readers for tables stored as one Parquet dataset per name, and other formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; a schema, when given, skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    schema: StructType | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV in which quotes inside a field are doubled.

    ``multi_line`` reads fields that hold line breaks; a file can then not be
    split between tasks, so leave it off where no text has any.

    Without a schema every column is a string, as in a raw export; ``infer``
    asks Spark to guess types, which costs an extra pass over the files.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a column named ``value``."""
    return spark.read.text(path)


def scan_images(spark: SparkSession, dirs_by_label: Mapping[int, str]) -> DataFrame:
    """Read image folders with Spark's image source and attach each folder's label.

    Files that do not decode are dropped.  Returns ``image`` (Spark's image
    struct) and ``label``.
    """
    parts = [
        spark.read.format("image")
        .option("dropInvalid", True)
        .load(path)
        .withColumn("label", F.lit(label).cast("int"))
        for label, path in dirs_by_label.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types of ``schema`` (by name), keeping the schema's order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
