"""Write-then-read checks: a table survives a format change with every row intact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.sources.sinks import write_csv, write_json, write_parquet
from quarry.sources.tables import cast_columns, scan_csv


def _blank_strings_as_null(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        [
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def compare_multiset(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: ``rows`` in ``copy`` and ``same``, true when both hold the same rows.

    Rows are tagged +1 (source) and -1 (copy) and summed per distinct row in
    one aggregate, so the comparison is a single shuffle of both tables, with
    NULLs matching NULLs and repeated rows counted.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("__tag")).unionByName(
        copy.select(*cols, F.lit(-1).alias("__tag"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("__tag").alias("__n"), F.count_if(F.col("__tag") < 0).alias("__copies")
    )
    return per_row.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        (F.count_if(F.col("__n") != 0) == 0).alias("same"),
    )


def read_back(spark: SparkSession, fmt: str, path: str, schema: StructType) -> DataFrame:
    """Read a written copy and cast it to the source types."""
    if fmt == "csv":
        raw = scan_csv(spark, path, multi_line=True)
    elif fmt == "json":
        raw = spark.read.schema(schema).json(path)
    else:
        raw = spark.read.parquet(path)
    return cast_columns(raw, schema)


def export_roundtrip(
    df: DataFrame,
    root: str,
    formats: Sequence[str] = ("csv", "json", "parquet"),
    single_file: bool = False,
) -> DataFrame:
    """Write ``df`` in each format under ``root/<format>``, read it back and compare.

    Returns one row per format: rows read back and whether they equal the
    source as a multiset (for text columns an empty CSV field equals NULL).
    """
    spark = df.sparkSession
    schema = df.schema
    out = None
    for fmt in formats:
        path = f"{root.rstrip('/')}/{fmt}"
        if fmt == "csv":
            write_csv(df, path, header=True, single_file=single_file)
        elif fmt == "json":
            write_json(df, path, single_file=single_file)
        else:
            write_parquet(df, path, single_file=single_file)
        back = read_back(spark, fmt, path, schema)
        cmp = compare_multiset(_blank_strings_as_null(df, schema), _blank_strings_as_null(back, schema))
        part = cmp.select(F.lit(fmt).alias("format"), "rows", F.col("same").alias("same_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def data_file_bytes(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Total bytes of the files under ``path`` ending in ``suffix``.

    Uses the ``binaryFile`` source with only ``length`` selected, so file
    contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def csv_roundtrip(spark: SparkSession, parquet_path: str, csv_path: str, single_file: bool = False) -> DataFrame:
    """Rewrite a Parquet table as headed CSV, read it back with no schema, and compare.

    One row per format: data bytes on disk, rows read, and how many columns
    arrive as strings (every column for a CSV read without a schema).
    """
    src = spark.read.parquet(parquet_path)
    write_csv(src, csv_path, header=True, single_file=single_file)
    back = scan_csv(spark, csv_path)

    def summary(fmt: str, df: DataFrame, path: str, suffix: str) -> DataFrame:
        strings = sum(isinstance(f.dataType, StringType) for f in df.schema.fields)
        rows = df.select(F.count(F.lit(1))).scalar()
        return data_file_bytes(spark, path, suffix).select(
            F.lit(fmt).alias("format"),
            "bytes",
            rows.alias("rows"),
            F.lit(strings).cast("int").alias("string_columns"),
        )

    return summary("parquet", src, parquet_path, ".parquet").unionByName(
        summary("csv", back, csv_path, ".csv")
    )


def partitioned_roundtrip(
    df: DataFrame,
    path: str,
    column: str = "date",
    files_per_value: int | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet with one folder per ``column`` value and read it back.

    The read uses the source schema, so the partition column keeps its type
    and position; a filter on it later prunes folders instead of files.
    ``files_per_value`` bounds the number of files per folder on large inputs.
    """
    write_parquet(df, path, partition_by=[column], files_per_value=files_per_value)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
