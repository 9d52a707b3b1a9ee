"""Batch job: load a hand-edited CSV export with declared types and set unreadable rows aside.

Usage::

    python -m quarry.jobs.csv_import_job <input_csv> <target_folder> <name>=<type> ...

Types are ``int``, ``bigint``, ``double`` and ``string``; columns that are not
declared are text.  Rows whose every filled field reads as its declared type go
to ``target/rows`` with those types.  The others go to ``target/quarantine``
with their text unchanged and a list of the columns that do not fit.  A report
with one row per column goes to ``target/report``.

A number is an optional sign and digits, within the type's range; a ``double``
may have decimals and an exponent.  Spaces are part of a field, so ``' 3'`` is
no number.  Empty fields fit every type and become NULL.  A row with more or
fewer fields than the header is quarantined too; its missing fields count as
empty.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import build_session, fresh_dir
from quarry.sources.sinks import write_parquet

USAGE = "usage: csv_import_job <input_csv> <target_folder> <name>=<int|bigint|double|string> ..."

WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TYPES = ("int", "bigint", "double", "string")
# Columns the import adds; the spaces keep them apart from the names of an export.
MISFITS, BROKEN = " misfits ", " broken row "


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def reads_as(field: Column, type_name: str) -> Column:
    """Whether a filled field is a value of the type."""
    if type_name == "string":
        return F.lit(True)
    if type_name == "double":
        return field.rlike(DECIMAL)
    return field.rlike(WHOLE) & F.when(field.rlike(WHOLE), field).try_cast(type_name).isNotNull()


def read_fields(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every field of a headed CSV export as text, and ``BROKEN``: the record, where its number of fields is wrong.

    Files whose headers differ are an error, as their fields would land in the wrong columns.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    names = spark.read.options(**options).csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in [*names, BROKEN]])
    return spark.read.options(**options, enforceSchema=False, columnNameOfCorruptRecord=BROKEN).schema(schema).csv(path)


def checked(fields: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add ``MISFITS``: the names of the columns whose filled field does not read as the declared type."""
    wrong = [
        F.when((quoted(name) != "") & ~reads_as(quoted(name), declared), F.lit(name))
        for name, declared in types.items()
    ]
    return fields.withColumn(MISFITS, F.array_compact(F.array(*wrong)))


def column_report(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Per column its declared type, filled fields, misfits, and the narrowest type that all filled fields read as.

    One aggregate counts everything for all columns in one pass.
    """
    counts = []
    for i, name in enumerate(types):
        filled = quoted(name) != ""
        counts += [
            F.count_if(filled).alias(f"filled{i}"),
            F.count_if(F.array_contains(MISFITS, name)).alias(f"misfits{i}"),
            F.count_if(filled & reads_as(quoted(name), "bigint")).alias(f"whole{i}"),
            F.count_if(filled & reads_as(quoted(name), "double")).alias(f"decimal{i}"),
        ]
    lines = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(declared).alias("declared"),
            F.col(f"filled{i}").alias("filled"),
            F.col(f"misfits{i}").alias("misfits"),
            F.when(F.col(f"filled{i}") == 0, "string")
            .when(F.col(f"whole{i}") == F.col(f"filled{i}"), "bigint")
            .when(F.col(f"decimal{i}") == F.col(f"filled{i}"), "double")
            .otherwise("string")
            .alias("inferred"),
        )
        for i, (name, declared) in enumerate(types.items())
    ]
    return rows.agg(*counts).select(F.inline(F.array(*lines)))


def run(spark: SparkSession, input_path: str, target: str, declared: Mapping[str, str], multi_line: bool = True) -> None:
    """Import the export into ``target``; the CSV text is parsed once.

    ``multi_line`` reads fields with line breaks, for which a file cannot be
    split between tasks; switch it off for large files without any.
    """
    fields = read_fields(spark, input_path, multi_line)
    names = [name for name in fields.columns if name != BROKEN]
    unknown = [f"{name}={kind}" for name, kind in declared.items() if name not in names or kind not in TYPES]
    if unknown:
        raise ValueError(f"no such column or type: {', '.join(unknown)}")
    types = {name: declared.get(name, "string") for name in names}

    parsed = fresh_dir(spark, "csv-fields")
    checked(fields, types).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    sound = (F.size(MISFITS) == 0) & F.col(BROKEN).isNull()
    values = [F.when(quoted(name) != "", quoted(name)).cast(kind).alias(name) for name, kind in types.items()]
    write_parquet(rows.where(sound).select(values), f"{target}/rows")
    write_parquet(
        rows.where(~sound).select(
            *[quoted(name) for name in names], F.col(MISFITS).alias("misfit_columns"), F.col(BROKEN).alias("broken_row")
        ),
        f"{target}/quarantine",
    )
    write_parquet(column_report(rows, types), f"{target}/report")


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not all("=" in arg for arg in argv[2:]):
        print(USAGE, file=sys.stderr)
        return 2
    run(build_session("csv_import_job"), argv[0], argv[1], dict(arg.rsplit("=", 1) for arg in argv[2:]))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
