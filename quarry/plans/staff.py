"""Introductory relational queries over a staff list and company offices.

``employee``: ``id``, ``name``, ``surname`` (may be NULL), ``salary`` (may be
NULL).  ``company``: ``id``, ``name``.  ``office``: ``company_id`` (may be
NULL or unknown), ``country``.  Names are compared exactly as stored: case
and surrounding spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import count_where
from quarry.operators.relational import filter_above_average, top_k
from quarry.sources.tables import read_table


def full_name(employee: DataFrame) -> DataFrame:
    """Name, a space, then surname; a NULL surname reads as empty text."""
    fio = F.concat(F.col("name"), F.lit(" "), F.coalesce(F.col("surname"), F.lit("")))
    return employee.select("id", fio.alias("fio"))


def salary_stats(employee: DataFrame) -> DataFrame:
    return employee.agg(
        F.count(F.lit(1)).alias("count"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.avg("salary").alias("avg_salary"),
    )


def salary_band_counts(employee: DataFrame) -> DataFrame:
    s = F.col("salary")
    return employee.agg(
        count_where(s > 5000).alias("above_5000"),
        count_where((s > 5000) & (s < 8000)).alias("between_5000_8000"),
        count_where((s >= 8000) | (s <= 5000)).alias("outside_5000_8000"),
    )


def name_filter_counts(employee: DataFrame) -> DataFrame:
    """Counts for equality, list, pattern and length filters on the first name."""
    name = F.col("name")
    return employee.agg(
        count_where(name == "Tom").alias("name_tom"),
        count_where(name.isin("Tom", "Mark", "Kate")).alias("name_in_list"),
        count_where(name.like("A%")).alias("starts_with_a"),
        count_where(name.like("A___")).alias("a_four_letters"),
        count_where(F.length(name) == 4).alias("four_chars"),
    )


def name_counts(employee: DataFrame) -> DataFrame:
    """Rows per first name longer than three characters, commonest first."""
    return (
        employee.where(F.length("name") > 3)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("name"))
    )


def frequent_names(employee: DataFrame, min_count: int = 150) -> DataFrame:
    """Names from :func:`name_counts` held by at least ``min_count`` employees."""
    return name_counts(employee).where(F.col("count") >= F.lit(min_count))


def top_names(employee: DataFrame, k: int = 3) -> DataFrame:
    counts = employee.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("name")], k)


def above_average_salary(employee: DataFrame) -> DataFrame:
    return filter_above_average(employee, "salary").select("name", "surname")


def first_rows(employee: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` employees; no order is implied."""
    return employee.select("id", "name", "surname").limit(n)


def office_pairs(office: DataFrame, company: DataFrame) -> DataFrame:
    """Every office that names a known company, with the company name."""
    return office.join(company, office["company_id"] == company["id"], "inner").select(
        company["name"], office["country"]
    )


def office_countries(office: DataFrame, company: DataFrame) -> DataFrame:
    return office_pairs(office, company).distinct().orderBy("name", "country")


# ---------------------------------------------------------------- runners


def _employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee")


def employee_full_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_name(_employee(spark, data_dir))


def employee_salary_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_stats(_employee(spark, data_dir))


def employee_salary_band_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_band_counts(_employee(spark, data_dir))


def employee_name_filter_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_filter_counts(_employee(spark, data_dir))


def employee_name_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_counts(_employee(spark, data_dir))


def employee_frequent_names_query(spark: SparkSession, data_dir: str, min_count: int = 150) -> DataFrame:
    return frequent_names(_employee(spark, data_dir), min_count)


def employee_top_names_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_names(_employee(spark, data_dir), k)


def employee_above_average_salary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_average_salary(_employee(spark, data_dir))


def employee_first_rows_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return first_rows(_employee(spark, data_dir), n)


def company_office_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_pairs(read_table(spark, data_dir, "office"), read_table(spark, data_dir, "company"))


def company_office_countries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_countries(read_table(spark, data_dir, "office"), read_table(spark, data_dir, "company"))
