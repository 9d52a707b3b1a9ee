"""Small relational building blocks used across the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, col


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``.

    Sort and limit stay adjacent so Spark plans ``TakeOrderedAndProject``: each
    partition keeps its own best ``k`` and only those reach the final merge.
    Callers append key columns to ``order`` so ties resolve the same way on
    every run.
    """
    return df.orderBy(*order).limit(k)


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (``IN (subquery)``)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys``.

    Unlike SQL ``NOT IN``, a NULL among ``keys`` does not empty the result.
    """
    return df.join(keys, on, "left_anti")


def scalar(df: DataFrame, expr: Column) -> Column:
    """An aggregate of ``df`` as a scalar subquery column.

    Spark runs the subquery once and inlines its single value, so comparing
    every row with a global figure needs no join and no driver round trip.
    """
    return df.select(expr).scalar()


def filter_above_average(df: DataFrame, value: ColumnOrName) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of the non-NULL values."""
    return df.where(col(value) > scalar(df, F.avg(col(value))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def with_share(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add ``count_col`` divided by its total over all rows (a scalar subquery)."""
    total = scalar(df, F.sum(count_col))
    return df.withColumn(name, F.try_divide(F.col(count_col).cast("double"), total))


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over the given tables, each under the name of its argument.

    The text names each table in braces, as in ``select * from {events}``; no
    view is made, so tables of the same name in the session stay as they are.
    """
    return spark.sql(text, **tables)


def filter_map_sum(df: DataFrame, keep: Column, value: Column, name: str = "total") -> DataFrame:
    """Keep rows meeting ``keep``, transform each with ``value``, and sum the results."""
    return df.where(keep).agg(F.sum(value).alias(name))
