"""Descriptive statistics computed as typed aggregates in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as numbers.

    One aggregate computes every statistic of every column in a single scan;
    the one result row is then turned into one row per column.  NULLs are
    skipped; the standard deviation is NULL below two values.
    """
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation and sample covariance over rows where both values exist.

    The correlation is NULL when either side has zero variance or there are
    fewer than two pairs, instead of failing on a division by zero.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cov = F.covar_samp(F.col(x), F.col(y))
    corr = F.try_divide(cov, F.stddev_samp(F.col(x)) * F.stddev_samp(F.col(y)))
    return pairs.agg(corr.alias("corr"), cov.alias("cov"))


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value: str, p: float, name: str, interpolate: bool = True
) -> DataFrame:
    """Quantile ``p`` of ``value`` per group, exact at any group size.

    It is interpolated linearly between two values, or, without ``interpolate``,
    the smallest value that at least a share ``p`` of the group does not exceed.

    A quantile sketch first brackets the wanted rank.  Values below the bracket
    are only counted, and the rank is then found among the few values inside,
    folded to distinct ones, so no task holds a large group's values.  Groups of
    up to 2,000 values are their own bracket.  Null values are left out; a group
    without any has no row.  Returns the keys and ``name``; null keys form a group.
    """
    group = F.struct(*keys) if keys else F.lit(0)
    rows = df.where(F.col(value).isNotNull()).select(group.alias("group"), F.col(value).cast("double").alias("value"))
    marks = F.percentile_approx("value", [0.0, max(0.0, p - 0.002), min(1.0, p + 0.002), 1.0], 10000)
    sizes = rows.groupBy("group").agg(F.count("*").alias("n"), marks.alias("marks"))
    small = F.col("n") <= 2000
    # Rounding keeps a product such as 0.07 * 100 from landing just above a whole number.
    rank = (F.col("n") - 1) * p if interpolate else F.greatest(F.ceil(F.round(F.col("n") * p, 6)) - 1, F.lit(0))
    brackets = sizes.select(
        F.col("group").alias("own"),
        rank.alias("rank"),
        F.when(small, F.col("marks")[0]).otherwise(F.col("marks")[1]).alias("low"),
        F.when(small, F.col("marks")[3]).otherwise(F.col("marks")[2]).alias("high"),
    )
    placed = rows.join(brackets, rows["group"].eqNullSafe(brackets["own"])).where("value <= high")
    counted = placed.groupBy("group", "rank", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value")).count()
    # The values below the bracket are one row without a value, which sorts first.
    order = Window.partitionBy("group").orderBy(F.asc_nulls_first("value"))
    ranked = counted.withColumn("end", F.sum("count").over(order))

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("end") > position, F.col("value")))

    lower, upper, part = at(F.floor("rank")), at(F.ceil("rank")), F.first(F.col("rank") - F.floor("rank"))
    found = ranked.groupBy("group").agg((lower + (upper - lower) * part).alias(name))
    return found.select(*[F.col("group")[key].alias(key) for key in keys], name)
