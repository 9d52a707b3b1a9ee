"""Passenger table preparation: statistics, cleaning and model-ready features.

``passengers``: ``PassengerId``, ``Survived`` (0/1), ``Pclass``, ``Name``,
``Sex``, ``Age`` (often NULL), ``SibSp``, ``Parch``, ``Ticket``, ``Fare``,
``Cabin``, ``Embarked`` (rarely NULL).

Fill values (mean age) are scalar subqueries inside the plan: Spark computes
the one number on the executors and inlines it, so no value makes a round
trip through driver code and the whole table is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.operators.relational import scalar
from quarry.operators.stats import describe_columns
from quarry.sources.tables import read_table

# Column types of the passenger export.
PASSENGER_SCHEMA = StructType(
    [
        StructField("PassengerId", LongType()),
        StructField("Survived", IntegerType()),
        StructField("Pclass", IntegerType()),
        StructField("Name", StringType()),
        StructField("Sex", StringType()),
        StructField("Age", DoubleType()),
        StructField("SibSp", IntegerType()),
        StructField("Parch", IntegerType()),
        StructField("Ticket", StringType()),
        StructField("Fare", DoubleType()),
        StructField("Cabin", StringType()),
        StructField("Embarked", StringType()),
    ]
)

CLEANED_SCHEMA = StructType(
    [
        StructField("PassengerId", LongType()),
        StructField("Survived", IntegerType()),
        StructField("Pclass", IntegerType()),
        StructField("Age", DoubleType()),
        StructField("SibSp", IntegerType()),
        StructField("Parch", IntegerType()),
        StructField("Embarked", StringType()),
        StructField("FamilySize", IntegerType()),
        StructField("M", BooleanType()),
        StructField("W", BooleanType()),
    ]
)

DEFAULT_PORT = "S"


def survival_counts(passengers: DataFrame) -> DataFrame:
    return passengers.groupBy("Survived").agg(F.count(F.lit(1)).alias("count"))


def describe(passengers: DataFrame) -> DataFrame:
    return describe_columns(passengers, ["Age", "Fare"])


def typed(passengers: DataFrame) -> DataFrame:
    """Cast a passenger table (for example a CSV read as text) to its column types.

    Empty text becomes NULL before numeric casts; a value that is not a number
    becomes NULL rather than failing the job.
    """
    cols = []
    for f in PASSENGER_SCHEMA.fields:
        if f.name not in passengers.columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(F.nullif(F.trim(c.cast("string")), F.lit("")).try_cast(f.dataType).alias(f.name))
    return passengers.select(cols)


def unreadable_counts(passengers: DataFrame) -> dict[str, int]:
    """Per numeric column, how many filled values :func:`typed` cannot read; columns without any are left out."""
    numbers = [f for f in PASSENGER_SCHEMA.fields if f.name in passengers.columns and not isinstance(f.dataType, StringType)]
    counts = passengers.agg(
        *[
            F.count_if((F.trim(F.col(f.name).cast("string")) != "") & F.trim(F.col(f.name).cast("string")).try_cast(f.dataType).isNull()).alias(f.name)
            for f in numbers
        ]
    ).first()
    return {name: n for name, n in counts.asDict().items() if n}


def clean(passengers: DataFrame) -> DataFrame:
    """Cleaning for analysis: drop unused columns, add family size, fill age, encode sex.

    ``FamilySize = SibSp + Parch + 1``; a missing age takes the unrounded mean
    of known ages; ``M``/``W`` flag the exact values 'male'/'female'.
    """
    df = typed(passengers)
    mean_age = scalar(df, F.avg("Age"))
    return df.select(
        "PassengerId",
        "Survived",
        "Pclass",
        F.coalesce(F.col("Age"), mean_age).alias("Age"),
        "SibSp",
        "Parch",
        "Embarked",
        (F.col("SibSp") + F.col("Parch") + F.lit(1)).alias("FamilySize"),
        (F.col("Sex") == "male").alias("M"),
        (F.col("Sex") == "female").alias("W"),
    )


def rounded_mean_age(passengers: DataFrame) -> F.Column:
    """Mean of known ages rounded to a whole number, halves to even (a scalar subquery)."""
    return scalar(passengers, F.bround(F.avg("Age"), 0))


def features(passengers: DataFrame, age_fill: F.Column | float | None = None) -> DataFrame:
    """Model-ready rows: fill age and port, add ``Family_Size`` and ``Alone``.

    ``age_fill`` defaults to the rounded mean age of ``passengers``; a model
    fitted on a training split passes the training rows' value instead.
    """
    if age_fill is None:
        fill = rounded_mean_age(passengers)
    elif isinstance(age_fill, F.Column):
        fill = age_fill
    else:
        fill = F.lit(float(age_fill))
    family = F.col("SibSp") + F.col("Parch")
    return passengers.select(
        "PassengerId",
        "Survived",
        "Pclass",
        "Sex",
        F.coalesce(F.col("Age"), fill.cast("double")).alias("Age"),
        "SibSp",
        "Parch",
        "Fare",
        F.coalesce(F.col("Embarked"), F.lit(DEFAULT_PORT)).alias("Embarked"),
        family.alias("Family_Size"),
        F.when(family == 0, 1).otherwise(0).alias("Alone"),
    )


def category_index(passengers: DataFrame, cols: tuple[str, ...] = ("Sex", "Embarked")) -> DataFrame:
    """Frequency-ranked index (from 0.0) of each value of the given category columns.

    Values are counted with one aggregate over an unpivoted view; the ranking
    window then runs over the distinct values only, one small group per column.
    """
    filled = passengers.select(
        *[
            (F.coalesce(F.col(c), F.lit(DEFAULT_PORT)) if c == "Embarked" else F.col(c)).alias(c)
            for c in cols
        ]
    )
    long = filled.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    )
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    rank = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))


# ---------------------------------------------------------------- runners


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_survival_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_counts(_passengers(spark, data_dir))


def passenger_describe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_passengers(spark, data_dir))


def passenger_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(_passengers(spark, data_dir))


def passenger_category_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index(_passengers(spark, data_dir))
