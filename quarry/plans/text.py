"""Word counting and a search index over lines of text.

For counting, a word is a maximal run of characters other than space, tab, newline,
carriage return and form feed; case and punctuation are kept.  Lines are
split and exploded on the executors and counted with a partial aggregate, so
very common words are pre-summed in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import WORD_SEPARATORS
from quarry.operators.relational import scalar
from quarry.sources.tables import read_table

# Words of the search index: letters and decimal digits of any script.
INDEX_WORD = r"[\p{L}\p{Nd}]+"


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per word occurrence, in column ``word``."""
    return (
        lines.select(F.explode(F.split(F.col(col), WORD_SEPARATORS)).alias("word"))
        .where(F.col("word") != "")
    )


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def search_index(lines: DataFrame) -> DataFrame:
    """For each word and file: occurrences, lines that hold it, the first of them, and a rank score.

    Words are runs of letters and digits, lower-cased.  The score is the
    number of occurrences times the logarithm of all files over those with the
    word, so a word that is in every file scores 0.
    """
    found = lines.select("path", "line_no", F.explode(F.regexp_extract_all("value", F.lit(INDEX_WORD), F.lit(0))).alias("word"))
    index = (
        found.groupBy(F.lower("word").alias("word"), "path", "line_no")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("word", "path")
        .agg(F.sum("times").alias("occurrences"), F.count("line_no").alias("lines"), F.min("line_no").alias("first_line"))
    )
    holders = index.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    rarity = F.log(scalar(lines, F.count_distinct("path")) / F.col("files"))
    return index.join(holders, "word").select(
        "word", "path", "occurrences", "lines", "first_line", (F.col("occurrences") * rarity).alias("score")
    )


def text_search_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_index(read_table(spark, data_dir, "text_lines"))


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "text_lines"))
