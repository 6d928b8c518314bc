"""Word counts over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def count_words(df: DataFrame, column: str = "text") -> DataFrame:
    """Split text on Unicode whitespace and count each word, case-sensitively."""
    words = df.select(F.explode(F.split(column, WHITESPACE_PATTERN)).alias("word"))
    return (
        words.where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )
