"""Word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import full_match

ASCII_WORD = r"[a-zA-Z']+"
UNICODE_WORD = r"[\p{L}\p{N}_']+"

BLANK_LINE = ""


def count_words(lines: DataFrame, word_pattern: str) -> DataFrame:
    """Count the occurrences ``n`` of each ``word``. A blank line counts as the word ``BLANK_LINE``.

    Counts are partially aggregated before the shuffle, so frequent words do not cause skew.
    """
    words = F.when(
        full_match(F.col("line"), r"[ \t\r]*+"), F.lit([BLANK_LINE])
    ).otherwise(F.regexp_extract_all("line", F.lit(word_pattern), 0))
    return (
        lines.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def word_metrics(counts: DataFrame) -> DataFrame:
    """Return word, word length and blank line counts as rows of ``metric``, ``item`` and ``n``."""
    is_blank = F.col("word") == BLANK_LINE
    words_df = counts.where(~is_blank)
    lengths_df = words_df.groupBy(F.length("word").cast("string")).agg(F.sum("n"))
    blank_lines_df = counts.where(is_blank).agg(
        F.lit(""), F.coalesce(F.sum("n"), F.lit(0))
    )
    return (
        words_df.select(F.lit("word"), "word", "n")
        .union(lengths_df.select(F.lit("length"), "*"))
        .union(blank_lines_df.select(F.lit("blank_lines"), "*"))
        .toDF("metric", "item", "n")
    )
