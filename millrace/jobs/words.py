"""Word count jobs for text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.arguments import validate_choice
from millrace.operators.frames import cached
from millrace.operators.words import (
    ASCII_WORD,
    BLANK_LINE,
    UNICODE_WORD,
    count_words,
    word_metrics,
)
from millrace.sinks.files import file_writer
from millrace.sources.text import read_text


def _write_counts(
    counts: DataFrame, output: str, file_format: str, shards: int | None
) -> None:
    words = counts.where(F.col("word") != BLANK_LINE).toDF("word", "count")
    if file_format == "text":
        words = words.select(F.concat_ws(": ", "word", "count"))
    file_writer(words, file_format, shards).save(output)


def word_count(
    spark: SparkSession, pattern: str, output: str, shards: int | None = None
) -> int:
    """Write ``word: count`` for each run of ASCII letters and return the number of blank lines."""
    with cached(count_words(read_text(spark, pattern), ASCII_WORD)) as counts:
        _write_counts(counts, output, "text", shards)
        return counts.where(F.col("word") == BLANK_LINE).agg(F.sum("n")).first()[0] or 0


def word_stats(
    spark: SparkSession,
    pattern: str,
    output: str,
    file_format: str = "text",
    shards: int | None = None,
) -> DataFrame:
    """Write Unicode word counts and return them with word-length and blank-line metrics."""
    validate_choice("the output format", file_format, ["text", "avro", "parquet"])
    counts = count_words(
        read_text(spark, pattern, line_feeds_only=True), UNICODE_WORD
    ).checkpoint()
    _write_counts(counts, output, file_format, shards)
    return word_metrics(counts)
