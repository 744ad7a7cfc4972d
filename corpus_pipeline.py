"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the input columns, whatever their names. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import Decontamination
from millrace.llm.line_dedup import LineDedup
from millrace.llm.near_dedup import NearDedup
from millrace.llm.quality_rules import QualityRules
from millrace.llm.queries import read_table
from millrace.llm.scratch import ScratchSpace
from millrace.llm.tokenization import Tokenizer


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers, and documents that are repetitive, very short, blank or null."""
    return QualityRules().apply(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents that become blank."""
    deduped_df = LineDedup().apply(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near-duplicate documents."""
    return NearDedup(shingle_words=4, max_distance=4).apply(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Documents without words are kept."""
    return Decontamination().apply(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (none for null text), with hashes of the ids and decoded text."""
    tokens_df = Tokenizer(spark).round_trip(docs)
    return tokens_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.write(stage(spark, docs, sf_dir))
        return scratch.keep(docs)
