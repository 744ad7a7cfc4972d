"""Queries that run each operator with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. Large outputs are summarized as counts and digests so that
runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from millrace.llm.decontamination import Decontamination
from millrace.llm.line_dedup import LineDedup
from millrace.llm.near_dedup import NearDedup
from millrace.llm.perplexity_filter import PerplexityFilter
from millrace.llm.quality_rules import QualityRules
from millrace.llm.scratch import configure
from millrace.llm.substring_dedup import SubstringDedup
from millrace.llm.tokenization import Tokenizer
from millrace.llm.url_filter import Rule, UrlFilter
from millrace.llm.warc import WarcWriter, read_warc
from millrace.operators.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    evaluate_once,
)
from millrace.session import create_work_folder

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(storage.join(str(data_dir), f"{name}.parquet"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    output_dir = create_work_folder(spark)
    WarcWriter().write(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse conversations, returning counts and digests of turns and loss text."""
    formatted = F.col("formatted")
    parsed = evaluate_once(
        format_conversations(turns, template),
        turns=template.parse(formatted),
        loss=extract_loss_text(formatted, F.col("loss_spans"), template),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        _count_column(F.size("turns"), "n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        _count_column(F.length("loss"), "loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        _count_column(F.length(formatted), "formatted_chars"),
        "n_escaped",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on those labelled high-quality and non-toxic."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_ids = labels.where("quality = 1 and toxic = 0").select("doc_id")
    trusted = docs.join(
        broadcast_if_small(trusted_ids, MAX_BROADCAST_BYTES // 16),
        "doc_id",
        "left_semi",
    )
    return PerplexityFilter().report(docs, trusted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    tokens = Tokenizer(spark).round_trip(read_table(spark, data_dir, "documents"))
    decoded_digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return tokens.select("doc_id", "n_tokens", "ids_sha256", decoded_digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contaminated words and matching benchmark items for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontamination().report(docs, benchmark)
    return report.select(
        "doc_id",
        "n_words",
        _count_column(F.size("hit_words"), "n_hit"),
        _count_column(F.size("items"), "n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    report = LineDedup().report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_lines", _count_column(F.size("removed_lines"), "n_removed"), "text"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    report = SubstringDedup().report(read_table(spark, data_dir, "documents"))
    return evaluate_once(report, kept=F.col("kept")).select(
        "doc_id",
        "n_bytes",
        _count_column(F.col("n_bytes") - F.length("kept"), "n_removed"),
        _count_column(F.size("spans"), "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    report = QualityRules().report(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group."""
    groups = NearDedup().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, along with the matching rule or terms."""
    return UrlFilter(URL_RULES).report(read_table(spark, data_dir, "pages"))


def _count_column(count: Column, name: str) -> Column:
    return count.cast("long").alias(name)
