"""Contract tests for all document operators: edge-case IDs, duplicates, extra columns, empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.decontamination import Decontamination
from millrace.llm.documents import DOC_KEY, deduplicate_with_counts, keyed
from millrace.llm.line_dedup import LineDedup
from millrace.llm.near_dedup import NearDedup
from millrace.llm.perplexity_filter import PerplexityFilter
from millrace.llm.quality_rules import QualityRules
from millrace.llm.scratch import ScratchSpace
from millrace.llm.substring_dedup import SubstringDedup
from millrace.llm.tokenization import Tokenizer
from millrace.storage import exists
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text, table

EDGE_CASE_IDS = [-2, -2, -2, None, None, 2**63 - 1]

REPORTS = {
    "quality": QualityRules().report,
    "lines": LineDedup().report,
    "near": NearDedup().groups,
    "substrings": SubstringDedup().report,
    "perplexity": lambda docs: PerplexityFilter(passes=1).report(docs, docs),
    "tokens": lambda docs: Tokenizer(docs.sparkSession).round_trip(docs),
    "benchmark": lambda docs: Decontamination().report(
        docs,
        table(
            docs.sparkSession, [(1, generate_text(1, 30))], "item_id long, text string"
        ),
    ),
}


def edge_case_documents(spark):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30),
        generate_text(3, 30),
        generate_text(4, 30),
        None,
    ]
    docs = documents(
        spark, texts, ids=EDGE_CASE_IDS, langs=[None] * 6, sources=[None] * 6
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", REPORTS)
def test_returns_one_result_per_input_row(spark, name):
    rows = REPORTS[name](edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(EDGE_CASE_IDS)


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_returns_empty_result(spark, name):
    assert REPORTS[name](documents(spark, [])).collect() == []


def test_perplexity_filter_preserves_extra_columns(spark):
    docs = edge_case_documents(spark)
    filtered_df = PerplexityFilter(keep_quantile=1.0, passes=1).apply(docs, docs)
    assert Counter(filtered_df.collect()) == Counter(
        docs.where("text is not null").collect()
    )


def test_distinct_texts_with_same_id_get_distinct_keys(spark):
    docs = spark.range(300_000).select(
        F.lit(None).alias("doc_id"), F.hex("id").alias("text")
    )
    assert keyed(docs, "doc_id", "text").select(DOC_KEY).distinct().count() == 300_000


def test_deduplicates_rows_and_counts_copies(spark):
    docs = documents(spark, ["a"] * 500 + ["b", "a"], ids=[None] * 501 + [7])
    with ScratchSpace(spark) as scratch:
        rows = deduplicate_with_counts(keyed(docs, "doc_id", "text"), scratch).collect()
    assert sorted((row.text, row.copies) for row in rows) == [
        ("a", 1),
        ("a", 500),
        ("b", 1),
    ]


def test_scratch_cleanup_preserves_only_retained_tables(spark):
    with ScratchSpace(spark) as scratch:
        temp_df = scratch.write(spark.range(3))
        retained_df = scratch.keep(scratch.write(spark.range(4)))
    assert not any(map(exists, temp_df.inputFiles()))
    assert retained_df.count() == 4
