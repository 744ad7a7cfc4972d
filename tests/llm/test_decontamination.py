import math
import re

import pytest

from millrace.llm.decontamination import Decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(text, items, min_containment=1.0):
    """Return the word count, matched positions and item IDs by brute-force sliding-window search."""
    words = extract_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, 1)) if item):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(min_containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("min_containment", [1.0, 0.5])
def test_report_matches_brute_force_reference(spark, min_containment):
    question = generate_text(1, 24)
    other_question = generate_text(2, 14)
    items = [
        (2, question),
        (10, f"{question} again"),
        (3, other_question),
        (3, other_question),
        (4, "Two words"),
        (5, "école"),
        (6, None),
        (7, "?!"),
        (None, "no id at all"),
        (8, "ha " * 12),
    ]
    nine_word_prefix = " ".join(other_question.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 30)} {question.upper()} {generate_text(4, 5)} {other_question}",
        f"{generate_text(3, 30)} {question.replace(' ', ', ')}",
        apply_random_edits(question, 3),
        nine_word_prefix,
        other_question.removeprefix(nine_word_prefix),
        "two",
        "words TWO-words; no id at all",
        "ha " * 25,
        f"{generate_text(5, 2000)} {other_question}",
    ]

    report_df = Decontamination(min_containment=min_containment).report(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
    )

    actual = [tuple(row)[1:] for row in report_df.orderBy("doc_id").collect()]
    assert actual == [
        expected_contamination(text, items, min_containment) for text in texts
    ]


def test_detects_contamination_at_end_of_long_document(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(1, 200_000)} {generate_text(2, 10)}",
            generate_text(1, 200_000),
        ],
    )
    clean_df = Decontamination().apply(
        docs_df, table(spark, [(1, generate_text(2, 10))], BENCHMARK_SCHEMA)
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = Decontamination().apply(
        documents(spark, EDGE_CASE_TEXTS), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)
