"""Check query results on the sample tables against the brute-force reference implementations."""

import hashlib
import os
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from millrace.llm import queries
from tests.llm import models
from tests.llm.test_decontamination import extract_words
from tests.llm.test_line_dedup import deduplicate_lines
from tests.llm.test_near_dedup import fingerprint
from tests.llm.test_quality_rules import BASE_COLUMNS, base_statistics
from tests.llm.test_substring_dedup import remove_duplicate_spans
from tests.llm.test_warc import expected_records


def read_sorted_rows(data_dir, name, *columns):
    rows = pq.read_table(
        data_dir / f"{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(read_sorted_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture
def result(spark, sample_dir):
    """Return a helper that runs a query and collects the given columns, sorted by ID."""

    def run_query(query, *columns):
        rows = sorted(query(spark, str(sample_dir)).collect())
        return [tuple(row[name] for name in columns) for row in rows]

    return run_query


def test_warc_round_trip(result, sample_dir):
    actual = result(
        queries.warc_round_trip,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == list(
        expected_records(
            read_sorted_rows(sample_dir, "pages", "page_id", "url", "html")
        )
    )


def test_perplexity_verdicts_correlate_with_quality_labels(result, sample_dir):
    kept_by_id = dict(result(queries.perplexity_verdicts, "doc_id", "kept"))
    labels = read_sorted_rows(sample_dir, "labels", "doc_id", "quality")
    low_quality_keep_rate, high_quality_keep_rate = (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality == value])
        for value in (0, 1)
    )
    assert low_quality_keep_rate < 0.7 and high_quality_keep_rate > 0.95


def test_bpe_round_trip(result, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    encoded = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.values()
    ]
    expected = [
        (
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(reference_tokenizer.decode(ids, False)),
        )
        for ids in encoded
    ]
    assert (
        result(queries.bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_benchmark_contamination(result, texts, sample_dir):
    ngram_index = {}
    for item_id, item_text in read_sorted_rows(
        sample_dir, "benchmark", "item_id", "text"
    ):
        words = extract_words(item_text)
        for i in range(max(len(words) - 9, 1)):
            ngram_index.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))

    def compute_expected(words):
        spans = [
            range(i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        ]
        hits = {
            span: ngram_index.get(tuple(words[span.start : span.stop]), ())
            for span in spans
        }
        item_ids = sorted(set().union(*hits.values()))
        n_hit = len({i for span, matches in hits.items() if matches for i in span})
        return len(words), n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0

    actual = result(
        queries.benchmark_contamination,
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    )
    assert actual == [compute_expected(extract_words(text)) for text in texts.values()]
    assert any(row[-1] for row in actual)


def test_deduplicated_lines(result, texts):
    assert result(queries.deduplicated_lines, "text") == [
        (text,) for text in deduplicate_lines(texts.values())
    ]


def test_repeated_substrings(result, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    expected = [
        (size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for size, (spans, retained_bytes) in zip(
            sizes, remove_duplicate_spans(texts.values(), 200), strict=True
        )
    ]
    actual = result(
        queries.repeated_substrings, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
    assert actual == expected


def test_quality_verdicts(result, texts):
    assert result(queries.quality_verdicts, *BASE_COLUMNS) == list(
        map(base_statistics, texts.values())
    )


def test_near_duplicate_groups(result, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_ids = models.least_reachable(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        result(queries.near_duplicate_groups, "fingerprint", "component_id") == expected
    )


def test_url_verdicts(result, sample_dir):
    urls = [
        urlsplit(url)
        for _, url in read_sorted_rows(sample_dir, "pages", "page_id", "url")
    ]
    actual = result(queries.url_verdicts, "host", "path", "rule", "verdict")
    assert [row[:2] for row in actual] == [
        (url.netloc.lower(), url.path) for url in urls
    ]
    assert {row[2:] for row in actual} >= {
        ("org/", "allow"),
        ("com/de/", "block"),
        (None, "allow"),
    }
