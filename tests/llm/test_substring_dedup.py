import io
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import bwt
from millrace.llm.arrays import flatten_to_bytes
from millrace.llm.substring_dedup import SubstringDedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def remove_duplicate_spans(texts, min_bytes):
    """Yield each text's removed spans and retained bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded_texts
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=12), max_size=6),
    st.sampled_from([1, 4, 255, 300]),
)
def test_bwt_matches_naive_suffix_sort(texts, max_lcp):
    strings = [text.encode() for text in texts]
    rows = sorted(
        (s[pos:], string_id, pos)
        for string_id, s in enumerate(strings)
        for pos in range(len(s) + 1)
    )
    data, offsets = flatten_to_bytes(pa.array(strings, pa.binary()))

    symbols, lcp = bwt.build_bwt(data, offsets, max_lcp, io.BytesIO())

    assert list(symbols) == [
        strings[string_id][pos - 1] if pos else bwt.NO_SYMBOL
        for _, string_id, pos in rows
    ]
    padded_suffixes = [b"", *(suffix for suffix, _, _ in rows)]
    assert list(lcp) == [
        min(len(commonprefix(padded_suffixes[i : i + 2])), max_lcp)
        for i in range(len(rows))
    ]
    positions = [
        (string_id, pos) for string_id, s in enumerate(strings) for pos in range(len(s))
    ]
    assert [
        rows[rank][1:] for rank in bwt.inverse_suffix_array(symbols, offsets)
    ] == positions


@pytest.mark.parametrize(
    ("min_bytes", "max_pieces"), [(200, 20_000), (200, 3), (13, 20_000)]
)
def test_matches_brute_force_deduplication(spark, min_bytes, max_pieces):
    passage = generate_text(1, 120)
    boilerplate = generate_text(2, 12)
    at_threshold = generate_text(3, 99).replace("é", "e")[:200]
    below_threshold = generate_text(4, 99).replace("é", "e")[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 50)} {apply_random_edits(passage, seed)} {generate_text(-seed, 9)}"
            for seed in range(10, 30)
        ),
        *(
            f"{generate_text(seed, 60)}\n{boilerplate}\n{generate_text(seed + 99, 60)}"
            for seed in range(40, 60)
        ),
        f"1{at_threshold}2",
        f"3{at_threshold}4{below_threshold}5",
        f"6{below_threshold}7",
        at_threshold[:100],
        at_threshold[100:],
        "x" * 201,
        "y" * 200,
        "ab " * 2000,
        f"è{passage}é",
        f"ɨ{passage}è",
        f"{generate_text(5, 40)}|{generate_text(6, 25_000)}|{generate_text(5, 40)}",
        *[generate_text(7, 80)] * 3,
    ]

    report = SubstringDedup(min_bytes, max_pieces).report(documents(spark, texts))

    actual = [
        (list(map(tuple, row.spans)), row.kept)
        for row in report.orderBy("doc_id").collect()
    ]
    assert actual == list(remove_duplicate_spans(texts, min_bytes))


def test_duplicate_rows_count_as_repeated_substrings(spark):
    texts = [generate_text(1, 80)] * 300 + ["a", "a", f"<{generate_text(1, 80)}>"]
    docs = documents(spark, texts, ids=[5] * 300 + [6, 6, 7])
    actual = Counter(
        (row.doc_id, row.kept) for row in SubstringDedup().report(docs).collect()
    )
    assert actual == {(5, b""): 300, (6, b"a"): 2, (7, b"<>"): 1}
