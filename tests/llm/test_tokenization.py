import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.bpe import Encoder, Vocabulary, decode_stream, compute_lookahead
from millrace.llm.tokenization import DEFAULT_TOKENIZER, Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "'re",
    "ll",
    "s",
    "a",
    "the",
    "é",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
    "<|",
    "\x1c",
]


@pytest.fixture(scope="module")
def location():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER


@pytest.fixture(scope="module")
def library(location):
    return tokenizers.Tokenizer.from_file(str(location))


@pytest.fixture(scope="module")
def vocabulary(location):
    return Vocabulary.load(str(location))


def encode_in_chunks(vocabulary, text, chunk_size):
    """Encode text in chunks and return the token IDs and the peak number of buffered bytes."""
    encoder = Encoder(vocabulary)
    segments = []
    peak_bytes = 0
    for start in range(0, len(text), chunk_size):
        segments += encoder.feed(text[start : start + chunk_size])
        peak_bytes = max(peak_bytes, encoder.held_bytes)
    return (
        vocabulary.merge(segments + encoder.feed("", final=True))[0].tolist(),
        peak_bytes,
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40),
    st.integers(1, 20),
)
def test_encoding_matches_reference_for_any_chunk_size(
    vocabulary, library, parts, chunk_size
):
    text = "".join(parts)
    assert (
        encode_in_chunks(vocabulary, text, chunk_size)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "=-*'", " \n", "é漢ß", "ÃÂ"]
)
def test_long_pretoken_buffer_is_bounded_by_lookahead(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000)) + "s end"
    ids, peak_bytes = encode_in_chunks(vocabulary, text, 333)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert peak_bytes <= vocabulary.lookahead + 200 < 2000


def test_pretokenization_matches_reference_across_unicode_scripts(vocabulary, library):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000, 7)]
    )
    assert (
        encode_in_chunks(vocabulary, text, 900)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_depends_on_merge_order():
    merges = [(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_lookahead(merges) == 3
    assert compute_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError, match="made before"):
        compute_lookahead([(b"ab", b"c"), (b"a", b"b")])


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=30))
def test_streaming_decode_matches_reference(vocabulary, library, ids):
    chunks = [np.array([token_id]) for token_id in ids]
    assert "".join(decode_stream(vocabulary, chunks)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer(location):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(location.with_name("word_bpe_49k.json")))


def test_round_trip_preserves_text(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        generate_text(1, 600_000),
        "same",
        "same",
    ]
    rows = Tokenizer(spark).round_trip(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (ids, len(ids), text)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()


def test_decode_treats_null_arrays_and_ids_as_empty(spark):
    ids_df = table(spark, [[None], [[64, None, 65]]], "ids array<int>")
    decoded_df = ids_df.select(Tokenizer(spark).decode(F.col("ids")))
    assert sorted(text for (text,) in decoded_df.collect()) == ["", "ab"]


def test_pretokens_are_not_truncated_at_nul_bytes(vocabulary, library):
    text = ":0:\0!0:\0"
    assert (
        encode_in_chunks(vocabulary, text, 1)[0]
        == library.encode(text, add_special_tokens=False).ids
    )
