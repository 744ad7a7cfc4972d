"""Encode documents as BPE token ids and decode them back to text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import column
from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.bpe import Encoder, Segment, Vocabulary, decode_stream
from millrace.llm.documents import text_or_empty
from millrace.llm.scratch import configure

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK = 1 << 15
_MAX_BATCH_SEGMENTS = 1 << 19


class Tokenizer:
    """Column functions for a byte-level BPE tokenizer, loaded from ``$TOKENIZER_DIR`` by default.

    Output matches the ``tokenizers`` library without truncation, padding or added special tokens.
    The literal text of a special token is encoded as that token and preserved when decoding.

    Rows are processed independently with no shuffle, so duplicates are preserved and empty input
    gives empty output. Null is treated as an empty string or an empty list of ids. Texts of any
    length are streamed through the encoder and decoder in fixed-size chunks.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        location = location or storage.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        self._vocabulary = configure(spark).sparkContext.broadcast(
            Vocabulary.load(location)
        )

    def encode(self, text: Column) -> Column:
        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return _encode(self._vocabulary.value, texts)

        return bpe_encode(text)

    def decode(self, ids: Column) -> Column:
        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return _decode(self._vocabulary.value, id_lists)

        return bpe_decode(ids)

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Encode each document and decode it again.

        Returns ``doc_id``, ``n_tokens``, ``token_ids``, ``ids_sha256`` and the ``decoded`` text.
        The checksum covers the ids as little-endian 32-bit integers. Other columns are dropped.
        """

        @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded string")
        def bpe_decode_with_checksum(id_lists: pa.Array) -> pa.Array:
            checksums = [
                hashlib.sha256(ids.astype("<u4")).hexdigest()
                for ids in _split_list_array(id_lists)
            ]
            fields = [
                id_lists,
                pa.array(checksums, pa.string()),
                _decode(self._vocabulary.value, id_lists),
            ]
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "ids_sha256", "decoded"]
            )

        # Spark runs chained UDFs in one Python worker, so the ids are sent to the JVM only once.
        result = bpe_decode_with_checksum(self.encode(text_or_empty(text_col)))
        tokenized = docs.select(column(id_col).alias("doc_id"), result.alias("result"))
        n_tokens = F.size("result.token_ids").cast("long").alias("n_tokens")
        return tokenized.select("doc_id", n_tokens, "result.*")


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    id_batches = []
    end_offsets = [np.zeros(1, np.int64)]
    total_tokens = 0
    for segments, text_ends in _batch_segments(Encoder(vocabulary), texts):
        ids, counts = vocabulary.merge(segments)
        id_batches.append(ids)
        end_offsets.append(total_tokens + sizes_to_offsets(counts)[text_ends])
        total_tokens += len(ids)
    offsets = pa.array(np.concatenate(end_offsets), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(id_batches))


def _batch_segments(
    encoder: Encoder, texts: pa.Array
) -> Iterator[tuple[list[Segment], list[int]]]:
    """Yield bounded batches of finalized segments to merge, with the indices where texts end."""
    segments: list[Segment] = []
    text_ends: list[int] = []
    for value in texts:
        text = value.as_py() or ""
        for start in range(0, len(text), _CHUNK):
            if len(segments) >= _MAX_BATCH_SEGMENTS:
                yield segments, text_ends
                segments, text_ends = [], []
            segments += encoder.feed(
                text[start : start + _CHUNK], start + _CHUNK >= len(text)
            )
        text_ends.append(len(segments))
    yield segments, text_ends


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    def decode_ids(ids: np.ndarray) -> str:
        chunks = (ids[start : start + _CHUNK] for start in range(0, len(ids), _CHUNK))
        return "".join(decode_stream(vocabulary, chunks))

    return pa.array(map(decode_ids, _split_list_array(id_lists)), pa.string())


def _split_list_array(list_array: pa.Array) -> list[np.ndarray]:
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
    return np.split(list_array.flatten().fill_null(-1).to_numpy(), ends)[:-1]
