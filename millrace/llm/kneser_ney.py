"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Counts are kept per language. Text is tokenised on whitespace, ASCII letters are lowercased, and
each document is treated as one sentence. Words are represented by 32-bit hashes and n-grams by
48-bit keys, so no global vocabulary is ever collected.

The model is a table of shards, which grows with the training text and is never broadcast. To score
a corpus, each block of documents sends its distinct keys to their shards, the shards join them to
their counts, and the responses are shuffled back to the block.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import shards
from millrace.llm.arrays import (
    extend,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    hash_words,
)
from millrace.llm.documents import DOC_KEY
from millrace.llm.scratch import ScratchSpace

_WHITESPACE = b" \t\n\v\f\r"
_START, _END = 0, 1
_KEY_BITS = 48

# Target bytes of text per document block, and of training text per shard. A task needs about 40x
# this much memory. Larger blocks and shards shuffle fewer, larger payloads.
BLOCK_BYTES = 4 << 20

# Statistics stored per key: the n-gram's count and, for the same words as a context, the total and
# pruned counts of its extensions and the number of retained extensions with count 1, 2 and 3+.
_STATISTICS = ("count", "total", "pruned", "ones", "twos", "more")

# Discounts for counts of 1, 2 and 3+, used when there is too little text for valid estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_PAYLOAD_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.int64(), "parcel": pa.binary()}
)
_PAYLOAD_DDL = "kind string, shard long, parcel binary"
_MESSAGE_DDL = "block long, shard long, parcel binary"


@dataclass(frozen=True)
class KneserNeyModel:
    """``table`` has one ``(shard, parcel)`` row per shard. ``discounts`` has a triple per order."""

    table: DataFrame
    shard_count: int
    discounts: tuple[tuple[float, float, float], ...]
    block_bytes: int

    def score(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add ``n_words`` and ``perplexity`` to rows of ``(doc, variant, language, text)``.

        The text is dropped. The perplexity is null for a language without training text.
        """
        order = len(self.discounts)
        blocks = scratch.write(_build_word_blocks(texts, self.block_bytes))
        build_requests = partial(_build_lookup_requests, order, self.shard_count)
        requests = blocks.mapInArrow(build_requests, _MESSAGE_DDL)
        # Salt the requests and replicate each shard to bound the request volume per replica.
        replicas = math.ceil(
            (scratch.size(blocks) + 1) / self.shard_count / self.block_bytes
        )
        salted = requests.withColumn("replica", F.pmod(F.hash("block"), replicas))
        replicated = self.table.withColumn(
            "replica", F.expr(f"explode(sequence(0, {replicas - 1}))")
        )
        cogrouped = salted.groupBy("shard", "replica").cogroup(
            replicated.groupBy("shard", "replica")
        )
        responses = cogrouped.applyInArrow(_lookup_shard_entries, _MESSAGE_DDL)
        schema = "doc long, variant long, language int, n_words long, perplexity double"
        discounts = self.discounts
        scores = (
            blocks.select(
                F.col("block").alias("own_block"), F.col("parcel").alias("words")
            )
            .groupBy("own_block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda block, results: _compute_perplexities(discounts, block, results),
                schema,
            )
        )
        scores = scratch.write(scores)
        scratch.drop(blocks)
        return scores


def train(
    texts: DataFrame,
    scratch: ScratchSpace,
    order: int,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
) -> KneserNeyModel:
    """Train a model on rows of ``(doc, variant, language, text)``, highest n-gram order first.

    Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    N-grams of two or more words with a count below ``min_count`` are pruned, and their probability
    mass goes to the next lower order, so probabilities still sum to one.

    N-grams are sharded by their first two words and pre-aggregated before the shuffle, so frequent
    words and phrases do not cause shard skew.
    """
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    shard_count = math.ceil((text_bytes or 1) / block_bytes)
    blocks = _build_word_blocks(texts, block_bytes)
    pending = blocks.mapInArrow(
        partial(_count_highest_order_ngrams, order, shard_count), _PAYLOAD_DDL
    )
    intermediates, entries, discounts = [], [], []
    for size in range(order, 0, -1):
        count_fn = partial(
            _count_shards, size, min_count if size > 1 else 1, shard_count
        )
        counted = scratch.write(
            _repartition_by_shard(pending).mapInArrow(count_fn, _PAYLOAD_DDL)
        )
        scratch.drop(*intermediates)
        intermediates = [counted]
        pending = counted.where("kind = 'shorter'")
        entries.append(scratch.write(counted.where("kind = 'entries'")))
        discounts.insert(0, _estimate_discounts(counted.where("kind = 'spectrum'")))
    table = _repartition_by_shard(reduce(DataFrame.union, entries)).mapInArrow(
        _merge_entries, _PAYLOAD_DDL
    )
    table = scratch.write(table.drop("kind"))
    scratch.drop(*intermediates, *entries)
    return KneserNeyModel(table, shard_count, tuple(discounts), block_bytes)


def _estimate_discounts(histograms: DataFrame) -> tuple[float, float, float]:
    """Estimate discounts from the counts of counts 1 to 4, given as one JSON list per shard."""
    histogram = F.from_json(F.col("parcel").cast("string"), "array<long>")
    n = [0, *histograms.agg(*[F.sum(histogram[index]) for index in range(4)]).first()]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _DocumentBlock:
    """A batch of documents as unsigned arrays of keys, languages, word counts and word hashes."""

    docs: np.ndarray
    variants: np.ndarray
    languages: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    def pack(self) -> bytes:
        codes, vocabulary = pd.factorize(self.words)
        return shards.pack(
            self.docs, self.variants, self.languages, self.sizes, vocabulary, codes
        )

    @classmethod
    def unpack(cls, payload: bytes) -> _DocumentBlock:
        docs, variants, languages, sizes, vocabulary, codes = shards.unpack(payload)
        return cls(docs, variants, languages, sizes.astype(np.int64), vocabulary[codes])

    def padded(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return languages and words padded with start/end tokens, and the positions to predict."""
        doc_starts = sizes_to_offsets(self.sizes + order)[:-1] + order - 1
        words = np.full(len(self.words) + order * len(self.sizes), _START, np.uint64)
        words[concat_ranges(doc_starts, self.sizes)] = self.words
        words[doc_starts + self.sizes] = _END
        return (
            np.repeat(self.languages, self.sizes + order),
            words,
            concat_ranges(doc_starts, self.sizes + 1),
        )

    def keys(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return n-gram keys by end position for n = 0..order, and the positions to predict."""
        languages, words, positions = self.padded(order)
        hashes = [_hash_ngrams([languages])]
        for _ in range(order):
            # A start token's context is only more start tokens, never the previous document.
            prefix_hashes = np.where(
                words == _START, hashes[-1], np.roll(hashes[-1], len(hashes) > 1)
            )
            hashes.append(extend(prefix_hashes, words))
        return [_key(values) for values in hashes], positions


def _build_word_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack documents into blocks. Ids are nondeterministic: materialise before joining on them."""
    blocks = texts.mapInArrow(partial(_pack_blocks, block_bytes), "parcel binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_chunks(chunks: list[tuple]) -> pa.RecordBatch:
        block = _DocumentBlock(*map(np.concatenate, zip(*chunks, strict=True)))
        return pa.record_batch({"parcel": [block.pack()]})

    chunks, buffered_bytes = [], 0
    for batch in filter(len, batches):
        hashes, sizes = hash_words(batch["text"], _WHITESPACE)
        key_columns = [batch[name].to_numpy().view(np.uint64) for name in DOC_KEY]
        words = np.maximum(hashes >> 32, _END + 1)
        chunks.append(
            (*key_columns, batch["language"].to_numpy().view(np.uint32), sizes, words)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes + batch.nbytes // 2 >= block_bytes:
            yield pack_chunks(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pack_chunks(chunks)


def _hash_ngrams(ngram_cols: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as columns: the language, followed by one column per word."""
    return reduce(extend, ngram_cols, np.zeros(len(ngram_cols[0]), np.uint64))


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> 64 - _KEY_BITS


def _assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into shards, so payloads concatenated in shard order stay sorted."""
    return (keys >> _KEY_BITS - 32) * np.uint64(shard_count) >> 32


def _build_record_batch(
    kind: str, payloads: Iterable[tuple[int, bytes]]
) -> pa.RecordBatch:
    rows = [
        {"kind": kind, "shard": shard, "parcel": payload} for shard, payload in payloads
    ]
    return pa.RecordBatch.from_pylist(rows, _PAYLOAD_SCHEMA)


def _count_ngrams(ngram_cols: list[np.ndarray], shard_count: int) -> pa.RecordBatch:
    """Count the occurrences of each n-gram and partition the counts by shard."""
    *packed, counts = shards.sum_by_key(
        [*_pack_columns(ngram_cols), np.ones_like(ngram_cols[0])],
        (len(ngram_cols) + 1) // 2,
    )
    shard_ids = _assign_shards(
        _key(_hash_ngrams(_unpack_columns(packed, len(ngram_cols))[:3])), shard_count
    )
    return _build_record_batch(
        "shorter", shards.partition_into_shards(shard_ids, [*packed, counts])
    )


def _pack_columns(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Pack pairs of 32-bit columns into 64-bit columns to halve the cost of sorting."""
    pairs = zip(columns[::2], columns[1::2], strict=False)
    return [high << 32 | low for high, low in pairs] + columns[len(columns) // 2 * 2 :]


def _unpack_columns(packed: list[np.ndarray], width: int) -> list[np.ndarray]:
    halves = [
        half
        for values in packed[: width // 2]
        for half in (values >> 32, values & 0xFFFFFFFF)
    ]
    return halves + packed[width // 2 :]


def _count_highest_order_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        languages, words, positions = _DocumentBlock.unpack(payload.as_py()).padded(
            order
        )
        word_cols = [words[positions - lag] for lag in reversed(range(order))]
        yield _count_ngrams([languages[positions], *word_cols], shard_count)


def _repartition_by_shard(payloads: DataFrame) -> DataFrame:
    return payloads.repartition("shard").sortWithinPartitions("shard")


def _sum_by_shard(
    batches: Iterator[pa.RecordBatch], key_width: int
) -> Iterator[tuple[int, list]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        yield shard, shards.sum_packed_blocks(
            map(itemgetter("parcel"), shard_rows), key_width
        )


def _count_shards(
    size: int, min_count: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial counts for n-grams of length ``size``.

    Emits model entries (``entries``), continuation counts for the next lower order (``shorter``),
    and the counts of counts used to estimate discounts (``spectrum``).
    """
    for shard, (*packed, counts) in _sum_by_shard(batches, size // 2 + 1):
        ngram_cols = _unpack_columns(packed, size + 1)
        histogram = [int(np.count_nonzero(counts == count)) for count in (1, 2, 3, 4)]
        yield _build_record_batch("spectrum", [(shard, json.dumps(histogram).encode())])
        if size > 1:
            yield _count_ngrams([ngram_cols[0], *ngram_cols[2:]], shard_count)

        retained = np.where(counts >= min_count, counts, np.uint64(0))
        context_stats = [
            counts,
            counts - retained,
            retained == 1,
            retained == 2,
            retained > 2,
        ]
        context_starts = run_starts(*ngram_cols[:-1])
        contexts = np.zeros((1 + len(_STATISTICS), len(context_starts)), np.uint64)
        contexts[0] = _key(
            _hash_ngrams([values[context_starts] for values in ngram_cols[:-1]])
        )
        contexts[2:] = [
            np.add.reduceat(stat, context_starts, dtype=np.uint64)
            for stat in context_stats
        ]
        if size > 2:
            # These contexts never span shards, so fully pruned ones can be dropped as unseen.
            contexts = contexts[:, contexts[2] > contexts[3]]
        ngrams = np.zeros((len(contexts), np.count_nonzero(retained)), np.uint64)
        ngrams[:2] = (
            _key(_hash_ngrams([values[retained > 0] for values in ngram_cols])),
            retained[retained > 0],
        )
        entries = shards.sum_by_key(list(np.hstack([contexts, ngrams])), 1)
        yield _build_record_batch(
            "entries",
            shards.partition_into_shards(
                _assign_shards(entries[0], shard_count), entries
            ),
        )


def _merge_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, entries in _sum_by_shard(batches, 1):
        yield _build_record_batch("entries", [(shard, shards.pack_sorted(*entries))])


def _build_lookup_requests(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys = _distinct_keys(_DocumentBlock.unpack(row["parcel"]).keys(order)[0])
        shard_ids, payloads = zip(
            *shards.partition_into_shards(_assign_shards(keys, shard_count), [keys]),
            strict=True,
        )
        yield pa.record_batch(
            {
                "block": [row["block"]] * len(shard_ids),
                "shard": shard_ids,
                "parcel": payloads,
            }
        )


def _distinct_keys(keys: list[np.ndarray]) -> np.ndarray:
    sorted_keys = np.sort(
        np.concatenate([values[run_starts(values)] for values in keys])
    )
    return sorted_keys[run_starts(sorted_keys)]


def _lookup_shard_entries(requests: pa.Table, model: pa.Table) -> pa.Table:
    """Look up keys in one shard, returning a match mask and the matched values per request."""
    empty_columns = [np.empty(0, np.uint64)] * (1 + len(_STATISTICS))
    model_keys, *values = (
        shards.unpack_sorted(model["parcel"][0].as_py())
        if len(model)
        else empty_columns
    )
    model_keys = np.append(model_keys, np.uint64(1 << _KEY_BITS))

    def build_response(request: pa.Scalar) -> bytes:
        (keys,) = shards.unpack_sorted(request.as_py())
        indices = np.searchsorted(model_keys, keys)
        is_match = model_keys[indices] == keys
        return shards.pack(is_match, *(column[indices[is_match]] for column in values))

    payloads = pa.array(map(build_response, requests["parcel"]), pa.binary())
    return requests.select(["block", "shard"]).append_column("parcel", payloads)


def _compute_perplexities(
    discounts: tuple, blocks: pa.Table, responses: pa.Table
) -> pa.Table:
    block = _DocumentBlock.unpack(blocks["words"][0].as_py())
    keys, positions = block.keys(len(discounts))
    chunks = [
        shards.unpack(payload.as_py())
        for payload in responses.sort_by("shard")["parcel"]
    ]
    is_match, *values = map(np.concatenate, zip(*chunks, strict=True))
    key_index = pd.Index(_distinct_keys(keys)[is_match > 0])
    # Missing keys get index -1, which selects the appended zero.
    count, total, pruned, *counts_of_counts = (
        np.append(column.astype(float), 0) for column in values
    )

    contexts = np.repeat(
        key_index.get_indexer(_key(_hash_ngrams([block.languages]))), block.sizes + 1
    )
    doc_starts = sizes_to_offsets(block.sizes + 1)[:-1]
    is_unseen_language = total[contexts[doc_starts]] == 0
    probability = 1 / (sum(counts_of_counts) + 1)[contexts]
    for ngram_keys, order_discounts in zip(keys[1:], discounts, strict=True):
        ngrams = key_index.get_indexer(ngram_keys)
        discounted = (
            count - np.array([0, *order_discounts])[np.minimum(count, 3).astype(int)]
        )
        backoff_mass = np.where(
            total > 0,
            pruned + sum(map(np.multiply, order_discounts, counts_of_counts)),
            1,
        )
        mass = (
            discounted[ngrams[positions]] * (total[contexts] > 0)
            + backoff_mass[contexts] * probability
        )
        probability = mass / np.maximum(total, 1)[contexts]
        contexts = ngrams[positions - 1]

    perplexity = np.exp(
        -np.add.reduceat(np.log(probability), doc_starts) / (block.sizes + 1)
    )
    return pa.table(
        {
            "doc": block.docs.view(np.int64),
            "variant": block.variants.view(np.int64),
            "language": block.languages.astype(np.int32),
            "n_words": block.sizes,
            "perplexity": pa.array(perplexity, mask=is_unseen_language),
        }
    )
