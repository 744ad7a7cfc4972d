"""Exact substring deduplication: remove long repeated byte sequences using suffix sorting.

The suffixes of a whole corpus cannot be sorted on one machine, so Spark first partitions it into
groups that can be sorted independently without missing a match:

1. A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash
   among its substrings of a fixed shorter length, so identical windows have the same anchor.
   Consecutive windows with the same anchor form a chunk.
2. Chunks whose anchor occurs only once cannot contain a repeat and are dropped. The rest are
   deduplicated with counts and partitioned by anchor.
3. Within each group, longer anchors are used to trim chunk ends that no other chunk can match.
   The Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of the remainder are
   built column by column. A suffix starts a repeat if it shares a full window with an adjacent
   suffix, or if its chunk has duplicates.
4. Hot anchors with too many distinct chunks, e.g. around a line found in every third document, are
   not sorted. Their chunks are processed recursively as documents, with a larger anchor size.
   At the last level the anchor covers the whole window, which leaves one chunk per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import bwt
from millrace.llm.arrays import (
    flatten_to_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from millrace.llm.documents import (
    DOC_KEY,
    deduplicate_with_counts,
    keyed,
    join_decisions,
)
from millrace.llm.scratch import ScratchSpace, open_spill_file
from millrace.operators.frames import evaluate_once

_CHUNK_KEY = ["anchor", "digest"]
_BLOCK_BYTES = 1 << 17
_CHUNKS_PER_GROUP = 2048


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a ``min_bytes``-long substring that occurs more than once.

    Full texts are compared as UTF-8 bytes. Matches may overlap or fall within one document, but
    never cross document boundaries, and all occurrences are removed. Duplicate rows therefore lose
    all their bytes unless they are shorter than ``min_bytes``, as null and empty texts are.
    ``max_pieces`` limits how many chunks of one anchor are sorted together; it does not affect
    which matches are found. See the package docs for how ids, other columns and empty inputs
    are handled.
    """

    min_bytes: int = 200
    max_pieces: int = 20_000
    id_col: str = "doc_id"
    text_col: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and ``kept`` bytes per row.

        Spans are zero-based, half-open ``(start, end)`` byte ranges and may split a character.
        """
        joined = join_decisions(docs, self._spans(docs), self.id_col, self.text_col)
        joined = evaluate_once(
            joined,
            data=F.coalesce(F.col("row")[self.text_col], F.lit("")).cast("binary"),
            spans=F.coalesce("spans", F.array()),
        )
        return joined.select(
            F.col("row")[self.id_col].alias("doc_id"),
            F.length("data").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("data"), F.col("spans")).alias("kept"),
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        anchor_sizes = sorted(
            {max(self.min_bytes * eighths // 8, 1) for eighths in (2, 7, 8)}
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            texts = deduplicate_with_counts(
                keyed(docs, self.id_col, self.text_col), scratch
            )
            texts = texts.withColumnRenamed("text", "data")
            repeats = self._repeats(texts, DOC_KEY, anchor_sizes, scratch)
            spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "spans"
            )
            return scratch.keep(scratch.write(repeats.groupBy(DOC_KEY).agg(spans)))

    def _repeats(
        self,
        texts: DataFrame,
        key: list[str],
        anchor_sizes: Sequence[int],
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Find the maximal repeated spans in rows with ``key``, ``data`` and ``copies`` columns."""
        occurrences = self._shared_pieces(texts, key, anchor_sizes[0], scratch)
        chunks = scratch.write(_deduplicate_chunks(occurrences, texts, key))
        counts = chunks.groupBy("anchor").count()
        hot_anchors = scratch.write(
            counts.where(F.col("count") > self.max_pieces).select("anchor")
        )

        if len(anchor_sizes) == 1 or hot_anchors.isEmpty():
            chunk_spans = self._sorted_repeats(chunks, scratch)
        else:
            skewed = chunks.join(hot_anchors, "anchor", "left_semi")
            skewed = skewed.withColumnsRenamed(
                {name: f"outer_{name}" for name in _CHUNK_KEY}
            )
            skewed_spans = self._repeats(
                skewed, skewed.columns[:2], anchor_sizes[1:], scratch
            )
            non_skewed = chunks.join(hot_anchors, "anchor", "left_anti")
            chunk_spans = self._sorted_repeats(non_skewed, scratch).union(skewed_spans)

        joined = occurrences.join(scratch.write(chunk_spans), _CHUNK_KEY)
        absolute_bounds = [
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
        ]
        return _merge_spans(joined.select(*key, *absolute_bounds), key)

    def _shared_pieces(
        self, texts: DataFrame, key: list[str], anchor_size: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the locations of chunks whose anchor occurs more than once."""
        schema = texts.select(*key, "copies").schema.toDDL()
        schema += ", offset int, size int, anchor long, digest long, periodic boolean"
        chunks = scratch.write(
            texts.mapInArrow(
                partial(_chunk_batches, key, self.min_bytes, anchor_size), schema
            )
        )
        frequency = F.sum(F.col("copies") + F.col("periodic").cast("int")).alias(
            "occurrences"
        )
        shared = (
            chunks.groupBy("anchor")
            .agg(frequency)
            .where("occurrences > 1")
            .select("anchor")
        )
        occurrences = scratch.write(
            chunks.join(scratch.write(shared), "anchor", "left_semi")
        )
        scratch.drop(chunks)
        return occurrences

    def _sorted_repeats(self, chunks: DataFrame, scratch: ScratchSpace) -> DataFrame:
        partitioned = chunks.repartition("anchor").sortWithinPartitions("anchor")
        find_repeats = partial(_find_repeats, self.min_bytes, scratch.location)
        return partitioned.mapInArrow(
            find_repeats, "anchor long, digest long, start int, end int"
        )


def _deduplicate_chunks(
    occurrences: DataFrame, texts: DataFrame, key: list[str]
) -> DataFrame:
    """Return each distinct chunk with its total ``copies`` and the ``data`` of one occurrence."""
    source = F.min(F.struct(*key, "offset", "size")).alias("source")
    chunks = occurrences.groupBy(_CHUNK_KEY).agg(
        F.sum("copies").alias("copies"), source
    )
    slices = F.collect_list(
        F.struct(*_CHUNK_KEY, "copies", "source.offset", "source.size")
    )
    slices = chunks.groupBy([f"source.{name}" for name in key]).agg(
        slices.alias("wanted")
    )
    sources = texts.select(*key, F.col("data").cast("binary")).join(
        slices.hint("shuffle_hash"), key
    )
    data = F.expr("substring(data, offset + 1, size)").alias("data")
    return sources.select("data", F.inline("wanted")).select(
        *_CHUNK_KEY, "copies", data
    )


def _merge_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    by_start = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    marked = spans.withColumn("opens", new_start).withColumn(
        "opens", F.max("opens").over(by_start)
    )
    return marked.groupBy(*key, F.col("opens").alias("start")).agg(
        F.max("end").alias("end")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    # array_join only accepts string arrays. The casts leave the bytes unchanged.
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _chunk_batches(
    key: list[str], window: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        if len(data) < window:
            continue
        row_ids, starts, sizes, anchors, periodic = _find_chunks(
            data, offsets, window, anchor_size
        )
        view = data.data
        byte_ranges = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in byte_ranges),
            np.uint64,
        )
        passthrough = {name: batch[name].take(row_ids) for name in [*key, "copies"]}
        yield pa.record_batch(
            {
                **passthrough,
                "offset": (starts - offsets[row_ids]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": mix64(anchors).view(np.int64),
                "digest": digests.view(np.int64),
                "periodic": periodic,
            }
        )


def _find_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> list[np.ndarray]:
    """Return each chunk's row index, start, size, anchor and whether the anchor may recur in it."""
    block_starts = range(0, len(data) - window + 1, _BLOCK_BYTES)
    results = [
        _find_block_chunks(data, offsets, pos, window, anchor_size)
        for pos in block_starts
    ]
    return [np.concatenate(values) for values in zip(*results, strict=True)]


def _find_block_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    anchor_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the chunks formed by the windows that start in one block of ``data``."""
    hashes = _rolling_hashes(
        data[block_start : block_start + _BLOCK_BYTES + window - 1], anchor_size
    )
    n_candidates = window - anchor_size + 1
    anchors = _sliding_minima(hashes, n_candidates)

    bounds = np.concatenate([offsets, offsets - window + 1]) - block_start
    starts = np.union1d(
        run_starts(anchors), bounds[(bounds > 0) & (bounds < len(anchors))]
    )
    # Only periodic text keeps the same anchor for more than n_candidates consecutive windows.
    n_parts = -(-np.diff(starts, append=len(anchors)) // n_candidates)
    starts = (
        np.repeat(starts, n_parts)
        + concat_ranges(np.zeros_like(n_parts), n_parts) * n_candidates
    )
    n_windows = np.diff(starts, append=len(anchors))

    # A chunk can only contain two identical windows if its anchor occurs at two positions.
    anchor_filter = np.zeros(1 << 16, bool)
    anchor_filter[anchors[starts] & 0xFFFF] = True
    filtered_hashes = hashes[anchor_filter.take(hashes.view(np.int64) & 0xFFFF)]
    unique_hashes, counts = np.unique(filtered_hashes, return_counts=True)
    periodic = counts[np.searchsorted(unique_hashes, anchors[starts])] > 1

    row_ids = np.searchsorted(offsets, block_start + starts, "right") - 1
    in_bounds = block_start + starts + window <= offsets[row_ids + 1]
    chunks = (
        row_ids,
        block_start + starts,
        n_windows + window - 1,
        anchors[starts],
        periodic,
    )
    return tuple(values[in_bounds] for values in chunks)


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position, using prefix doubling."""
    covered = min(1 << size.bit_length() - 1, 8)
    strided_view = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=(1,)
    )
    hashes = strided_view.astype(np.uint64)
    while covered < size:
        step = min(covered, size - covered)
        left = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        left ^= left >> 29
        left += hashes[step:]
        hashes, covered = left, covered + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeats(
    window: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within each chunk. The input must be sorted by anchor."""
    with open_spill_file(folder) as spill:
        for batch in rebatch_by_key(batches, "anchor"):
            anchor_starts = run_starts(batch["anchor"].to_numpy())
            bounds = [
                *anchor_starts[run_starts(anchor_starts // _CHUNKS_PER_GROUP)],
                len(batch),
            ]
            for start, end in pairwise(bounds):
                yield _find_group_repeats(
                    batch.slice(start, end - start), window, spill
                )


def _find_candidate_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk starts and sizes, trimmed to the windows whose longer anchors also repeat."""
    row_ids, starts, sizes, anchors, periodic = _find_chunks(
        data, offsets, window, -(-window * 3 // 4)
    )
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_candidate = (counts[inverse] > 1) | periodic
    starts, ends = starts[is_candidate], (starts + sizes)[is_candidate]
    first_idx = run_starts(row_ids[is_candidate])
    return starts[first_idx], np.maximum.reduceat(ends, first_idx) - starts[first_idx]


def _find_group_repeats(
    chunks: pa.RecordBatch, window: int, spill: BinaryIO
) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(chunks["data"])
    starts, sizes = _find_candidate_ranges(data, offsets, window)
    candidate_positions = concat_ranges(starts, sizes)
    symbols, lcp = bwt.build_bwt(
        data[candidate_positions], sizes_to_offsets(sizes), window, spill
    )
    is_match = np.append(lcp >= window, False)
    is_repeat = np.zeros(len(data), bool)
    ranks = bwt.inverse_suffix_array(symbols, sizes_to_offsets(sizes))
    is_repeat[candidate_positions] = is_match[ranks] | is_match[ranks + 1]
    is_dup = chunks["copies"].to_numpy() > 1
    is_repeat[
        concat_ranges(offsets[:-1][is_dup], np.diff(offsets)[is_dup] - window + 1)
    ] = True

    positions = np.flatnonzero(is_repeat)
    row_ids = np.searchsorted(offsets, positions, "right") - 1
    first_idx = run_starts(row_ids, positions - np.arange(len(positions)))
    starts = positions[first_idx] - offsets[row_ids[first_idx]]
    ends = starts + np.diff(first_idx, append=len(positions)) + window - 1
    chunk_keys = {name: chunks[name].take(row_ids[first_idx]) for name in _CHUNK_KEY}
    return pa.record_batch(
        {**chunk_keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )
