"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ascii_lower
from millrace.llm.arrays import run_starts, rebatch_by_key
from millrace.llm.components import connected_components, relabel
from millrace.llm.documents import (
    DOC_KEY,
    id_from_key,
    keyed,
    split_on_whitespace,
    join_decisions,
)
from millrace.llm.scratch import ScratchSpace
from millrace.llm.simhash import build_candidate_buckets, segment_masks, simhash
from millrace.operators.frames import evaluate_once


@dataclass(frozen=True)
class NearDedup:
    """Groups near-duplicate documents into connected components of similar fingerprints.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    A fingerprint is the SimHash of the XXH64 hashes of all ``shingle_words``-word shingles, after
    ASCII lowercasing. Shorter texts form a single shingle. Null and blank texts have a fingerprint
    of zero, so they form one group. Texts are never truncated.

    Fingerprints are deduplicated first, so exact duplicates add no comparison cost.
    ``max_bucket`` limits the number of fingerprints per bucket and does not affect recall.
    See the package docs for the handling of duplicate rows, ids, extra columns and empty tables.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 1024
    id_col: str = "doc_id"
    text_col: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (min id in group)."""
        members = self._members(docs).select("*", F.expr("explode(sequence(1, rows))"))
        return members.select(
            id_from_key().alias("doc_id"),
            "fingerprint",
            id_from_key("first").alias("component_id"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest id and dropping duplicate rows."""
        canonical_keys = (
            self._members(docs)
            .where(F.struct(*DOC_KEY) == F.col("first"))
            .select(*DOC_KEY, "rows")
        )
        joined = join_decisions(docs, canonical_keys, self.id_col, self.text_col)
        deduplicated = joined.where(F.col("rows") == 1)
        if not canonical_keys.where(F.col("rows") > 1).isEmpty():
            deduplicated = deduplicated.unionByName(
                joined.where(F.col("rows") > 1).dropDuplicates(DOC_KEY)
            )
        return deduplicated.select("row.*")

    def links(self, fingerprints: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return edges ``(a, b)`` that span each component of the fingerprint similarity graph."""
        buckets = build_candidate_buckets(
            fingerprints, self.max_distance, self.max_bucket, scratch
        )
        partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
        return partitioned.mapInArrow(
            partial(_build_spanning_forest, self.max_distance), "a long, b long"
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        with ScratchSpace(docs.sparkSession) as scratch:
            fingerprints = scratch.write(self._fingerprints(docs))
            edges = self.links(
                scratch.write(fingerprints.select("fingerprint").distinct()), scratch
            )
            labels = connected_components(edges, scratch)
            members = relabel(
                fingerprints.withColumn("label", F.col("fingerprint")), labels, "label"
            )
            canonical_keys = members.groupBy("label").agg(
                F.min(F.struct(*DOC_KEY)).alias("first")
            )
            return scratch.keep(
                scratch.write(members.join(scratch.write(canonical_keys), "label"))
            )

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        words = split_on_whitespace(ascii_lower(F.col("text")))
        tokenized = evaluate_once(keyed(docs, self.id_col, self.text_col), words=words)
        last_start = F.greatest(F.size("words") - self.shingle_words + 1, F.lit(1))
        shingle_starts = tokenized.select(
            *DOC_KEY,
            "words",
            F.explode(F.sequence(F.lit(1), last_start)).alias("start"),
        )
        shingle = F.concat_ws(
            " ",
            *[
                F.get("words", F.col("start") + offset - 1)
                for offset in range(self.shingle_words)
            ],
        )
        weight = F.least(F.size("words"), F.lit(1))
        features = shingle_starts.withColumns(
            {"hash": F.xxhash64(shingle), "weight": weight}
        )
        return simhash(features, DOC_KEY, rows=F.count_if(F.col("start") == 1))


def build_ring_chains(max_distance: int) -> list[tuple[np.ndarray, int]]:
    """Return the masks (by start segment) and distance threshold for each chain length >= 2.

    If ``m`` segments differ in ``t`` bits in total, there is a start segment from which every chain
    of ``l`` consecutive segments around the ring differs in at most ``l * t / m`` bits. Bucketing
    enforces the single-segment threshold of zero. The last chain checks the full Hamming distance.
    """
    ring = np.array(segment_masks(max_distance + 1), np.uint64)
    chains, masks = [], ring
    for length in range(2, len(ring) + 1):
        masks = masks | np.roll(ring, 1 - length)
        chains.append((masks, length * max_distance // len(ring)))
    return chains


def _build_spanning_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similar pairs in sorted buckets, at most one edge per row."""
    chains = build_ring_chains(max_distance)
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        segments = batch["segment"].to_numpy()
        boundaries = np.append(run_starts(batch["bucket"].to_numpy()), len(batch))
        bucket_ends = np.repeat(boundaries[1:], np.diff(boundaries))
        indices = np.arange(len(batch))
        parents = indices.copy()
        for offset in range(1, np.diff(boundaries).max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            candidates = indices
            diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                np.uint64
            )
            for masks, threshold in chains:
                within_threshold = (
                    np.bitwise_count(diff_bits & masks[segments[candidates]])
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            _union_sets(parents, candidates, candidates + offset)
        has_parent = parents != np.arange(len(batch))
        yield pa.record_batch(
            {
                "a": fingerprints[has_parent],
                "b": fingerprints[_find_roots(parents, parents[has_parent])],
            }
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[parents[nodes]] != parents[nodes]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]
