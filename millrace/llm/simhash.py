"""SimHash fingerprints and size-bounded candidate buckets that cover all similar pairs.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.scratch import ScratchSpace

BITS = 64


def simhash(
    features: DataFrame,
    keys: Sequence[str],
    counter_bits: int = 32,
    **aggregates: Column,
) -> DataFrame:
    """Compute a ``fingerprint`` per group from each row's 64-bit ``hash`` and integer ``weight``.

    A bit is 1 if the hashes with that bit set account for more than half of the total weight.
    Several bit counters are packed into each 64-bit sum, so narrower counters are cheaper, but a
    group's total weight must stay below ``2 ** (counter_bits - 1)``. Additional ``aggregates`` are
    computed in the same pass.
    """
    lsb_mask = sum(1 << offset for offset in range(0, BITS, counter_bits))
    lanes = [
        F.expr(f"sum((shiftright(hash, {bit}) & {lsb_mask}) * weight)").alias(
            f"lane_{bit}"
        )
        for bit in range(counter_bits)
    ]
    # Adding the bias sets a counter's top bit if and only if it exceeds half of the total weight.
    top_bit = counter_bits - 2
    bias = F.expr(f"({(1 << top_bit) - 1} - sum(weight) div 2) * {lsb_mask}").alias(
        "bias"
    )
    fingerprint_expr = " | ".join(
        f"shiftleft(shiftright(lane_{bit} + bias, {top_bit}) & {lsb_mask}, {bit})"
        for bit in range(counter_bits)
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    sums = features.groupBy(*keys).agg(bias, *lanes, *extra_aggs)
    return sums.select(
        *keys, F.expr(fingerprint_expr).alias("fingerprint"), *aggregates
    )


def segment_masks(n_segments: int) -> list[int]:
    """Return unsigned masks that split 64 bits into contiguous segments of nearly equal width."""
    boundaries = [BITS * index // n_segments for index in range(n_segments + 1)]
    return [
        (1 << end) - (1 << start)
        for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]


def build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign distinct fingerprints to buckets, returning ``(bucket, segment, fingerprint)`` rows.

    By the pigeonhole principle, two fingerprints that differ in at most ``max_distance`` bits match
    on at least one of ``max_distance + 1`` segments. They share a bucket per matching ``segment``.

    Buckets larger than ``max_bucket`` are never truncated. They are split recursively in the same
    way on the bits that still vary within them, until all are within the limit. Bucket keys thus
    cover more bits automatically as the corpus grows or where it is dense.
    """
    n_segments = max_distance + 1
    if not 0 < n_segments <= BITS or max_bucket < 2**max_distance:
        raise ValueError(
            "need 0 <= max_distance < 64 and max_bucket >= 2 ** max_distance"
        )
    fingerprint = F.col("fingerprint")
    masks = F.array(
        *[F.lit(_to_signed(mask)).cast("long") for mask in segment_masks(n_segments)]
    )
    members = fingerprints.select(
        fingerprint, F.posexplode(masks).alias("segment", "mask")
    )
    members = _split_buckets(members, F.col("segment"))

    final_buckets = []
    while True:
        varying_bits = (
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying")
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = bucket_stats.where(F.col("size") > max_bucket)
        oversized = scratch.write(
            oversized.select("bucket", _split_mask("varying", n_segments))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, members)
        final_buckets.append(members.join(oversized, "bucket", "left_anti"))
        to_split = members.join(oversized, "bucket").withColumn(
            "mask", F.explode("masks")
        )
        members = scratch.write(_split_buckets(to_split, F.col("bucket")))


def find_similar_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the distinct pairs ``fingerprint < other`` within Hamming distance ``max_distance``.

    Self-joins the output of ``build_candidate_buckets``. The distance check is part of the join
    condition, so dissimilar pairs are never materialized. Each pair is emitted only for its first
    matching segment.
    """
    fingerprint = F.col("fingerprint")
    other = F.col("other")
    diff_bits = fingerprint.bitwiseXOR(other)
    matching_segments = [
        F.when(diff_bits.bitwiseAND(_to_signed(mask)) == 0, segment)
        for segment, mask in enumerate(segment_masks(max_distance + 1))
    ]
    candidate_pairs = buckets.join(
        buckets.select("bucket", fingerprint.alias("other")).hint("merge"), "bucket"
    )
    similar_pairs = candidate_pairs.where(
        (F.bit_count(diff_bits) <= max_distance) & (fingerprint < other)
    )
    return (
        similar_pairs.where(F.coalesce(*matching_segments) == F.col("segment"))
        .select(fingerprint, other)
        .distinct()
    )


def _split_buckets(members: DataFrame, parent_key: Column) -> DataFrame:
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return members.select(
        F.xxhash64(parent_key, "mask", masked_bits).alias("bucket"),
        "segment",
        "fingerprint",
    )


def _split_mask(mask_col: str, n_segments: int) -> Column:
    """Distribute the set bits of a mask round-robin across ``n_segments`` disjoint ``masks``."""
    bit_masks = F.array(
        *[F.lit(_to_signed(1 << bit)).cast("long") for bit in range(BITS)]
    )
    set_bits = F.filter(
        bit_masks, lambda bit_mask: bit_mask.bitwiseAND(F.col(mask_col)) != 0
    )

    def build_submask(segment: int) -> Column:
        selected_bits = F.filter(
            set_bits, lambda _, index: index % n_segments == segment
        )
        return F.aggregate(
            selected_bits, F.lit(0).cast("long"), lambda acc, bit: acc + bit
        )

    return F.array(*map(build_submask, range(n_segments))).alias("masks")


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
