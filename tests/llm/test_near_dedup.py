import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.components import connected_components
from millrace.llm.near_dedup import NearDedup, build_ring_chains
from millrace.llm.scratch import ScratchSpace
from millrace.llm.simhash import (
    find_similar_pairs,
    build_candidate_buckets,
    segment_masks,
)
from tests.llm import models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    split_on_whitespace,
    table,
)


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    return models.simhash(Counter(shingles).items())


def dense_fingerprints(count):
    rng = random.Random(1)
    return {
        0x1234567 ^ sum({1 << rng.randrange(63) for _ in range(rng.randrange(7))})
        for _ in range(count)
    }


def test_groups_match_brute_force_comparison(spark):
    variants = [
        apply_random_edits(generate_text(base_seed, 200), seed, 1 + seed % 3)
        for base_seed in range(4)
        for seed in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[0].upper(),
        generate_text(9, 70_000),
        "a b c d e",
        "a " * 99,
    ]
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = models.least_reachable(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )

    rows = NearDedup().groups(documents(spark, texts)).collect()

    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == dict(
        enumerate(fingerprints)
    )
    assert {row.doc_id: row.component_id for row in rows} == component_ids
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 4
        for doc_id, root_id in component_ids.items()
    )


def test_splits_oversized_buckets_without_losing_pairs(spark):
    fingerprints = dense_fingerprints(150)
    with ScratchSpace(spark) as scratch:
        df = table(spark, [[value] for value in fingerprints], "fingerprint long")
        rows = build_candidate_buckets(df, 4, 32, scratch).collect()
    buckets = {value: set() for value in fingerprints}
    for row in rows:
        buckets[row.fingerprint].add(row.bucket)

    assert max(Counter(row.bucket for row in rows).values()) <= 32
    assert all(
        buckets[a] & buckets[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    )


def test_bucket_join_finds_each_similar_pair_once(spark):
    fingerprints = sorted(dense_fingerprints(150))
    with ScratchSpace(spark) as scratch:
        df = table(spark, [[value] for value in fingerprints], "fingerprint long")
        pairs = find_similar_pairs(
            build_candidate_buckets(df, 3, 40, scratch), 3
        ).collect()

    assert sorted(pairs) == [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]


def test_dense_cluster_links_preserve_connected_components(spark):
    fingerprints = dense_fingerprints(400)
    with ScratchSpace(spark) as scratch:
        df = table(spark, [[value] for value in fingerprints], "fingerprint long")
        edges = set(
            map(frozenset, NearDedup(max_bucket=100).links(df, scratch).collect())
        )

    expected = models.least_reachable(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert (
        models.least_reachable(fingerprints, lambda a, b: frozenset([a, b]) in edges)
        == expected
    )


@given(st.integers(1, 8), st.lists(st.integers(0, 63), unique=True))
def test_every_similar_pair_has_viable_ring_chain(max_distance, bits):
    diff_mask = sum(1 << bit for bit in bits[:max_distance])
    assert any(
        not diff_mask & first_mask
        and all(
            (diff_mask & int(masks[start])).bit_count() <= threshold
            for masks, threshold in build_ring_chains(max_distance)
        )
        for start, first_mask in enumerate(segment_masks(max_distance + 1))
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain, star = range(60), range(1000, 3000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in star),
        (-5, -6),
        (99, 99),
    ]
    with ScratchSpace(spark) as scratch:
        labels = dict(
            connected_components(
                table(spark, edges, "a long, b long"), scratch
            ).collect()
        )

    assert models.group_by_label(labels) == set(map(frozenset, [chain, star, [-5, -6]]))
    assert all(labels[label] == label for label in labels.values())


def test_rejects_max_bucket_below_minimum(spark):
    with pytest.raises(ValueError, match="max_bucket"):
        NearDedup(max_bucket=4).groups(documents(spark, ["a"]))
