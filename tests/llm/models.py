"""Brute-force reference implementations of algorithms shared by several operators."""

import xxhash


def simhash(weighted_features) -> int:
    hashes = [
        (xxhash.xxh64_intdigest(text, 42), weight) for text, weight in weighted_features
    ]
    total_weight = sum(weight for _, weight in hashes)
    votes = [
        sum(weight for value, weight in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if 2 * vote > total_weight)


def least_reachable(nodes, has_edge) -> dict:
    """Label each node with the smallest node in its connected component under ``has_edge``."""
    labels, unvisited = {}, sorted(nodes)
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            labels[node] = component[0]
            neighbours = [other for other in unvisited if has_edge(node, other)]
            unvisited = [other for other in unvisited if other not in neighbours]
            component += neighbours
    return labels


def group_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
