"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets" (2012). The strings are left-aligned and processed one column
at a time, from right to left. Each pass inserts one symbol from every string long enough to reach
the column, reading the partial result from a spill file and writing it back, both sequentially.

Each row represents a suffix, in sorted order. Its symbol is the byte preceding the suffix, and its
LCP value is the length of its longest common prefix with the previous row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Sentinel symbol for a suffix that is the whole string. This byte never occurs in UTF-8.
NO_SYMBOL = 0xFF


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, spill_file: BinaryIO
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array of the strings delimited by ``offsets``.

    LCP values are capped at ``max_lcp``. The first rows are the empty suffixes, in input order.
    ``spill_file`` stores the partial result between passes.
    """
    sizes = np.diff(offsets)
    lcp_dtype = np.min_scalar_type(max_lcp + 1)
    # The active strings and the row of each one's longest suffix so far, both sorted by row.
    string_ids = rows = np.empty(0, np.int64)
    size = len(sizes)
    _write(
        spill_file, np.full(size, NO_SYMBOL, np.uint8), np.zeros(size + 1, lcp_dtype)
    )
    for column in reversed(range(sizes.max(initial=0))):
        symbols, lcp = _read(spill_file, size, lcp_dtype)
        new_ids = np.flatnonzero(sizes == column + 1)
        string_ids = np.append(new_ids, string_ids)
        rows = np.append(new_ids, rows)
        symbols[rows] = data[offsets[string_ids] + column]

        # Extended suffixes sort by the prepended symbol, then by their previous order.
        order = np.argsort(symbols, kind="stable")
        string_ids = string_ids[np.argsort(symbols[rows], kind="stable")]
        ranks = np.flatnonzero(_marks(size, rows).take(order))
        lcp_above, lcp_below = _lcp_with_neighbours(symbols, lcp, order, ranks, max_lcp)

        rows, size = len(sizes) + ranks, size + len(ranks)
        is_old = ~_marks(size + 1, rows)
        new_symbols = np.full(size, NO_SYMBOL, np.uint8)
        new_lcp = np.empty(size + 1, lcp_dtype)
        new_symbols[is_old[:-1]], new_lcp[is_old] = symbols, lcp
        new_lcp[rows], new_lcp[rows + 1] = lcp_above, lcp_below
        _write(spill_file, new_symbols, new_lcp)
    symbols, lcp = _read(spill_file, size, lcp_dtype)
    return symbols, lcp[:-1]


def inverse_suffix_array(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array, which maps each byte position to the row of its suffix."""
    n_strings = len(offsets) - 1
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = n_strings + np.arange(len(symbols))
    result = np.empty(offsets[-1], np.int64)
    positions = offsets[1:]
    rows = np.arange(n_strings)
    while len(rows):
        is_active = symbols[rows] != NO_SYMBOL
        positions = positions[is_active] - 1
        rows = lf_mapping[rows[is_active]]
        result[positions] = rows
    return result


def _marks(size: int, rows: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[rows] = True
    return mask


def _lcp_with_neighbours(
    symbols: np.ndarray,
    lcp: np.ndarray,
    order: np.ndarray,
    ranks: np.ndarray,
    max_lcp: int,
) -> Iterator[np.ndarray]:
    """Yield the LCPs of the extended suffixes at ``ranks`` with the rows above, then below.

    The LCP is 0 if the first symbols differ. Otherwise it is one more than the minimum LCP over
    the range between the two rows being extended.
    """
    for lower_ranks in (ranks, ranks + 1):
        upper = order.take(lower_ranks - 1, mode="clip")
        lower = order.take(lower_ranks, mode="clip")
        same_symbol = (symbols[upper] == symbols[lower]) & (upper != lower)
        min_lcp = lcp[lower]
        non_adjacent = np.flatnonzero(same_symbol & (lower - upper > 1))
        # Sort descending so that the unused reduceat ranges between the queried ones are empty.
        non_adjacent = non_adjacent[np.argsort(upper[non_adjacent])[::-1]]
        bounds = (
            np.stack([upper[non_adjacent], lower[non_adjacent]], axis=1).ravel() + 1
        )
        min_lcp[non_adjacent] = np.minimum.reduceat(lcp, bounds)[::2]
        yield np.minimum(min_lcp + 1, max_lcp) * same_symbol


def _write(spill_file: BinaryIO, symbols: np.ndarray, lcp: np.ndarray) -> None:
    spill_file.seek(0)
    spill_file.write(symbols)
    spill_file.write(lcp)


def _read(
    spill_file: BinaryIO, size: int, lcp_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.empty(size, np.uint8)
    lcp = np.empty(size + 1, lcp_dtype)
    spill_file.seek(0)
    spill_file.readinto(symbols)
    spill_file.readinto(lcp)
    return symbols, lcp
