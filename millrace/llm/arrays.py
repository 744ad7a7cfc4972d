"""Vectorised helpers for Arrow text batches, used by operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def extend(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute sequence hashes by combining each prefix hash with the hash of the last element."""
    return mix64(prefixes * np.uint64(_HASH_BASE) + words + np.uint64(1))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a byte array. Slices must be non-empty."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(starts), chunk_counts) << 3
    values = uint64_windows[np.repeat(starts, chunk_counts) + chunk_offsets]
    values &= _low_byte_masks()[
        np.minimum(np.repeat(sizes, chunk_counts) - chunk_offsets, 8)
    ]
    sums = np.add.reduceat(
        extend(chunk_offsets.view(np.uint64), values),
        sizes_to_offsets(chunk_counts)[:-1],
    )
    return extend(sizes.astype(np.uint64), sums)


@cache
def _low_byte_masks() -> np.ndarray:
    return np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the word count of each text.

    A word is a maximal run of bytes other than the ASCII ``separators``.
    """
    data, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    word_byte_lookup = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(
        b"\0" + data.tobytes().translate(word_byte_lookup) + b"\0", bool
    )
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
    return hash_slices(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending_group, batch])
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        pending_group = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending_group
