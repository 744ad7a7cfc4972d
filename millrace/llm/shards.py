"""Pack many small numeric rows into binary blocks to reduce per-row shuffle overhead.

Each task sorts and pre-aggregates its rows, then emits one block per shard for Spark to shuffle and
group. Sorted keys are delta-encoded and compressed to three to five bytes per row.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from millrace.llm.arrays import run_starts

_ROWS_PER_MERGE = 1 << 20


def pack(*columns: np.ndarray) -> bytes:
    """Serialize unsigned integer columns as compressed byte planes. Column lengths may differ."""
    chunks = []
    for values in columns:
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
        compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
        frame = b""
        for plane in planes:
            frame += compressor.compress(plane.tobytes())
            frame += compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        frame += compressor.flush()
        chunks += [struct.pack("<IIB", len(values), len(frame), width), frame]
    return b"".join(chunks)


def unpack(block: bytes) -> list[np.ndarray]:
    columns, offset = [], 0
    while offset < len(block):
        count, frame_size, width = struct.unpack_from("<IIB", block, offset)
        offset += struct.calcsize("<IIB") + frame_size
        planes = np.frombuffer(
            zstandard.decompress(block[offset - frame_size : offset]), np.uint8
        )
        values = np.zeros((count, 8), np.uint8)
        for byte_index, plane in enumerate(planes.reshape(width, count)):
            values[:, byte_index] = plane
        columns.append(values.view("<u8").ravel())
    return columns


def pack_sorted(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)), *columns)


def unpack_sorted(block: bytes) -> list[np.ndarray]:
    deltas, *columns = unpack(block)
    return [np.cumsum(deltas), *columns]


def partition_into_shards(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Yield one packed block per non-empty shard. Rows must be sorted by their first column."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, run_starts(shard_ids[order]))[1:]:
        yield int(shard_ids[indices[0]]), pack_sorted(
            *(values[indices] for values in columns)
        )


def sum_by_key(columns: Sequence[np.ndarray], n_key_cols: int) -> list[np.ndarray]:
    """Sort and group rows by their first ``n_key_cols`` columns, summing the remaining columns."""
    order = np.lexsort(columns[:n_key_cols][::-1])
    columns = [values[order] for values in columns]
    group_starts = run_starts(*columns[:n_key_cols])
    keys = [values[group_starts] for values in columns[:n_key_cols]]
    return keys + [
        np.add.reduceat(values, group_starts) for values in columns[n_key_cols:]
    ]


def sum_packed_blocks(blocks: Iterable[bytes], n_key_cols: int) -> list[np.ndarray]:
    """Apply ``sum_by_key`` to a stream of blocks, in memory proportional to the distinct keys."""

    def merge_partials(partials: list[list[np.ndarray]]) -> list[np.ndarray]:
        return sum_by_key(
            [np.concatenate(values) for values in zip(*partials, strict=True)],
            n_key_cols,
        )

    partials, n_pending_rows = [], 0
    for block in blocks:
        partials.append(unpack_sorted(block))
        n_pending_rows += len(partials[-1][0])
        if n_pending_rows > max(_ROWS_PER_MERGE, len(partials[0][0])):
            partials, n_pending_rows = [merge_partials(partials)], 0
    return merge_partials(partials)
