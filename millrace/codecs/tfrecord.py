"""TFRecord framing and ``Example`` message serialization."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.codecs.protobuf import compile_descriptors, message_class

# Example message schema. The feature map is declared as repeated entries, as in the wire format.
_EXAMPLE_DESCRIPTOR = """
file {
  name: "example.proto" syntax: "proto3"
  message_type { name: "BytesList"
    field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
  message_type { name: "FloatList"
    field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
  message_type { name: "Int64List"
    field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
  message_type { name: "Feature" oneof_decl { name: "kind" }
    field { name: "bytes_list" number: 1 type_name: ".BytesList" oneof_index: 0 }
    field { name: "float_list" number: 2 type_name: ".FloatList" oneof_index: 0 }
    field { name: "int64_list" number: 3 type_name: ".Int64List" oneof_index: 0 } }
  message_type { name: "Entry"
    field { name: "key" number: 1 type: TYPE_STRING }
    field { name: "value" number: 2 type_name: ".Feature" } }
  message_type { name: "Features"
    field { name: "feature" number: 1 label: LABEL_REPEATED type_name: ".Entry" } }
  message_type { name: "Example" field { name: "features" number: 1 type_name: ".Features" } }
}
"""

# The reversed CRC-32C polynomial and TFRecord's checksum masking constant.
_CRC32C_POLYNOMIAL = 0x82F63B78
_CRC_MASK_DELTA = 0xA282EAD8

_CHECKSUM_BATCH_SIZE = 4096
_MIN_VECTORIZED_RECORDS = 32


@cache
def _example_class() -> type:
    return message_class(compile_descriptors(_EXAMPLE_DESCRIPTOR), "Example")


def encode_examples(
    features: pa.StructArray, feature_types: Mapping[str, str]
) -> list[bytes]:
    """Serialize rows as ``Example`` messages, one column at a time. Null lists are omitted.

    ``feature_types`` maps each column to ``bytes_list``, ``float_list`` or ``int64_list``.
    """
    entries = []
    for field, lists in zip(features.type, features.flatten(), strict=True):
        key = _encode_field(1, pa.array([field.name.encode()]))[0]
        entry = pc.binary_join_element_wise(
            key,
            _encode_field(2, _encode_feature(lists, feature_types[field.name])),
            b"",
        )
        entries.append(_encode_field(1, entry).fill_null(b""))
    return _encode_field(1, pc.binary_join_element_wise(*entries, b"")).to_pylist()


def _encode_feature(lists: pa.ListArray, feature_type: str) -> pa.Array:
    def concat_per_row(items: pa.Array) -> pa.Array:
        offsets = _offsets(lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, items, mask=lists.is_null()), b""
        )

    def encode_packed(items: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(lists.value_lengths(), 0),
            b"",
            _encode_field(1, concat_per_row(items)),
        )

    values = lists.flatten()
    if feature_type == "bytes_list":
        return _encode_field(
            1, concat_per_row(_encode_field(1, values.cast(pa.binary())))
        )
    if feature_type == "float_list":
        return _encode_field(
            2,
            encode_packed(
                _build_binary_array(
                    values.to_numpy().astype("<f4"), np.full(len(values), 4)
                )
            ),
        )
    return _encode_field(3, encode_packed(_encode_varints(values.to_numpy())))


def _encode_field(field_number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload as a length-delimited protobuf field, preserving nulls."""
    sizes = _encode_varints(pc.binary_length(payloads).fill_null(0).to_numpy())
    return pc.binary_join_element_wise(
        bytes([field_number << 3 | 2]), sizes, payloads, b""
    )


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    unsigned = numbers.astype(np.uint64)
    shifts = np.arange(0, int(unsigned.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = unsigned[:, None] >> shifts
    used_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = (
        shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[used_mask], used_mask.sum(axis=1))


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum()).astype(np.int32)


def decode_example(record: bytes, feature_types: Mapping[str, str]) -> dict[str, list]:
    entries = _example_class().FromString(record).features.feature
    return {
        entry.key: list(getattr(entry.value, feature_types[entry.key]).value)
        for entry in entries
        if entry.key in feature_types
    }


@cache
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_CRC32C_POLYNOMIAL))
    return table


def masked_checksums(records: Sequence[bytes]) -> np.ndarray:
    """Compute each record's masked CRC-32C, vectorized across records one byte at a time."""
    table = _crc_table()
    content = np.frombuffer(b"".join(records), np.uint8)
    lengths = np.array([len(record) for record in records], np.int64)
    starts = lengths.cumsum() - lengths
    checksums = np.full(len(records), 0xFFFFFFFF, np.uint32)
    offset = 0
    active_indices = np.flatnonzero(lengths)
    while len(active_indices) >= _MIN_VECTORIZED_RECORDS:
        crc = checksums[active_indices]
        checksums[active_indices] = (
            table[(crc ^ content[starts[active_indices] + offset]) & 0xFF] ^ crc >> 8
        )
        offset += 1
        active_indices = active_indices[lengths[active_indices] > offset]
    table_list = table.tolist()
    for index in active_indices:
        crc = int(checksums[index])
        for byte in records[index][offset:]:
            crc = table_list[(crc ^ byte) & 0xFF] ^ crc >> 8
        checksums[index] = crc
    return (~checksums >> 15 | ~checksums << 17) + np.uint32(_CRC_MASK_DELTA)


def frame_records(records: Sequence[bytes]) -> bytes:
    """Frame each record as length, length checksum, data and data checksum."""
    lengths = [struct.pack("<Q", len(record)) for record in records]
    parts = zip(
        lengths,
        masked_checksums(lengths),
        records,
        masked_checksums(records),
        strict=True,
    )
    return b"".join(
        length + struct.pack("<I", length_crc) + record + struct.pack("<I", record_crc)
        for length, length_crc, record, record_crc in parts
    )


def read_records(source: BinaryIO) -> Iterator[list[bytes]]:
    """Yield records in batches, raising ``ValueError`` on truncation or a checksum mismatch."""

    def iter_frames() -> Iterator[bytes]:
        while header := source.read(12):
            yield header + source.read(int.from_bytes(header[:4], "little") + 4)

    for batch in batched(iter_frames(), _CHECKSUM_BATCH_SIZE):
        records = [frame[12:-4] for frame in batch]
        if frame_records(records) != b"".join(batch):
            raise ValueError("a TFRecord file is cut off or fails its checksum")
        yield records
