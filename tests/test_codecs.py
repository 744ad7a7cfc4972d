"""Tests for the binary format codecs. All corrupt content is synthetic."""

import io
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace import storage
from millrace.codecs import compression, tfrecord
from millrace.codecs.json_stream import iter_array_elements
from millrace.codecs.protobuf import MessageType, compile_descriptors

FEATURES_TYPE = pa.struct(
    {"a": pa.list_(pa.int64()), "b": pa.list_(pa.float32()), "é": pa.list_(pa.binary())}
)
FEATURE_KINDS = {"a": "int64_list", "b": "float_list", "é": "bytes_list"}


def test_rejects_recursive_protobuf_messages():
    descriptors = compile_descriptors(
        'file { name: "a" message_type { name: "A" field { name: "a" number: 1 type_name: "A" } } }'
    )
    with pytest.raises(ValueError, match="15 levels"):
        MessageType(descriptors, "A").schema()


@pytest.mark.parametrize("codec, extension", compression.EXTENSIONS.items())
@pytest.mark.parametrize("size", [0, 3_000_000])
def test_compression_round_trips_and_detects_truncation(
    tmp_path, codec, extension, size
):
    with storage.create_file(str(tmp_path / "packed")) as target:
        compression.compress(io.BytesIO(bytes(size)), target, codec, "zeros")
    compressed = (tmp_path / "packed").read_bytes()
    assert b"".join(compression.decompress(io.BytesIO(compressed), extension)) == bytes(
        size
    )
    with pytest.raises(compression.CorruptFileError, match="end|not a zip"):
        list(compression.decompress(io.BytesIO(compressed[:-1]), extension))


@pytest.mark.parametrize("copies", [1, 100])
def test_tfrecord_checksums_match_crc32c_test_vectors(copies):
    known_crcs = {b"123456789": 0xE3069283, bytes(32): 0x8A9136AA, b"": 0}
    masked_crcs = [
        ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32 for crc in known_crcs.values()
    ]
    assert (
        tfrecord.masked_checksums(list(known_crcs) * copies).tolist()
        == masked_crcs * copies
    )


def test_encodes_examples_in_standard_wire_format():
    encoded = tfrecord.encode_examples(
        pa.array([{"a": [1], "b": None}], FEATURES_TYPE), FEATURE_KINDS
    )
    assert encoded == [bytes.fromhex("0a0c 0a0a 0a0161 1205 1a03 0a0101")]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {},
            optional={
                "a": st.lists(st.integers(-(2**63), 2**63 - 1)),
                "b": st.lists(st.floats(width=32, allow_nan=False)),
                "é": st.lists(
                    st.binary() | st.integers(0, 20_000).map(bytes), max_size=3
                ),
            },
        )
    )
)
def test_columnar_example_encoding_round_trips_through_protobuf(examples):
    sliced = pa.array([{"a": [7], "b": [0.5], "é": [b"x"]}, *examples], FEATURES_TYPE)[
        1:
    ]
    records = tfrecord.encode_examples(sliced, FEATURE_KINDS)
    assert [
        tfrecord.decode_example(record, FEATURE_KINDS) for record in records
    ] == examples


def test_detects_corrupt_tfrecord_frames():
    framed = tfrecord.frame_records([b"one", b""])
    assert framed.startswith(struct.pack("<Q", 3))
    assert list(tfrecord.read_records(io.BytesIO(framed))) == [[b"one", b""]]
    for corrupted in (framed[:-1], framed.replace(b"one", b"two")):
        with pytest.raises(ValueError):
            list(tfrecord.read_records(io.BytesIO(corrupted)))


@pytest.mark.parametrize("chunk_bytes", [1, 3, 1000])
def test_streams_json_array_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr("millrace.storage.CHUNK_BYTES", chunk_bytes)
    text = ' {"a": {"files": []}, "files" : [ 12.5e+3, "é]", {"b": null} ], "z": 10 } '
    assert list(iter_array_elements(io.BytesIO(text.encode()), "files")) == [
        12500,
        "é]",
        {"b": None},
    ]
    for invalid_text in [
        "{}",
        '{"files":[1,]}',
        '{"files":[]} x',
        '{"files":[NaN]}',
        '{"files":[1',
        "[]",
    ]:
        with pytest.raises(ValueError):
            list(iter_array_elements(io.BytesIO(invalid_text.encode()), "files"))
