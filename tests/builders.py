"""Builders for small test inputs."""

import base64
import hashlib
import json
from datetime import UTC, datetime, timedelta
from itertools import count

START = datetime(2024, 2, 29, 23, 57, tzinfo=UTC)

_id_counter = count(1)


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def as_text(content):
    return (
        content
        if isinstance(content, str | None)
        else json.dumps(content, ensure_ascii=False)
    )


def as_bytes(content):
    return content if isinstance(content, bytes) else as_text(content).encode()


def message(payload, topic="input", attributes=None, time=START, message_id=None):
    return {
        "message_id": message_id or f"m{next(_id_counter)}",
        "topic": topic,
        "publish_time": time,
        "payload": as_bytes(payload),
        "attributes": attributes,
    }


def log_record(
    value, topic="input", key=None, time=START, created=None, partition=99, offset=None
):
    return {
        "topic": topic,
        "partition_id": partition,
        "log_offset": next(_id_counter) if offset is None else offset,
        "record_key": as_text(key),
        "record_value": as_text(value),
        "create_time": created,
        "append_time": time,
    }


def change(
    table, payload, second=1, keys=("id",), kind="UPDATE", method="mysql-cdc", **source
):
    """Build a CDC event envelope as a JSON line."""
    envelope = {
        "uuid": f"u{next(_id_counter)}",
        "read_method": method,
        "source_timestamp": second * 1000 if isinstance(second, int) else second,
        "source_metadata": {
            "table": table,
            "primary_keys": keys,
            "change_type": kind,
            "is_deleted": kind == "DELETE",
            **source,
        },
        "payload": payload,
    }
    return json.dumps(envelope)


def avro_long(value):
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 127 | 128])
    return encoded + bytes([remaining])


def avro_bytes(content):
    return avro_long(len(as_bytes(content))) + as_bytes(content)


def avro_file(schema, *blocks):
    """Build an uncompressed Avro container file. Each block is a list of encoded records."""
    sync_marker = bytes(range(16))
    metadata = b"".join(map(avro_bytes, ["avro.schema", schema, "avro.codec", "null"]))
    data_blocks = [
        avro_long(len(block)) + avro_bytes(b"".join(block)) + sync_marker
        for block in blocks
    ]
    return (
        b"Obj\1"
        + avro_long(2)
        + metadata
        + avro_long(0)
        + sync_marker
        + b"".join(data_blocks)
    )


def backup_files(folder, table, content):
    """Build a path-to-content mapping for a single-table backup with one data file."""
    checksum = base64.b64encode(hashlib.md5(content).digest()).decode()
    return {
        f"{folder}/export.json": as_bytes(
            {"tables": [{"name": table, "manifestFile": f"{table}-manifest.json"}]}
        ),
        f"{folder}/{table}-manifest.json": as_bytes(
            {"files": [{"name": f"{table}.avro-0", "md5": checksum}]}
        ),
        f"{folder}/{table}.avro-0": content,
    }
