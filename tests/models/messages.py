"""Reference models for the plans that read messages and log records."""

import re
import struct
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby

from millrace.plans import ingest, messaging, recovery, search, windows
from tests.models.support import (
    EPOCH,
    INVALID,
    Misfit,
    dump_json,
    to_hex,
    model_of,
    only,
    parse,
    parse_object,
    part,
    strict,
    to_epoch_units,
)


def pairs(message):
    return sorted(
        f"{name}={value or ''}" for name, value in (message.attributes or {}).items()
    )


def decode_payload(message):
    return message.payload.decode(errors="replace")


def window_end(timestamp, minutes=5):
    return EPOCH + timedelta(minutes=minutes) * (
        to_epoch_units(timestamp, minutes=minutes) + 1
    )


def folder(timestamp, minutes=5):
    return f"{window_end(timestamp, minutes):%Y/%m/%d/%H/%M}"


def with_attributes(message):
    document = parse_object(message.payload or b"{}")
    attrs = {
        name: value
        for name, value in (message.attributes or {}).items()
        if value is not None
    }
    return None if document is None else document | attrs


def purchase_row(order):
    return (
        strict(order.get("order_id"), int, required=True),
        strict(order.get("account_id"), int),
        strict(order.get("amount"), float),
        strict(order.get("currency"), str),
    )


@model_of(ingest)
def message_stream_to_table(data):
    for message in data.topic("purchases"):
        order = parse_object(message.payload)
        dead_letter = (*[None] * 4, to_hex(message.payload))
        if order is None:
            yield message.message_id, "transform_failed", *dead_letter
        elif order.get("test") is not True:
            try:
                *numeric_values, currency = purchase_row(order)
                yield (
                    message.message_id,
                    "loaded",
                    *numeric_values,
                    currency and currency.encode().upper().decode(),
                    None,
                )
            except Misfit:
                yield message.message_id, "rejected", *dead_letter


@model_of(ingest)
def flatmap_transform(data):
    for message in data.topic("purchases"):
        try:
            order = strict(parse(message.payload), dict, required=True)
            items = [
                (
                    strict(order.get("order_id"), int, required=True),
                    position,
                    strict(
                        strict(item, dict, required=True).get("sku"), str, required=True
                    ),
                    strict(item.get("qty"), int, required=True),
                )
                for position, item in enumerate(strict(order.get("basket"), list) or [])
            ]
            yield from [(message.message_id, False, *item) for item in items]
        except Misfit:
            yield message.message_id, True, *[None] * 4


@model_of(ingest)
def keyed_log_to_table(data):
    for record in data.meters():
        log_position = record.pick("topic partition_id log_offset")
        try:
            reading = strict(parse(record.record_value), dict, required=True)
            if reading.get("status") != "heartbeat":
                meter_id = strict(reading.get("meter_id"), int, required=True)
                yield (
                    *log_position,
                    True,
                    meter_id,
                    strict(reading.get("kwh"), float),
                    strict(reading.get("status"), str),
                    None,
                )
        except Misfit:
            raw_record = (
                f"key: {record.record_key or ''}value: {record.record_value or ''}"
            )
            yield *log_position, False, None, None, None, raw_record


def classify_reading(record):
    reading = parse_object(record.record_value)
    if reading is None:
        return "unparsed"
    if reading.get("status") == "heartbeat":
        return "filtered"
    return "rejected" if only(reading.get("meter_id"), int) is None else "loaded"


@model_of(ingest)
def ingest_counters(data):
    for topic in ("meters_north", "meters_south"):
        counts = Counter(
            classify_reading(record)
            for record in data.meters()
            if record.topic == topic
        )
        yield (
            topic,
            counts.total(),
            *[
                counts[status]
                for status in ("unparsed", "filtered", "rejected", "loaded")
            ],
        )


@model_of(messaging)
def keyed_log_to_messages(data):
    for record in data.meters():
        if classify_reading(record) != "filtered":
            yield (
                "dead" if classify_reading(record) == "unparsed" else "main",
                record.record_value or "",
            )


class Cursor:
    def __init__(self, content):
        self.rest = content

    def take(self, size):
        if not 0 <= size <= len(self.rest):
            raise Misfit(size)
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def varint(self):
        value = 0
        for position in range(10):
            (byte,) = self.take(1)
            value += byte % 128 * 128**position
            if byte < 128:
                return value
        raise Misfit(value)

    def zigzag(self):
        value = self.varint()
        return -(value + 1) // 2 if value % 2 else value // 2

    def text(self):
        return self.take(self.zigzag()).decode(errors="replace")


@model_of(ingest)
def avro_messages_to_table(data):
    for message in data.topic("readings_avro"):
        cursor, flags = Cursor(message.payload), []
        try:
            device_id, timestamp, union_index = (
                cursor.zigzag(),
                EPOCH + timedelta(microseconds=cursor.zigzag()),
                cursor.zigzag(),
            )
            if union_index not in (0, 1):
                raise Misfit(union_index)
            celsius = struct.unpack("<d", cursor.take(8))[0] if union_index else None
            site = cursor.text()
            while item_count := cursor.zigzag():
                if item_count < 0:
                    cursor.zigzag()
                flags += [cursor.text() for _ in range(abs(item_count))]
            yield message.message_id, True, device_id, timestamp, celsius, site, flags
        except (Misfit, OverflowError):
            yield message.message_id, False, *[None] * 5


def parse_wire_fields(content, *allowed_types):
    """Parse a Protobuf message into lists of values keyed by field number.

    ``allowed_types`` lists the accepted wire types for each field, starting at field 1.
    """
    cursor = Cursor(content)
    fields = defaultdict(list)
    readers = {
        0: cursor.varint,
        1: lambda: cursor.take(8),
        2: lambda: cursor.take(cursor.varint()),
        5: lambda: cursor.take(4),
    }
    while cursor.rest:
        field_number, wire_type = divmod(cursor.varint(), 8)
        if field_number == 0 or wire_type not in readers:
            raise Misfit(wire_type)
        value = readers[wire_type]()
        if (
            field_number <= len(allowed_types)
            and str(wire_type) in allowed_types[field_number - 1]
        ):
            fields[field_number].append(value)
    return fields


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def last(values, convert):
    return (convert(values[-1]) if values else None) or None


@model_of(ingest)
def proto_messages_to_table(data):
    stages = {0: None, 1: "PACKED", 2: "SENT", 3: "DELIVERED"}
    for message in data.topic("shipments_proto"):
        try:
            fields, parcels = (
                parse_wire_fields(message.payload, "0", "2", "0", "1", "2", "02", "2"),
                [],
            )
            address = parse_wire_fields(b"".join(fields[5]), "2", "0")
            for value in fields[6]:
                cursor = Cursor(b"" if isinstance(value, int) else value)
                parcels += [signed(value)] if isinstance(value, int) else []
                while cursor.rest:
                    parcels.append(signed(cursor.varint()))
            labels = {
                last(entry[1], bytes.decode): last(entry[2], bytes.decode)
                for entry in [
                    parse_wire_fields(content, "2", "2") for content in fields[7]
                ]
            }
            yield (
                message.message_id,
                True,
                last(fields[1], signed),
                last(fields[2], bytes.decode),
                last(fields[3], lambda code: stages.get(code, str(signed(code)))),
                last(fields[4], lambda raw: struct.unpack("<d", raw)[0]),
                last(address[1], bytes.decode),
                last(address[2], signed),
                parcels or None,
                labels.get("dock"),
            )
        except ValueError:
            yield message.message_id, False, *[None] * 8


@model_of(ingest)
def ingest_without_redeliveries(data):
    return {
        (*row.pick("topic message_id ordering_key publish_time"), to_hex(row.payload))
        for row in data.messages
    }


@model_of(ingest)
def read_notified_files(data):
    for message in data.topic("file_events"):
        attrs = message.attributes or {}
        if (attrs.get("eventType"), attrs.get("bucketId")) == (
            "OBJECT_FINALIZE",
            "landing",
        ):
            for row in data.change_lines:
                if row.file_path == attrs.get("objectId"):
                    yield message.message_id, *row.pick("file_path line_no line")


@model_of(messaging)
def relay_messages_by_attribute(data):
    for message in data.topic("purchases"):
        region = (message.attributes or {}).get("region")
        filter_matches = {
            "all": True,
            "no_region": region is None,
            "europe": region in ("eu-west", "eu-north"),
        }
        for relay in filter(filter_matches.get, filter_matches):
            yield relay, message.message_id, to_hex(message.payload), pairs(message)


@model_of(messaging, json=["envelope"])
def wrap_messages(data):
    for message in data.topic("logs"):
        entry = parse_object(decode_payload(message))
        attrs = message.attributes or {}
        payload_summary = (
            (False, decode_payload(message), None)
            if entry is None
            else (True, None, sorted(entry))
        )
        envelope = {
            "data": decode_payload(message) if entry is None else entry,
            "attributes": attrs,
            "messageId": message.message_id,
        }
        yield message.message_id, *payload_summary, sorted(attrs), dump_json(envelope)


@model_of(
    messaging, free=["event_id", "event_time", "ipv4", "quest", "score", "completed"]
)
def generate_records(data):
    return [(index,) for index in range(len(data.messages))]


@model_of(windows)
def messages_to_windowed_text(data):
    return [
        (folder(row.publish_time), line)
        for row in data.topic("logs")
        for line in decode_payload(row).split("\n")
    ]


@model_of(windows)
def messages_to_windowed_avro(data):
    for row in data.messages:
        yield (
            folder(row.publish_time),
            to_hex(row.payload),
            pairs(row),
            to_epoch_units(row.publish_time, milliseconds=1),
        )


@model_of(windows)
def keyed_log_to_windowed_files(data):
    for row in data.meters():
        key = None if row.record_value is None else row.record_key or ""
        yield (
            folder(row.append_time),
            row.record_value,
            key,
            row.record_value,
            to_epoch_units(row.append_time, milliseconds=1),
        )


def event_time(record):
    return min(record.create_time or record.append_time, record.append_time)


@model_of(windows)
def watermarked_window_counts(data):
    counts = Counter(
        (row.topic, window_end(event_time(row))) for row in data.log_records
    )
    return [(*window_key, count) for window_key, count in counts.items()]


@model_of(windows)
def assign_event_time(data):
    def get_position(record):
        return record.pick("topic partition_id log_offset")

    max_event_times = {}
    for position, records in groupby(
        sorted(data.log_records, key=get_position), get_position
    ):
        previous_max = max_event_times.get(position[:2])
        for timestamp in map(event_time, records):
            watermark = previous_max and previous_max - timedelta(minutes=10)
            yield *position, timestamp, watermark, bool(
                watermark and timestamp < watermark
            )
            max_event_times[position[:2]] = max(previous_max or timestamp, timestamp)


@model_of(windows)
def replay_log_from_time(data):
    start_offsets = {}
    for row in sorted(data.meters(), key=lambda row: row.log_offset):
        partition = row.pick("topic partition_id")
        if row.append_time >= datetime(2024, 3, 1, tzinfo=UTC):
            start_offsets.setdefault(partition, row.log_offset)
        if partition in start_offsets:
            yield *partition, row.log_offset, start_offsets[
                partition
            ], row.record_key, row.record_value


@model_of(recovery, free=["stacktrace"])
def dead_letter_table(data):
    for message in data.topic("purchases"):
        order = parse_object(message.payload)
        if order is None or order.get("order_id") is None:
            error = "not a JSON object" if order is None else "missing order_id"
            yield (
                message.publish_time,
                decode_payload(message),
                to_hex(message.payload),
                pairs(message),
                error,
            )


@model_of(recovery, json=["line"])
def dead_letter_queue_write(data):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for message in data.topic("row_changes"):
        value = (
            decode_payload(message)
            if parse(decode_payload(message)) is INVALID
            else parse(decode_payload(message))
        )
        if type(value) is not dict or only(value.get("_metadata_table"), str) is None:
            error = (
                {"reason": "no table"} if type(value) is dict else "not a JSON object"
            )
            type_names = json_types.get(type(value), "number"), json_types[type(error)]
            yield (
                folder(message.publish_time, 1),
                *type_names,
                only(value, str),
                dump_json({"message": value, "error_message": error}),
            )


def rfc_3339_millis(text):
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
        (only(text, str) or "").upper(),
    ):
        try:
            return to_epoch_units(datetime.fromisoformat(text.upper()), milliseconds=1)
        except ValueError:
            pass
    return None


@model_of(search, json=["fields", "event"])
def messages_to_log_events(data):
    for message in data.topic("logs"):
        event = decode_payload(message)
        entry = parse_object(decode_payload(message)) or {}
        metadata, timestamp = part(entry, "_metadata"), entry.get("timestamp")
        if type(entry.get("_metadata")) is dict:
            del entry["_metadata"]
            event = only(metadata.get("event"), str) or dump_json(entry)
            timestamp = metadata.get("time")
        elif "attributes" in entry and "timestamp" in part(entry, "data"):
            timestamp = entry["data"]["timestamp"]
        routing = [
            only(metadata.get(name), str) or None
            for name in ("host", "source", "sourcetype", "index")
        ]
        fields = (
            dump_json(metadata["fields"])
            if type(metadata.get("fields")) is dict
            else None
        )
        yield message.message_id, rfc_3339_millis(timestamp), *routing, fields, event


@model_of(search, free=["sender", "batch_id", "batch_size"])
def batch_log_events(data):
    return [
        (message.message_id, decode_payload(message)) for message in data.topic("logs")
    ]


@model_of(search, free=["doc"])
def messages_to_search_index(data):
    added_fields = {
        "@timestamp",
        "agent",
        "data_stream",
        "ecs",
        "service",
        "event",
        "message",
    }
    for message in data.topic("logs"):
        if (entry := with_attributes(message)) is not None:
            timestamp_candidates = (
                entry.get("timestamp"),
                part(entry, "protoPayload").get("timestamp"),
                "2024-03-02T00:00:00Z",
            )
            timestamp = next(
                value for value in timestamp_candidates if type(value) is str
            )
            field_names = sorted(entry.keys() - {"timestamp"} | added_fields)
            yield (
                message.message_id,
                "logs-audit-default",
                timestamp,
                only(entry.get("severity"), str),
                field_names,
            )


@model_of(recovery)
def dead_letter_messages(data):
    for message in data.topic("purchases"):
        order = parse_object(message.payload)
        if order is None or order.get("order_id") is None:
            error = "not a JSON object" if order is None else "missing order_id"
            yield (
                message.message_id,
                to_hex(message.payload),
                sorted([*pairs(message), f"error={error}"]),
            )


@model_of(messaging, free=["partition_id", "log_offset"])
def messages_to_keyed_log(data):
    for message in data.topic("purchases") + data.topic("logs"):
        create_time = EPOCH + timedelta(
            milliseconds=to_epoch_units(message.publish_time, milliseconds=1)
        )
        yield message.topic, message.ordering_key, decode_payload(message), create_time
