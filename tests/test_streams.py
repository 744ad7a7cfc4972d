"""Tests for edge cases and failure handling in the streaming and database jobs."""

import json
import time
from contextlib import suppress
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.codecs.protobuf import MessageType, compile_descriptors
from millrace.functions.privacy import mask
from millrace.jobs import (
    documents,
    ingest,
    messaging,
    privacy,
    recovery,
    related,
    search,
    windows,
)
from millrace.plans.ingest import SHIPMENT_DESCRIPTORS
from millrace.plans.workspace import Workspace
from millrace.schemas import TableSpec, load_schema
from millrace.sinks.bulk_index import BulkFileTarget, read_bulk_index
from millrace.sources.change_files import ChangeFileSource
from millrace.sources.messages import (
    KeyedLog,
    from_kafka_rows,
    kafka_options,
    read_keyed_log,
    replay_from,
)
from millrace.sources.text import read_text
from millrace.tables import KeyedTable, Table
from tests.builders import (
    avro_bytes,
    avro_long,
    change,
    log_record,
    message,
    minutes_after_start,
)
from tests.helpers import rows


@pytest.fixture
def new_database(spark, tmp_path):
    return Workspace(spark, tmp_path).database


def test_running_job_picks_up_new_files(spark, scratch):
    scratch.lines("in/1.json", {"id": 1})
    run = replace(scratch.run, once=False)
    query = ingest.text_file_stream_to_table(
        spark,
        scratch.path("in/*.json"),
        "id long",
        scratch.table(),
        run,
        poll_interval="1 second",
    )
    try:
        query.processAllAvailable()
        scratch.lines("in/2.json", {"id": 2})
        deadline = time.monotonic() + 60
        while scratch.stored() != [1, 2]:
            assert time.monotonic() < deadline
    finally:
        query.stop()


def test_error_records_include_original_message_and_error(spark, scratch):
    topic = scratch.publish(
        message("0", attributes={"from": "test"}, time=minutes_after_start(1))
    )
    ingest.message_stream_to_table(
        spark,
        topic,
        "id long",
        scratch.table(),
        scratch.run,
        lambda text: 1 / int(text),
    )
    (error,) = scratch.table("target_error_records").read(spark).collect()
    assert (error.payloadBytes, error.attributes, error.timestamp.timestamp()) == (
        b"0",
        [("from", "test")],
        minutes_after_start(1).timestamp(),
    )
    assert (
        error.errorMessage.startswith("ZeroDivisionError")
        and "test_streams.py" in error.stacktrace
    )


def test_protobuf_ingest_uses_camel_case_and_applies_transform(spark, scratch):
    topic = scratch.publish(message(b"\x08\x01\x12\x01a"), message(b"\x08"))
    shipment_type = MessageType(compile_descriptors(SHIPMENT_DESCRIPTORS), "Shipment")
    ingest.proto_messages_to_table(
        spark,
        topic,
        shipment_type,
        scratch.table(),
        scratch.topic("dead"),
        scratch.run,
        lambda text: text.replace('"a"', '"b"'),
    )
    assert scratch.stored("target", "shipmentId", "carrierName") == [(1, "b")]
    assert rows(scratch.published("dead"), "payload", F.map_keys("attributes")) == [
        (b"\x08", ["error"])
    ]


def test_relay_reports_input_and_output_counts(spark, scratch):
    topic = scratch.publish(message("a", attributes={"k": "v"}), message("b"))
    query = messaging.relay_messages(
        spark, topic, scratch.topic("out"), scratch.run, "k", "v"
    )
    metrics = query.recentProgress[0].observedMetrics
    assert (metrics["input"].messages, metrics["output"].messages) == (2, 1)


def test_keyed_log_requires_topics_and_maps_to_kafka(scratch):
    with pytest.raises(ValueError):
        KeyedLog("anywhere", [])
    options = kafka_options(KeyedLog("kafka://broker.example:9092", ["a", "b"]))
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker.example:9092",
        "a,b",
    )
    schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    records = from_kafka_rows(
        scratch.frame(schema, (None, b"v", "a", 1, 2, minutes_after_start(0), 1))
    )
    assert rows(records.drop("append_time")) == [("a", 1, 2, None, "v", None)]


def test_replay_with_max_records_has_no_offset_gaps(spark, scratch):
    log = scratch.log(
        *[
            log_record("", time=minutes_after_start(minute), offset=offset)
            for offset, minute in enumerate([0, 5, 1, 6])
        ]
    )
    assert rows(
        replay_from(read_keyed_log(spark, log), minutes_after_start(5), max_records=2),
        "log_offset",
    ) == [1, 2]


def test_open_windows_resume_and_closed_windows_are_evicted(spark, scratch):
    for event_minutes in ([0, 60], [0, 60]):
        log = scratch.log(
            *[
                log_record(
                    "",
                    time=minutes_after_start(60),
                    created=minutes_after_start(minute),
                )
                for minute in event_minutes
            ]
        )
        query = windows.count_log_windows(spark, log, scratch.table(), scratch.run)
    assert [
        count for _, count in scratch.stored("target", "window_end", "record_count")
    ] == [1, 2]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_consumed_dead_letter_files_are_dequeued(spark, scratch):
    scratch.lines(
        "queue/retry/1.json", {"message": {"a": "îé"}, "error_message": "first"}
    )
    scratch.lines("queue/retry/tmp/.temp-1", {"message": {}})
    recovery.replay_dead_letters(
        spark, scratch.queue, scratch.topic("again"), scratch.run
    )
    (record,) = rows(scratch.published("again"), "text")
    assert json.loads(record) == {
        "a": "îé",
        "_metadata_error": "first",
        "_metadata_retry_count": 1,
    }
    assert rows(scratch.queue.consumed.read(spark), "file_path") == ["1.json"]
    assert scratch.queue.replay(spark).isEmpty()

    scratch.lines("queue/retry/1.json", {"message": {"a": "same path"}})
    recovery.replay_dead_letters(
        spark, scratch.queue, scratch.topic("again"), scratch.run
    )
    assert rows(scratch.published("again"), F.get_json_object("text", "$.a")) == [
        "same path",
        "îé",
    ]


def test_log_offsets_continue_in_timestamp_order_across_runs(spark, scratch):
    log = scratch.log(
        *[
            log_record("old", partition=partition_id, offset=41)
            for partition_id in range(3)
        ]
    )
    for run_index in range(2):
        messages = [
            message(
                str(i), time=minutes_after_start(run_index * 9 + (i * 7 % 60) / 200)
            )
            | {"ordering_key": key}
            for i, key in enumerate([None, "", "a", "b", "c", "d"] * 10)
        ]
        messaging.messages_to_keyed_log(
            spark, [scratch.publish(*messages)], log.location, 3, scratch.run
        )

    records = read_keyed_log(spark, log).orderBy("log_offset").collect()
    assert len(records) == 123
    for partition_id in range(3):
        partition_records = [
            record for record in records if record.partition_id == partition_id
        ]
        assert [record.log_offset for record in partition_records] == list(
            range(41, 41 + len(partition_records))
        )
        assert partition_records[1:] == sorted(
            partition_records[1:], key=lambda record: record.create_time
        )
    key_partition_pairs = {
        (record.record_key, record.partition_id) for record in records[3:]
    }
    assert len(key_partition_pairs) == 5 + 3


def test_running_job_reads_hidden_files_and_retries_orphan_records(spark, scratch):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition() and query.isActive and time.monotonic() < deadline:
            time.sleep(0.2)

    specs = [
        TableSpec("parent", load_schema("id long"), ["id"]),
        TableSpec("child", load_schema("id long, up long"), ["id"], {"parent": ["up"]}),
    ]
    scratch.lines("changes/1", change("child", {"id": 1, "up": 2}))
    queue = replace(scratch.queue, max_retries=0)
    run = replace(scratch.run, once=False, chore_seconds=0.2)
    source = ChangeFileSource(scratch.path("changes"))
    query = related.parent_child_changes_to_tables(
        spark, source, "mysql", specs, scratch.dataset, queue, run, "1s", "1 second"
    )
    try:
        wait_for(queue.consumed.exists)
        assert scratch.stored("child") == []
        scratch.lines("changes/_2", change("parent", {"id": 2}))
        wait_for(lambda: scratch.table("child").version().number > 1)
    finally:
        query.stop()
    assert scratch.stored("child", "id", "up") == [(1, 2)]


def test_parent_child_job_resumes_after_mid_cycle_crash(spark, scratch, monkeypatch):
    specs = [
        TableSpec("parent", load_schema("id long"), ["id"]),
        TableSpec("child", load_schema("id long, up long"), ["id"], {"parent": ["up"]}),
    ]
    scratch.lines(
        "changes/1",
        change("child", {"id": 1, "up": 1}),
        change("child", {"id": 2, "up": 2}),
    )
    scratch.lines("changes/2", change("parent", {"id": 1}), change("other", {"id": 1}))
    queue = replace(scratch.queue, max_retries=2)
    original_update = KeyedTable.update
    crashed_tables = set()

    def update_then_crash(table, *args):
        original_update(table, *args)
        crashed_tables.add(table.name)
        raise InterruptedError

    monkeypatch.setattr(KeyedTable, "update", update_then_crash)
    source = ChangeFileSource(scratch.path("changes"))
    for _ in range(3):
        with suppress(InterruptedError):
            related.parent_child_changes_to_tables(
                spark, source, "mysql", specs, scratch.dataset, queue, scratch.run, "1s"
            )
    assert crashed_tables == {"parent", "child"}
    assert scratch.stored("child", "id", "up") == [(1, 1)]
    assert read_text(spark, scratch.path("queue/retry")).count() == 3
    assert (len(scratch.queued("retry")), len(scratch.queued("severe"))) == (0, 2)


def test_large_cycle_balances_changes_across_partitions(spark, scratch, monkeypatch):
    specs = [TableSpec("parent", load_schema("id long, note string"), ["id"])]
    ids = range(3000)
    max_partition_fractions = []
    original_apply = related._InboxProcessor._apply
    scratch.lines(
        "changes/1", *[change("parent", {"id": n, "note": "x" * 1000}) for n in ids]
    )

    def measure_and_apply(processor, spec, entries, cycle):
        partition_sizes = entries.groupBy(F.spark_partition_id()).count().collect()
        max_partition_fractions.append(
            max(size for _, size in partition_sizes) / len(ids)
        )
        original_apply(processor, spec, entries, cycle)

    monkeypatch.setattr(related._InboxProcessor, "_apply", measure_and_apply)
    source = ChangeFileSource(scratch.path("changes"))
    related.parent_child_changes_to_tables(
        spark, source, "mysql", specs, scratch.dataset, scratch.queue, scratch.run
    )
    assert scratch.stored("parent", "id") == list(ids)
    assert max(max_partition_fractions) < 1.1 / min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_transform_is_applied_to_enveloped_events(spark, scratch):
    topic = scratch.publish(
        message({"timestamp": "1970-01-01T00:00:01Z"}, message_id="a"), message("plain")
    )

    def require_json_object(text):
        return json.loads(text)["data"].keys() and text

    search.messages_to_log_events(
        spark,
        topic,
        scratch.table(),
        scratch.topic("dead"),
        scratch.run,
        envelope=True,
        transform=require_json_object,
    )
    (event,) = map(json.loads, scratch.stored("target", "body"))
    assert (event["time"], json.loads(event["event"])["messageId"]) == (1000, "a")
    assert rows(scratch.published("dead"), "text") == ["plain"]


def test_search_failures_are_dead_lettered_with_payload_error_and_stacktrace(
    spark, scratch
):
    topic = scratch.publish(message({"a": 1}), message({}))
    target = BulkFileTarget(scratch.path("bulk"))
    search.messages_to_search_index(
        spark,
        topic,
        target,
        scratch.topic("dead"),
        scratch.run,
        "audit",
        transform=lambda text: json.loads(text)["a"] and text,
    )
    (error,) = map(json.loads, rows(scratch.published("dead"), "text"))
    assert (error["payload"], error["errorMessage"], bool(error["stacktrace"])) == (
        "{}",
        "KeyError: 'a'",
        True,
    )
    assert read_bulk_index(spark, target).count() == 1


@pytest.mark.parametrize(
    "options, document",
    [
        ({}, {"id": "007", "price": "2.5"}),
        ({"schema": "code string, price double"}, {"code": "007", "price": 2.5}),
        (
            {
                "schema": "code string",
                "transform": lambda line: json.dumps({"raw": line}),
            },
            {"raw": "007,2.5"},
        ),
    ],
)
def test_csv_documents_are_built_from_transform_schema_or_header(
    spark, scratch, options, document
):
    for name, header in [("a", "id,price"), ("b", "id,price"), ("c", "ID,price")]:
        scratch.lines(f"in/{name}.csv", header, "007,2.5")
    target = BulkFileTarget(scratch.path("bulk"))
    search.csv_to_search_index(
        spark, scratch.path("in"), "stock", target, scratch.table(), **options
    )
    assert (
        list(map(json.loads, rows(read_bulk_index(spark, target), "document")))
        == [document] * 2
    )
    assert scratch.stored("target", "file_path", "failedStep") == [("c.csv", "header")]


def test_transformed_document_must_be_json_object(spark, scratch):
    topic = scratch.publish(message({"body": "{}"}), message({"body": "[]"}))
    documents.messages_to_documents(
        spark,
        topic,
        scratch.table(),
        scratch.run,
        lambda text: json.loads(text)["body"],
    )
    assert (
        scratch.stored("target", "doc"),
        scratch.stored("target_error_records", "payloadString"),
    ) == (["{}"], ['{"body": "[]"}'])


def test_unmasked_values_do_not_leak_into_tables_or_report(spark, scratch):
    # These names are synthetic test data.
    scratch.lines(
        "in/people.csv", "Holder's First/Last Name", "Ann Example", "Bo,Example"
    )
    scratch.lines("in/people.txt", "name", "Cy Example")
    privacy.deidentify_csv_stream(
        spark,
        scratch.path("in"),
        [mask()],
        scratch.dataset,
        scratch.table("report"),
        scratch.run,
    )
    assert scratch.stored("people", "Holders_FirstLast_Name") == ["A**********"]
    assert scratch.stored("report", "file_path", "line_no") == [
        ("people.csv", 3),
        ("people.txt", None),
    ]
    assert "Example" not in repr(scratch.stored("report"))


def test_avro_ingest_supports_logical_and_complex_types(spark, scratch):
    fields = {
        "day": ({"type": "int", "logicalType": "date"}, avro_long(-1)),
        "price": (
            {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2},
            avro_bytes(b"\x01"),
        ),
        "sizes": (
            {"type": "map", "values": ["null", "int"]},
            b"\2" + avro_bytes("a") + b"\0\0",
        ),
        "inner": (
            {
                "type": "record",
                "name": "Inner",
                "fields": [{"name": "x", "type": "float"}],
            },
            bytes(4),
        ),
        "again": ("Inner", bytes(4)),
    }
    schema = {
        "type": "record",
        "name": "All",
        "fields": [
            {"name": name, "type": avro_type} for name, (avro_type, _) in fields.items()
        ],
    }
    topic = scratch.publish(
        message(b"".join(encoded for _, encoded in fields.values()))
    )
    ingest.avro_messages_to_table(
        spark, topic, schema, scratch.table(), scratch.topic("dead"), scratch.run
    )
    assert scratch.stored("target", *fields) == [
        (date(1969, 12, 31), Decimal("0.01"), {"a": None}, (0.0,), (0.0,))
    ]


@pytest.mark.parametrize("transform", [None, str])
def test_protobuf_values_are_preserved_with_or_without_transform(
    spark, scratch, transform
):
    descriptors = compile_descriptors(
        """file { name: "a" message_type { name: "A"
            field { name: "big" number: 1 type: TYPE_UINT64 label: LABEL_REQUIRED }
            field { name: "raw" number: 2 type: TYPE_BYTES }
            field { name: "flags" number: 3 type: TYPE_BOOL label: LABEL_REPEATED } } }"""
    )
    topic = scratch.publish(
        message(b"\x08" + b"\xff" * 9 + b"\x01\x12\x01\xff\x18\x00"), message("")
    )
    ingest.proto_messages_to_table(
        spark,
        topic,
        MessageType(descriptors, "A"),
        scratch.table(),
        scratch.topic("dead"),
        scratch.run,
        transform,
    )
    assert scratch.stored("target", "big", "raw", "flags") == [
        (2**64 - 1, b"\xff", [False])
    ]


def test_crash_between_sink_writes_does_not_duplicate_rows(spark, scratch, monkeypatch):
    topic = scratch.publish(message({"id": 1}), message("bad"))
    original_append = Table.append

    def crash_at_error_table(table, *args):
        if table.location.endswith("_error_records"):
            raise RuntimeError("planned crash")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", crash_at_error_table)
        ingest.message_stream_to_table(
            spark, topic, "id long", scratch.table(), scratch.run
        )
    assert (scratch.stored("target", "id"), scratch.stored("target_error_records")) == (
        [1],
        [],
    )
    ingest.message_stream_to_table(
        spark, topic, "id long", scratch.table(), scratch.run
    )
    assert scratch.stored("target", "id") == [1]
    assert scratch.stored("target_error_records", "payloadString") == ["bad"]
