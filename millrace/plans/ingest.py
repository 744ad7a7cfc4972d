"""Plans that ingest purchases, meter readings, web logs, tickets and shipments into tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.codecs.protobuf import MessageType, compile_descriptors
from millrace.functions.columns import full_match
from millrace.jobs import ingest
from millrace.operators.frames import union_inputs
from millrace.operators.transforms import Expression, FlatMap, dump_object, load_object
from millrace.plans.workspace import Workspace
from millrace.sources.messages import LOG_POSITION_COLUMNS

PURCHASE = "order_id long not null, account_id long, amount double, currency string"
BASKET_ITEM = "order_id long not null, item_no int not null, sku string not null, qty long not null"
METER_READING = "meter_id long not null, kwh double, status string"

REQUEST_FIELDS = [
    {"name": "requested_at", "type": "TIMESTAMP", "mode": "REQUIRED"},
    {"name": "method", "type": "STRING", "mode": "REQUIRED"},
    {"name": "url_path", "type": "STRING", "mode": "REQUIRED"},
    {"name": "status", "type": "INT32", "mode": "REQUIRED"},
    {"name": "size_bytes", "type": "INT64"},
]
TICKET_FIELDS = [
    {"name": "ticket_id", "type": "INT64", "mode": "REQUIRED"},
    {"name": "title", "type": "STRING"},
    {"name": "hours", "type": "FLOAT64"},
    {
        "name": "owner",
        "type": "RECORD",
        "fields": [
            {"name": "name", "type": "STRING"},
            {"name": "team", "type": "STRING"},
        ],
    },
    {"name": "labels", "type": "STRING", "mode": "REPEATED"},
]
DEVICE_READING = {
    "type": "record",
    "name": "Reading",
    "fields": [
        {"name": "device_id", "type": "long"},
        {
            "name": "taken_at",
            "type": {"type": "long", "logicalType": "timestamp-micros"},
        },
        {"name": "celsius", "type": ["null", "double"]},
        {"name": "site", "type": "string"},
        {"name": "flags", "type": {"type": "array", "items": "string"}},
    ],
}
SHIPMENT_DESCRIPTORS = """
file {
  name: "shipment.proto" syntax: "proto3"
  enum_type { name: "Stage"
    value { name: "UNKNOWN" number: 0 } value { name: "PACKED" number: 1 }
    value { name: "SENT" number: 2 } value { name: "DELIVERED" number: 3 } }
  message_type { name: "Address"
    field { name: "city" number: 1 type: TYPE_STRING }
    field { name: "zone" number: 2 type: TYPE_INT32 } }
  message_type { name: "Shipment"
    nested_type { name: "LabelsEntry" options { map_entry: true }
      field { name: "key" number: 1 type: TYPE_STRING }
      field { name: "value" number: 2 type: TYPE_STRING } }
    field { name: "shipment_id" number: 1 type: TYPE_INT64 }
    field { name: "carrier_name" number: 2 type: TYPE_STRING }
    field { name: "stage" number: 3 type: TYPE_ENUM type_name: ".Stage" }
    field { name: "weight_kg" number: 4 type: TYPE_DOUBLE }
    field { name: "ship_to" number: 5 type: TYPE_MESSAGE type_name: ".Address" }
    field { name: "parcel_ids" number: 6 label: LABEL_REPEATED type: TYPE_INT64 }
    field { name: "labels" number: 7 label: LABEL_REPEATED type: TYPE_MESSAGE
            type_name: ".Shipment.LabelsEntry" } }
}
"""

_ASCII_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
_ACCESS_LINE = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ [^ ]* [^ ]* \d{3} (?:\d{1,18}|-)"


def clean_purchase(text: str) -> str | None:
    """Drop test orders and uppercase the currency code."""
    purchase = load_object(text)
    if purchase.get("test") is True:
        return None
    if isinstance(purchase.get("currency"), str):
        purchase["currency"] = purchase["currency"].translate(_ASCII_UPPER)
    return dump_object(purchase)


def drop_heartbeats(text: str) -> str | None:
    return None if load_object(text).get("status") == "heartbeat" else text


def basket_items(purchase: dict) -> list[dict]:
    """Return one record per basket item. Any invalid item fails the whole purchase."""
    basket = purchase.get("basket")
    if basket is None:
        return []
    if not isinstance(basket, list) or not all(
        isinstance(item["sku"], str) for item in basket
    ):
        raise TypeError("the basket is not a list of items with a sku")
    return [
        {
            "order_id": _require_long(purchase["order_id"]),
            "item_no": index,
            "sku": item["sku"],
            "qty": _require_long(item["qty"]),
        }
        for index, item in enumerate(basket)
    ]


def _require_long(value: object) -> int:
    if type(value) is not int or not -(2**63) <= value < 2**63:
        raise TypeError(f"{value!r} is not a 64-bit integer")
    return value


def _is_request(line: Column) -> Column:
    return (line != "") & ~line.startswith("#")


def _request_to_json(line: Column) -> Column:
    fields = F.split(line, " ")
    values = [
        fields[0],
        fields[1],
        fields[2],
        fields[3].try_cast("int"),
        fields[4].try_cast("long"),
    ]
    columns = [
        value.alias(field["name"])
        for value, field in zip(values, REQUEST_FIELDS, strict=True)
    ]
    return F.when(_is_request(line), F.to_json(F.struct(*columns)))


PARSE_ACCESS_LINE = Expression(
    result=_request_to_json,
    error=lambda line: F.when(
        _is_request(line) & ~full_match(line, _ACCESS_LINE), "not an access log line"
    ),
)


def message_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases through a user-defined transform into a table.

    Return one row per message, excluding those the transform filters out.
    """
    work = Workspace(spark, data_dir)
    table = work.table("purchases")
    ingest.message_stream_to_table(
        spark,
        work.input_topic("purchases"),
        PURCHASE,
        table,
        work.run(),
        clean_purchase,
    )
    failed_df = work.errors(table).select(
        "message_id",
        F.when(F.col("failedStep") == "validate", "rejected")
        .otherwise("transform_failed")
        .alias("outcome"),
        F.hex("payloadBytes").alias("dead_payload_hex"),
    )
    loaded_df = table.read(spark).select(
        "message_id",
        F.lit("loaded").alias("outcome"),
        "order_id",
        "account_id",
        "amount",
        "currency",
    )
    return union_inputs(loaded_df, failed_df)


def flatmap_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map purchases to basket items and return the loaded items and failed purchases."""
    work = Workspace(spark, data_dir)
    table = work.table("basket_items")
    ingest.messages_to_table(
        spark, work.input_topic("purchases"), BASKET_ITEM, table, FlatMap(basket_items)
    )
    failed_df = work.errors(table).select("message_id", F.lit(True).alias("failed"))
    return union_inputs(failed_df, table.read(spark).withColumn("failed", F.lit(False)))


def keyed_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream meter readings from two log topics into a table.

    Return one row per record, excluding heartbeats.
    """
    work = Workspace(spark, data_dir)
    table = work.table("meter_readings")
    ingest.keyed_log_to_table(
        spark, work.input_log(), METER_READING, table, work.run(), drop_heartbeats
    )
    loaded_df = table.read(spark).select(
        *LOG_POSITION_COLUMNS, F.lit(True).alias("loaded"), "meter_id", "kwh", "status"
    )
    failed_df = work.errors(table).select(
        *LOG_POSITION_COLUMNS,
        F.lit(False).alias("loaded"),
        F.col("payloadString").alias("dead_payload"),
    )
    return union_inputs(loaded_df, failed_df)


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill meter IDs from the readings in one batch and return per-topic record counts."""
    work = Workspace(spark, data_dir)
    schema = "meter_id long not null"
    table = work.table("reporting_meters")
    return ingest.backfill_keyed_log(
        spark, work.input_log(), schema, table, drop_heartbeats
    )


def text_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web access logs into a table defined by a schema file."""
    work = Workspace(spark, data_dir)
    table = work.table("requests")
    schema_file = storage.write_json(work.path("requests.json"), REQUEST_FIELDS)
    ingest.text_files_to_table(
        spark, work.text_files("access"), schema_file, table, PARSE_ACCESS_LINE
    )
    return table.read(spark)


def text_file_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream nested JSON tickets from a folder into a table.

    Return one row per line, either loaded or dead-lettered.
    """
    work = Workspace(spark, data_dir)
    table = work.table("tickets")
    schema_file = storage.write_json(work.path("tickets.json"), TICKET_FIELDS)
    ingest.text_file_stream_to_table(
        spark, work.text_files("json"), schema_file, table, work.run()
    )
    loaded_df = table.read(spark).select(
        F.lit(True).alias("loaded"),
        "ticket_id",
        "title",
        "hours",
        F.col("owner.name").alias("owner_name"),
        F.col("owner.team").alias("owner_team"),
        "labels",
    )
    failed_df = work.errors(table).select(
        F.lit(False).alias("loaded"), F.col("payloadString").alias("dead_line")
    )
    return union_inputs(loaded_df, failed_df)


def compressed_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tickets from files with mixed compression, quarantining invalid files and lines."""
    work = Workspace(spark, data_dir)
    table = work.table("tickets")
    schema = "ticket_id long not null, title string, hours double"
    ingest.compressed_files_to_table(
        spark, work.stored_files("packed"), schema, table, work.path("failures.csv")
    )
    return table.read(spark)


def avro_messages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of Avro device readings into a table.

    Return one row per message, either loaded or republished to the dead-letter topic.
    """
    work = Workspace(spark, data_dir)
    table = work.table("readings")
    dead_letter_topic = work.topic("dead")
    schema_file = storage.write_json(work.path("reading.avsc"), DEVICE_READING)
    ingest.avro_messages_to_table(
        spark,
        work.input_topic("readings_avro"),
        schema_file,
        table,
        dead_letter_topic,
        work.run(),
    )
    failed_df = work.published(dead_letter_topic).select(
        "message_id", F.lit(False).alias("loaded")
    )
    return union_inputs(failed_df, table.read(spark).withColumn("loaded", F.lit(True)))


def proto_messages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of protobuf shipments into a table.

    Return one row per message, either loaded or republished to the dead-letter topic.
    """
    work = Workspace(spark, data_dir)
    table = work.table("shipments")
    dead_letter_topic = work.topic("dead")
    shipment_type = MessageType(
        compile_descriptors(SHIPMENT_DESCRIPTORS), "Shipment", preserve_names=True
    )
    ingest.proto_messages_to_table(
        spark,
        work.input_topic("shipments_proto"),
        shipment_type,
        table,
        dead_letter_topic,
        work.run(),
    )
    loaded_df = table.read(spark).select(
        "message_id",
        F.lit(True).alias("loaded"),
        "shipment_id",
        "carrier_name",
        "stage",
        "weight_kg",
        "ship_to.*",
        "parcel_ids",
        F.nullif(F.col("labels")["dock"], F.lit("")).alias("dock"),
    )
    return union_inputs(
        loaded_df,
        work.published(dead_letter_topic).select(
            "message_id", F.lit(False).alias("loaded")
        ),
    )


def ingest_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages from all topics into a raw table, deduplicating redeliveries."""
    work = Workspace(spark, data_dir)
    table = work.table("raw_messages")
    ingest.ingest_without_redeliveries(spark, work.input_topic(), table, work.run())
    return table.read(spark).select(
        "topic",
        "message_id",
        "ordering_key",
        "publish_time",
        F.hex("payload").alias("payload_hex"),
    )


def read_notified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change files referenced by file notifications.

    Return one row per notification and file line.
    """
    work = Workspace(spark, data_dir)
    table = work.table("announced_lines")
    ingest.notified_files_to_table(
        spark, work.input_notifications(), work.change_files().folder, table, work.run()
    )
    return table.read(spark)


# DuckDB reference queries that the tests use to verify the plan results.

INGEST_WITHOUT_REDELIVERIES_SQL = """
SELECT DISTINCT topic, message_id, ordering_key, publish_time, hex(payload) AS payload_hex
FROM messages
"""

READ_NOTIFIED_FILES_SQL = """
SELECT message_id, file_path, line_no, line
FROM messages JOIN change_lines ON attributes['objectId'] = file_path
WHERE topic = 'file_events'
    AND attributes['eventType'] = 'OBJECT_FINALIZE' AND attributes['bucketId'] = 'landing'
"""
