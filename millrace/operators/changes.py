"""Normalise CDC events from different sources into a common schema.

A normalised change has the ``METADATA_SCHEMA`` columns and the changed row: as JSON ``members``
when tables with unknown schemas are mixed, or as the struct ``payload`` when the source is typed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions import json_text, json_values
from millrace.functions.columns import floor_div, is_true
from millrace.functions.keys import row_id_key
from millrace.functions.times import (
    UTC_TIME,
    format_iso_duration,
    format_iso_timestamp,
    parse_instant,
)
from millrace.operators.failures import fail_when, parse_objects, split
from millrace.operators.frames import evaluate_once
from millrace.operators.rows import json_to_members, json_to_rows, row_json

METADATA_SCHEMA = StructType(
    [
        StructField(f"_metadata_{name}", data_type)
        for name, data_type in {
            "uuid": StringType(),
            "stream": StringType(),
            "timestamp": LongType(),
            "read_timestamp": LongType(),
            "read_method": StringType(),
            "source_type": StringType(),
            "schema": StringType(),
            "table": StringType(),
            "change_type": StringType(),
            "primary_keys": ArrayType(StringType()),
            "deleted": BooleanType(),
            "log_file": StringType(),
            "log_position": LongType(),
            "row_id": StringType(),
            "scn": LongType(),
            "ssn": LongType(),
            "rs_id": StringType(),
            "tx_id": StringType(),
        }.items()
    ]
)

# Columns that order the changes to a row. Each source type populates only those that apply to it.
SOURCE_SEQUENCE = [
    "_metadata_timestamp",
    "_metadata_log_file",
    "_metadata_log_position",
    "_metadata_scn",
]

_TIMESTAMP_FIELDS = ("source_timestamp", "read_timestamp")
ENVELOPE_FIELDS = (
    "uuid",
    "stream_name",
    *_TIMESTAMP_FIELDS,
    "read_method",
    "source_metadata",
    "payload",
)

# Maps the operation codes of nested (before/after) change events to operation names.
OPERATIONS = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "READ"}

# Envelope fields that are copied as is.
_COPIED_FIELDS = """
    uuid string, stream_name string, read_method string,
    source_metadata struct<
        database string, schema string, table string, change_type string,
        primary_keys array<string>, is_deleted boolean, log_file string, log_position long,
        row_id string, scn long, ssn long, rs_id string, tx_id string>
"""

# Source fields that are read only if their JSON type matches. A cast would accept "true" or 1.5.
_STRICT_FIELDS = {
    "table": json_values.string,
    "is_deleted": json_values.boolean,
    "log_position": json_values.integer,
    "scn": json_values.integer,
    "ssn": json_values.integer,
}


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a JSON timestamp (epoch millis or UTC string) to epoch seconds, or 0 if invalid."""
    from_text = F.unix_seconds(parse_instant(json_values.string(timestamp), UTC_TIME))
    return F.coalesce(
        floor_div(json_values.integer(timestamp), 1000), from_text, F.lit(0)
    )


def _metadata(
    event: Column,
    get_source_field: Callable[[str], Column],
    source_timestamp: Column,
    read_timestamp: Column,
    mysql_variants: bool = False,
) -> dict[str, Column]:
    """Build the metadata columns from envelope fields, source fields and epoch-second timestamps."""
    source_type = F.substring_index(event["read_method"], "-", 1)
    is_mysql = is_true(
        source_type.startswith("mysql") if mysql_variants else source_type == "mysql"
    )
    values = {
        "uuid": event["uuid"],
        "stream": event["stream_name"],
        "timestamp": source_timestamp,
        "read_timestamp": read_timestamp,
        "read_method": event["read_method"],
        "source_type": source_type,
        "schema": F.when(is_mysql, get_source_field("database")).otherwise(
            get_source_field("schema")
        ),
        "table": get_source_field("table"),
        "change_type": get_source_field("change_type"),
        "primary_keys": get_source_field("primary_keys"),
        "deleted": is_true(get_source_field("is_deleted")),
        **{
            name: F.when(is_mysql, get_source_field(name))
            for name in ("log_file", "log_position")
        },
        **{
            name: F.when(~is_mysql, get_source_field(name))
            for name in ("row_id", "scn", "ssn", "rs_id", "tx_id")
        },
    }
    return {f"_metadata_{name}": value for name, value in values.items()}


def normalize_change_json(
    records: DataFrame,
    lowercase: bool = False,
    copy_columns: Mapping[str, str] | None = None,
    hash_row_id: bool = False,
    stream: str | None = None,
    keep_source: bool = False,
    all_deletes: bool = False,
    mysql_variants: bool = False,
) -> DataFrame:
    """Normalise the JSON change envelopes in ``text``.

    A payload is required unless the event deletes a row identified by its row id; without one,
    ``members`` is null. ``copy_columns`` copies members or metadata columns to new members.
    ``hash_row_id`` replaces the row id with its 64-bit key, and ``stream`` overrides the stream
    name. ``keep_source`` adds the full source metadata as the JSON string ``_metadata_source``.

    ``all_deletes`` makes the payload optional for every delete. ``mysql_variants`` uses MySQL log
    positions for any source type that starts with ``mysql``, such as ``mysql8``.
    """
    event = F.col("json")
    has_payload = json_values.is_object(json_values.member(event, "payload"))
    strict_columns = [
        extract(event, "source_metadata", name).alias(name)
        for name, extract in _STRICT_FIELDS.items()
    ]
    unpacked = evaluate_once(
        parse_objects(records),
        _copied=event.try_cast(f"struct<{_COPIED_FIELDS}>"),
        _strict=F.struct(*strict_columns),
        _payload=F.when(has_payload, json_text.member(F.col("text"), "payload")),
    )

    def get_source_field(name: str) -> Column:
        return F.col(
            "_strict" if name in _STRICT_FIELDS else "_copied.source_metadata"
        )[name]

    timestamps = [
        epoch_seconds(json_values.member(event, name)) for name in _TIMESTAMP_FIELDS
    ]
    metadata = _metadata(
        F.col("_copied"), get_source_field, *timestamps, mysql_variants
    )
    has_primary_key = is_true(F.size(metadata["_metadata_primary_keys"]) > 0)
    keyed_by_row_id = get_source_field("row_id").isNotNull() & ~has_primary_key
    payload_optional = metadata["_metadata_deleted"] & (keyed_by_row_id | all_deletes)
    reason = F.when(F.col("_payload").isNull() & ~payload_optional, "no payload")
    changes = fail_when(unpacked, "normalize", reason).withColumns(metadata)
    if stream:
        changes = changes.withColumn("_metadata_stream", F.lit(stream))
    if keep_source:
        source_json = F.to_json(json_values.member(event, "source_metadata"))
        changes = changes.withColumn("_metadata_source", source_json)
    if hash_row_id:
        changes = changes.withColumn(
            "_metadata_row_id", row_id_key(F.col("_metadata_row_id"))
        )

    members = json_text.members(F.col("_payload"))
    if lowercase:
        members = F.transform_keys(members, lambda name, _: F.lower(name))
    changes = changes.withColumn("members", members)
    copied_members = {
        target: (
            json_text.encode(F.col(source))
            if source in metadata
            else F.col("members")[source]
        )
        for source, target in (copy_columns or {}).items()
    }
    if copied_members:
        merged_members = json_text.with_members(F.col("members"), copied_members)
        changes = changes.withColumn(
            "members", F.map_filter(merged_members, lambda _, value: value.isNotNull())
        )
    return changes.drop("json", "_copied", "_strict", "_payload")


def require_payload(changes: DataFrame) -> DataFrame:
    return fail_when(
        changes, "normalize", F.when(F.col("members").isNull(), "no payload")
    )


def to_flat_change_json(
    metadata_columns: Sequence[str] = METADATA_SCHEMA.names,
) -> Column:
    """Serialise a normalised change as a flat JSON object of its members and ``metadata_columns``."""
    values = {name: json_text.encode(F.col(name)) for name in metadata_columns}
    return json_text.object_from_map(
        json_text.with_members(json_text.map_or_empty(F.col("members")), values)
    )


def parse_flat_changes(records: DataFrame) -> DataFrame:
    """Parse ``text`` produced by ``to_flat_change_json`` back into normalised changes."""
    parsed = json_to_rows(json_to_members(records), METADATA_SCHEMA)
    values = {
        **{name: F.col("row")[name] for name in METADATA_SCHEMA.names},
        "_metadata_deleted": is_true(F.col("row._metadata_deleted")),
        "members": json_text.without_members(F.col("members"), METADATA_SCHEMA.names),
    }
    return parsed.withColumns(values).drop("row")


def row_key() -> Column:
    """Return a change's primary key values as strings, or its row id if it has no primary key.

    The result is null if any key component is missing.
    """
    key_names = F.col("_metadata_primary_keys")
    key_values = F.transform(
        key_names, lambda name: json_text.as_text(F.col("members")[name])
    )
    key_parts = F.when(F.size(key_names) > 0, key_values).otherwise(
        F.array("_metadata_row_id")
    )
    return F.when(F.forall(key_parts, lambda part: part.isNotNull()), key_parts)


def normalize_logical_types(record: Column, schema: StructType) -> Column:
    """Convert a typed record's dates, times and decimals to canonical strings.

    The conversion depends on each column's data type and the Avro type name in its metadata.
    Arrays and Avro ``fixed`` values have no canonical form and are dropped.
    """
    supported_fields = [
        field
        for field in schema
        if not isinstance(field.dataType, ArrayType)
        and field.metadata.get("avro") != "fixed"
    ]
    values = [
        _normalize_logical_value(record[field.name], field).alias(field.name)
        for field in supported_fields
    ]
    return F.when(record.isNotNull(), F.struct(*values))


def _normalize_logical_value(value: Column, field: StructField) -> Column:
    match field.metadata.get("avro"), field.dataType:
        case _, DateType() | DecimalType():
            return value.try_cast("string")
        case _, TimestampType() | TimestampNTZType():
            return format_iso_timestamp(value.cast("timestamp"))
        case "time-micros", _:
            return format_iso_duration(value)
        case "time-millis", _:
            return format_iso_duration(value.cast("long") * 1000)
        case "timestampTz", StructType(fields=[instant, offset]):
            is_epoch_micros = instant.dataType == LongType()
            timestamp = (
                F.timestamp_micros(value[instant.name])
                if is_epoch_micros
                else value[instant.name]
            )
            return format_iso_timestamp(timestamp, value[offset.name])
        case "calendarDate", StructType():
            return (
                F.format_string(
                    "%04d-%02d-%02d", value["year"], value["month"], value["day"]
                )
                .try_cast("date")
                .cast("string")
            )
        case "varchar" | "year", StructType(fields=[value_field, *_]):
            return value[value_field.name]
    return value


def normalize_change_avro(records: DataFrame) -> DataFrame:
    """Normalise typed change envelopes, preserving any non-envelope columns."""
    event = _cast_by_name(
        F.struct("*"), records.schema, StructType.fromDDL(_COPIED_FIELDS)
    )
    metadata = _metadata(
        event,
        event["source_metadata"].getField,
        *map(F.unix_seconds, _TIMESTAMP_FIELDS),
    )
    payload = normalize_logical_types(
        F.col("payload"), records.schema["payload"].dataType
    )
    normalized = records.withColumns({"payload": payload, **metadata})
    return normalized.drop(*[name for name in ENVELOPE_FIELDS if name != "payload"])


def _cast_by_name(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    """Cast a value to ``target_type``, matching struct fields by name. Missing fields are null."""
    if source_type is None:
        return F.lit(None).cast(target_type)
    if not isinstance(target_type, StructType):
        return value.cast(target_type)
    field_types = {field.name: field.dataType for field in source_type}
    return F.struct(
        *[
            _cast_by_name(
                value[field.name], field_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in target_type
        ]
    )


def envelopes_to_json(records: DataFrame) -> DataFrame:
    """Serialise typed change envelopes to JSON in ``text``, so different tables can be unioned."""
    timestamps = {
        name: F.unix_millis(name)
        for name in _TIMESTAMP_FIELDS
        if (name, "timestamp") in records.dtypes
    }
    payload = normalize_logical_types(
        F.col("payload"), records.schema["payload"].dataType
    )
    envelope_columns = [name for name in ENVELOPE_FIELDS if name in records.columns]
    normalized = records.withColumns({**timestamps, "payload": payload})
    return normalized.withColumn("text", row_json(envelope_columns)).drop(
        *envelope_columns
    )


def normalize_nested_changes(records: DataFrame) -> DataFrame:
    """Convert before/after log records to changelog rows, dropping any that are not change events."""
    parsed = split(
        parse_objects(records.withColumn("text", F.col("record_value")))
    ).good
    operation_names = F.create_map(
        *[F.lit(text) for pair in OPERATIONS.items() for text in pair]
    )
    has_after_image = json_values.is_object(json_values.member(F.col("json"), "after"))
    changes = parsed.select(
        F.col("topic").alias("table_name"),
        "partition_id",
        "log_offset",
        operation_names[json_values.string(F.col("json"), "op")].alias("operation"),
        json_values.integer(F.col("json"), "ts_ms").alias("timestamp_ms"),
        F.col("record_key").alias("primary_key"),
        F.when(has_after_image, json_text.member(F.col("text"), "after")).alias(
            "full_record"
        ),
    )
    return changes.where(F.col("operation").isNotNull())


def extract_table_schemas(nested_changes: DataFrame) -> DataFrame:
    """Return the distinct key and row column lists found in each table's changes."""
    upserts = nested_changes.where(
        (F.col("operation") != "DELETE") & F.col("full_record").isNotNull()
    )
    key = F.col("primary_key")
    key_names = F.when(
        json_values.is_object(F.col("_key")), json_text.member_names(key)
    )
    signatures = evaluate_once(upserts, _key=json_values.parse(key)).select(
        "table_name",
        F.concat_ws(",", key_names).alias("key_columns"),
        F.concat_ws(",", json_text.member_names(F.col("full_record"))).alias(
            "row_columns"
        ),
    )
    return signatures.distinct()
