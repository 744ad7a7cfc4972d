"""Operators for entities: schemaless JSON documents keyed by namespace, kind and name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from millrace.codecs.json_signature import object_signature
from millrace.functions import json_text, json_values
from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.columns import column, columns, coalesce_strings, is_true
from millrace.operators.failures import (
    fail_when,
    parse_objects,
    split,
    with_failure_column,
)
from millrace.operators.frames import broadcast_if_small, evaluate_once
from millrace.operators.rows import JSON_OPTIONS, row_json

ENTITY_KEY = ["namespace_id", "kind", "entity_name"]

# Maximum length of a key name or an indexed string in the document store, in UTF-8 bytes.
MAX_INDEXED_BYTES = 1500

_PROPERTY_TYPES = (
    StringType
    | BooleanType
    | IntegralType
    | FloatType
    | DoubleType
    | BinaryType
    | DateType
    | TimestampType
    | TimestampNTZType
)

# Match everything up to and including the next string value or number, respectively.
_STRING_VALUE = rf'\G((?:[^"]+|{json_text.STRING}\s*+:)*+){json_text.STRING}'
_NUMBER_VALUE = rf'\G((?:[^"\d-]+|{json_text.STRING})*+)-?\d++([.eE]?)[\deE+-]*+'


@dataclass(frozen=True)
class EntityQuery:
    """A query over entities. ``where`` is a predicate on the parsed body, the variant ``json``."""

    kind: str | None = None
    namespace: str | None = None
    where: Column | str | None = None

    def of(self, entities: DataFrame) -> DataFrame:
        """Return matching entities with their body as ``text``. Non-object bodies are marked failed."""
        for name, filter_value in (
            ("kind", self.kind),
            ("namespace_id", self.namespace),
        ):
            if filter_value is not None:
                entities = entities.where(F.col(name) == filter_value)
        parsed = parse_objects(
            entities.select(*ENTITY_KEY, F.col("body").alias("text"))
        )
        return parsed if self.where is None else parsed.where(self.where)


def read_documents(
    entities: DataFrame, query: EntityQuery = EntityQuery()
) -> DataFrame:
    """Return each matching entity's key, plus a JSON line of its key and properties in ``text``."""
    key = F.struct(
        F.col("namespace_id").alias("namespace"),
        "kind",
        F.col("entity_name").alias("name"),
    )
    line = json_text.object_from_columns(
        {"key": F.to_json(key), "properties": json_text.compact(F.col("text"))}
    )
    return split(query.of(entities)).good.select(*ENTITY_KEY, line.alias("text"))


def parse_entities(records: DataFrame) -> DataFrame:
    """Parse lines produced by ``read_documents`` into the key columns and ``body``."""
    key = json_values.member(F.col("json"), "key")
    has_namespace = json_values.has_value(json_values.member(key, "namespace"))
    has_properties = json_values.is_object(
        json_values.member(F.col("json"), "properties")
    )
    entities = evaluate_once(
        parse_objects(records),
        namespace_id=F.when(
            has_namespace, json_values.string(key, "namespace")
        ).otherwise(""),
        kind=json_values.string(key, "kind"),
        entity_name=json_values.string(key, "name"),
        body=F.when(has_properties, json_text.member(F.col("text"), "properties")),
    )
    has_key = (
        F.col("namespace_id").isNotNull()
        & (F.col("kind") != "")
        & (F.col("entity_name") != "")
    )
    reason = F.when(~is_true(has_key), "no complete key").when(
        F.col("body").isNull(), "no properties"
    )
    return fail_when(entities, "validate", reason).drop("json")


def reject_duplicate_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark all records that share a key as failed. ``records`` is scanned twice.

    Key counts are aggregated and joined back to avoid skew: a window function would send all
    records for a hot key to a single task.
    """
    key_counts = (
        split(records).good.groupBy(*columns(keys)).agg(F.count("*").alias("_copies"))
    )
    duplicate_keys = broadcast_if_small(key_counts.where(F.col("_copies") > 1))
    joined = with_failure_column(records).join(duplicate_keys, list(keys), "left")
    reason = F.when(F.col("_copies") > 1, "the key is repeated")
    return fail_when(joined, "duplicate_key", reason).drop("_copies")


def rows_to_entities(
    rows: DataFrame, key_column: str, kind: str, namespace: str = ""
) -> DataFrame:
    """Convert each row to an entity named by ``key_column``, with the other columns as properties.

    ``unindexed`` lists the string properties too long to index, and ``original`` is the row as JSON.
    """
    unsupported_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _PROPERTY_TYPES)
    ]
    if unsupported_columns:
        raise ValueError(
            f"entities cannot hold the columns {', '.join(unsupported_columns)}"
        )
    properties = rows.drop(key_column).dtypes
    json_options = {**JSON_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    unindexed_names = [
        F.when(F.octet_length(column(name)) > MAX_INDEXED_BYTES, name)
        for name, data_type in properties
        if data_type == "string"
    ]
    entities = rows.select(
        F.lit(namespace).alias("namespace_id"),
        F.lit(kind).alias("kind"),
        column(key_column).cast("string").alias("entity_name"),
        F.to_json(
            F.struct(*columns(name for name, _ in properties)), json_options
        ).alias("body"),
        F.array_compact(F.array(*unindexed_names).cast("array<string>")).alias(
            "unindexed"
        ),
        row_json(rows.columns).alias("original"),
    )
    name = F.col("entity_name")
    reasons = [
        F.when(name.isNull(), "the key is null"),
        F.when(F.octet_length(name) > MAX_INDEXED_BYTES, "the key is too long"),
    ]
    return fail_when(entities, "bad_key", coalesce_strings(reasons))


def profile_schemas(documents: DataFrame) -> DataFrame:
    """Count the JSON objects in ``text`` by ``kind`` and recursive type ``signature``.

    Values are first replaced with placeholders and the resulting templates are counted, so only
    the much smaller set of distinct templates is canonicalised in Python. Documents that Spark's
    parser rejected are passed whole, since they may be valid but exceed its depth or size limits.
    """

    def compute_signatures(templates: pa.Array) -> pa.Array:
        signatures = map(object_signature, templates.to_pylist())
        return pa.array(
            [text and text.encode(errors="replace") for text in signatures], pa.string()
        )

    # Replace strings with "" and numbers with 10, 1.0 or 1e0.
    masked_strings = F.regexp_replace("text", _STRING_VALUE, '$1""')
    template = F.regexp_replace(masked_strings, _NUMBER_VALUE, r"$1\1$2\0")
    template = F.when(F.col("failure").isNull(), template).otherwise(
        decode_utf8_lossy(F.col("text"))
    )
    templates = (
        with_failure_column(documents)
        .groupBy("kind", template.alias("outline"))
        .count()
    )
    signature = F.arrow_udf(compute_signatures, "string").asNondeterministic()(
        "outline"
    )
    with_signatures = templates.dropna(subset="outline").withColumn(
        "signature", signature
    )
    grouped = with_signatures.dropna(subset="signature").groupBy("kind", "signature")
    return grouped.agg(F.sum("count").alias("entity_count"))
