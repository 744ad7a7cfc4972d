"""Jobs for document collections and keyed entity stores.

An entity store is a table with columns ``namespace_id``, ``kind``, ``entity_name`` and ``body``
(a JSON string).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import json_values
from millrace.functions.coercion import parse_number
from millrace.operators.dead_letters import dead_letter_rows
from millrace.operators.entities import (
    ENTITY_KEY,
    EntityQuery,
    parse_entities,
    read_documents,
    reject_duplicate_keys,
    rows_to_entities,
    profile_schemas,
)
from millrace.operators.failures import decode_text, parse_objects, split_once
from millrace.operators.frames import cached
from millrace.operators.merges import ChangeOrder, delete_by_key
from millrace.operators.messages import message_to_document
from millrace.operators.rows import flatten_documents, json_to_rows
from millrace.operators.transforms import Transform, apply_failsafe_udf, apply_text_udf
from millrace.schemas import Schema, load_schema
from millrace.sinks.files import append_files, write_text
from millrace.sinks.loads import TableLoader, error_table
from millrace.sinks.messages import publish_messages
from millrace.sinks.tables import Dispositions, merge_latest_changes
from millrace.sources.messages import Topic, read_messages_repartitioned
from millrace.sources.tables import Source, read_table
from millrace.sources.text import read_text
from millrace.streaming.runs import Batch, StreamRun
from millrace.tables import Table

UNKNOWN_YEAR = 1900

_TRUNCATE_DISPOSITIONS = Dispositions(write="truncate")


def messages_to_documents(
    spark: SparkSession,
    topic: Topic,
    collection: Table,
    run: StreamRun,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Merge each JSON message with its attributes and append it to a collection."""
    documents_df = message_to_document(read_messages_repartitioned(spark, topic, run))
    if transform is not None:
        documents_df = parse_objects(apply_failsafe_udf(documents_df, transform))
    records_df = documents_df.withColumn(
        "row", F.struct(F.col("text").alias("doc"))
    ).drop("text", "json")
    loader = TableLoader(
        collection, F.col("payload"), F.col("publish_time"), ["message_id"]
    )
    return run.start(records_df, loader.prepare(records_df))


def _upsert_unique(
    entities_df: DataFrame, store: Table, error_path: str, action_column: str | None
) -> None:
    with (
        cached(entities_df) as cached_df,
        split_once(reject_duplicate_keys(cached_df, ENTITY_KEY)) as (
            valid_df,
            invalid_df,
        ),
    ):
        store.keyed(ENTITY_KEY).upsert(valid_df.drop("original"), action_column)
        rejected_df = invalid_df.select(
            "original", F.col("failure.step").alias("reason"), "failure.error"
        )
        append_files(rejected_df, error_path, "json")


def text_files_to_entities(
    spark: SparkSession,
    pattern: str,
    store: Table,
    error_path: str,
    transform: Transform | None = None,
    action_column: str | None = None,
) -> None:
    """Upsert entities from JSON Lines files, rejecting all lines that share a key."""
    lines_df = read_text(spark, pattern).select(F.col("line").alias("original"))
    entities_df = parse_entities(
        apply_failsafe_udf(decode_text(lines_df, F.col("original")), transform)
    )
    _upsert_unique(entities_df.drop("text"), store, error_path, action_column)


def table_to_entities(
    spark: SparkSession,
    source: Source,
    key_column: str,
    kind: str,
    store: Table,
    error_path: str,
    namespace: str = "",
) -> None:
    """Upsert rows as entities, rejecting rows whose key is null, too long or duplicated."""
    entities_df = rows_to_entities(
        read_table(spark, source), key_column, kind, namespace
    )
    _upsert_unique(entities_df, store, error_path, None)


def message_stream_to_entities(
    spark: SparkSession,
    topic: Topic,
    store: Table,
    run: StreamRun,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Upsert a stream of entity messages into a store.

    The latest message per key by publish time is kept, even if messages arrive out of order.
    """
    order = ChangeOrder(ENTITY_KEY, ["publish_time", "message_id"])
    store_columns = [*ENTITY_KEY, "body", *order.sequence]
    messages_df = decode_text(
        read_messages_repartitioned(spark, topic, run), F.col("payload")
    )
    entities_df = parse_entities(apply_failsafe_udf(messages_df, transform)).drop(
        "text"
    )
    store.create(entities_df.select(store_columns).schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(batch_df) as (valid_df, invalid_df):
            merge_latest_changes(store, valid_df.select(store_columns), order, batch)
            rejected_df = dead_letter_rows(
                invalid_df, F.col("payload"), F.col("publish_time"), ["message_id"]
            )
            error_table(store).append(rejected_df, batch)

    return run.start(entities_df, upsert_batch)


def _read_selected_entities(
    spark: SparkSession, store: Source, query: EntityQuery, transform: Transform | None
) -> DataFrame:
    return apply_text_udf(read_documents(read_table(spark, store), query), transform)


def entities_to_messages(
    spark: SparkSession,
    store: Source,
    query: EntityQuery,
    target: Topic,
    transform: Transform | None = None,
) -> None:
    """Publish the selected entities as JSON with their key and properties."""
    publish_messages(
        _read_selected_entities(spark, store, query, transform).select(
            F.col("text").alias("payload")
        ),
        target,
    )


def entities_to_text(
    spark: SparkSession,
    store: Source,
    query: EntityQuery,
    output: str,
    transform: Transform | None = None,
    shards: int | None = None,
) -> None:
    """Export the selected entities as lines that ``text_files_to_entities`` can load."""
    write_text(
        _read_selected_entities(spark, store, query, transform).select("text"),
        output,
        shards,
    )


def entities_to_table(
    spark: SparkSession,
    store: Source,
    query: EntityQuery,
    transform: Transform,
    schema: Schema,
    table: Table,
) -> None:
    """Overwrite a table with the selected entities, flattened by the transform.

    If the transform raises, the job fails and the table is left unchanged.
    """
    records_df = json_to_rows(
        _read_selected_entities(spark, store, query, transform), load_schema(schema)
    )
    TableLoader(
        table, F.col("text"), F.current_timestamp(), dispositions=_TRUNCATE_DISPOSITIONS
    )(records_df)


def delete_entities(
    spark: SparkSession,
    store: Table,
    query: EntityQuery,
    user_filter: Transform | None = None,
) -> None:
    """Delete the selected entities, except those for which ``user_filter`` returns nothing."""
    with cached(
        _read_selected_entities(spark, store, query, user_filter).select(ENTITY_KEY)
    ) as delete_keys_df:
        store.keyed(ENTITY_KEY).update(
            delete_keys_df,
            lambda existing_df: delete_by_key(existing_df, delete_keys_df, ENTITY_KEY),
        )


def count_entity_schemas(
    spark: SparkSession, store: Source, output: str, query: EntityQuery = EntityQuery()
) -> None:
    """Write one JSON line with ``kind``, ``schema`` and ``count`` per type signature."""
    schema_counts_df = profile_schemas(query.of(read_table(spark, store)))
    record = F.struct(
        "kind", F.col("signature").alias("schema"), F.col("entity_count").alias("count")
    )
    write_text(schema_counts_df.select(F.to_json(record)), output)


def _overwrite_with_documents(records_df: DataFrame, table: Table) -> None:
    passthrough_columns = ["namespace_id", "entity_name"]
    TableLoader(
        table,
        F.col("text"),
        F.current_timestamp(),
        passthrough_columns,
        _TRUNCATE_DISPOSITIONS,
    )(records_df)


def documents_to_table(
    spark: SparkSession,
    store: Source,
    collection: EntityQuery,
    schema: Schema,
    table: Table,
) -> None:
    """Overwrite a table with the documents that match a nested schema, quarantining the rest."""
    _overwrite_with_documents(
        json_to_rows(collection.of(read_table(spark, store)), load_schema(schema)),
        table,
    )


def _release_year(film: Column) -> Column:
    year = json_values.member(film, "year")
    year_prefix = F.regexp_substr(json_values.string(year), F.lit(r"(?s)\A.{4}"))
    candidates = [
        json_values.typed(year, IntegerType()),
        parse_number(year_prefix, LongType()),
    ]
    return F.when(
        json_values.has_value(year), F.coalesce(*candidates, F.lit(UNKNOWN_YEAR))
    )


MOVIE_FIELDS = {
    "title": lambda film: json_values.string(film, "title"),
    "lead_actor": lambda film: json_values.string(
        F.try_variant_get(film, "$.cast[0]", "variant")
    ),
    "release_year": _release_year,
    "plot": lambda film: json_values.string(film, "plot"),
}


def flatten_documents_to_table(
    spark: SparkSession,
    store: Source,
    collection: EntityQuery,
    table: Table,
    fields: Mapping[str, Callable[[Column], Column]] = MOVIE_FIELDS,
) -> None:
    """Overwrite a table with loosely typed documents, flattened using one extractor per column."""
    _overwrite_with_documents(
        flatten_documents(collection.of(read_table(spark, store)), fields), table
    )
