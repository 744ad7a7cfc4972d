"""Document store plans that import, export and modify movies, profiles and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json_text, json_values
from millrace.jobs import documents
from millrace.operators import entities
from millrace.operators.entities import ENTITY_KEY, EntityQuery, parse_entities
from millrace.operators.frames import evaluate_once, union_inputs
from millrace.operators.transforms import dump_object, load_object
from millrace.plans.workspace import Workspace

PROFILE = "entity_name string not null, handle string, age long, is_public boolean, city string"
MOVIE = "title string, year long, cast array<string>, rating struct<stars double, votes long>"

# The start of 1 March 2024 in epoch seconds.
SESSIONS_EXPIRED_BEFORE = 1709251200


def only_public(text: str) -> str | None:
    return text if load_object(text)["properties"].get("public") is True else None


def unless_kept(text: str) -> str | None:
    return None if load_object(text)["properties"].get("keep") is True else text


def flatten_profile(text: str) -> str:
    """Flatten a profile entity, setting properties with an unexpected type to null."""
    entity = load_object(text)
    properties = entity["properties"]
    age = _value_if_type(properties.get("age"), int)
    home = _value_if_type(properties.get("home"), dict) or {}
    return dump_object(
        {
            "entity_name": entity["key"]["name"],
            "handle": _value_if_type(properties.get("handle"), str),
            "age": age if age is not None and -(2**63) <= age < 2**63 else None,
            "is_public": _value_if_type(properties.get("public"), bool),
            "city": _value_if_type(home.get("city"), str),
        }
    )


def _value_if_type(value: object, kind: type) -> object:
    return value if type(value) is kind else None


def _property_names() -> Column:
    return json_text.member_names(F.col("body")).alias("property_names")


def messages_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store purchase messages and their attributes as documents.

    Return one row per message, whether stored or dead-lettered.
    """
    workspace = Workspace(spark, data_dir)
    collection = workspace.table("purchases")
    documents.messages_to_documents(
        spark, workspace.input_topic("purchases"), collection, workspace.run()
    )
    stored_df = collection.read(spark).select(
        "message_id",
        F.lit(True).alias("stored"),
        json_text.member_names(F.col("doc")).alias("member_names"),
        json_values.string(F.parse_json("doc"), "currency").alias("currency"),
        "doc",
    )
    return union_inputs(
        stored_df,
        workspace.errors(collection).select("message_id", F.lit(False).alias("stored")),
    )


def text_files_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity files into the store and return all entities with their merge action."""
    workspace = Workspace(spark, data_dir)
    store = workspace.table("entities", workspace.input("entities"))
    documents.text_files_to_entities(
        spark,
        workspace.text_files("entities"),
        store,
        workspace.path("rejected"),
        action_column="origin",
    )
    parsed_df = evaluate_once(store.read(spark), json=json_values.parse(F.col("body")))
    property_names = F.when(json_values.is_object(F.col("json")), _property_names())
    return parsed_df.select(
        *ENTITY_KEY, "origin", property_names.alias("property_names"), "body"
    )


def message_stream_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of entity writes to a store and return its entities."""
    workspace = Workspace(spark, data_dir)
    store = workspace.table("entities")
    documents.message_stream_to_entities(
        spark, workspace.input_topic("entity_writes"), store, workspace.run()
    )
    return store.read(spark).select(
        *ENTITY_KEY, "message_id", _property_names(), "body"
    )


def table_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accounts as entities keyed by email and report which were stored or rejected."""
    workspace = Workspace(spark, data_dir)
    store = workspace.table("entities")
    error_path = workspace.path("rejected")
    fields = [
        "email",
        "account_id",
        "holder",
        "score",
        "active",
        "opened_on",
        "updated_at",
        "notes",
    ]
    documents.table_to_entities(
        spark,
        workspace.input("accounts").select(fields),
        "email",
        "account",
        store,
        error_path,
    )
    properties = F.from_json(
        "body", "account_id long, opened_on string, updated_at timestamp, notes string"
    )
    stored_df = (
        store.read(spark)
        .withColumn("properties", properties)
        .select(
            "properties.account_id",
            F.lit("stored").alias("outcome"),
            "entity_name",
            "properties.opened_on",
            "properties.updated_at",
            "properties.notes",
            F.array_contains("unindexed", "notes").alias("notes_unindexed"),
        )
    )
    rejected_df = workspace.written_files(
        error_path, "json", "original string, reason string"
    ).select(
        F.get_json_object("original", "$.account_id").cast("long").alias("account_id"),
        F.col("reason").alias("outcome"),
    )
    return union_inputs(stored_df, rejected_df)


def entities_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the profiles in the default namespace, flattened by a UDF."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("profiles")
    documents.entities_to_table(
        spark,
        workspace.input_path("entities"),
        EntityQuery("profile", ""),
        flatten_profile,
        PROFILE,
        table,
    )
    return table.read(spark)


def entities_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the public profiles in the ``north`` namespace and return the parsed messages."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("profiles")
    documents.entities_to_messages(
        spark,
        workspace.input_path("entities"),
        EntityQuery("profile", "north"),
        topic,
        only_public,
    )
    payloads_df = workspace.published(topic).select(
        F.col("payload").cast("string").alias("text")
    )
    return parse_entities(payloads_df).select(
        "entity_name",
        json_values.string(F.parse_json("body"), "handle").alias("handle"),
        _property_names(),
        F.col("text").alias("payload"),
    )


def entities_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default namespace as JSON Lines and return each line with its entity metadata."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("export")
    documents.entities_to_text(
        spark, workspace.input_path("entities"), EntityQuery(namespace=""), output_path
    )
    exported_df = parse_entities(
        workspace.written_files(output_path, "text", "text string")
    )
    return exported_df.select(
        "kind", "entity_name", _property_names(), F.col("text").alias("line")
    )


def entities_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired sessions that are not flagged ``keep`` and return the remaining entities."""
    workspace = Workspace(spark, data_dir)
    store = workspace.table("entities", workspace.input("entities"))
    is_expired = json_values.integer(F.col("json"), "expires") < SESSIONS_EXPIRED_BEFORE
    documents.delete_entities(
        spark, store, EntityQuery("session", "", is_expired), unless_kept
    )
    return store.read(spark).select(*ENTITY_KEY, "body")


def entity_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities of each kind by the recursive type signature of their body."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("census")
    documents.count_entity_schemas(spark, workspace.input_path("entities"), output_path)
    counts_df = workspace.written_files(
        output_path, "json", "kind string, schema string, count long"
    )
    return counts_df.drop("file_path", "folder").toDF(
        "kind", "signature", "entity_count"
    )


def documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the movie documents that conform to a nested schema."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("movies")
    documents.documents_to_table(
        spark, workspace.input_path("entities"), EntityQuery("movie"), MOVIE, table
    )
    movies_df = table.read(spark).withColumnsRenamed(
        {"year": "release_year", "cast": "cast_names"}
    )
    return movies_df.select("*", "rating.*").drop("rating")


def movie_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with all movies, using fallbacks for an invalid lead actor or year."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("movies")
    documents.flatten_documents_to_table(
        spark, workspace.input_path("entities"), EntityQuery("movie"), table
    )
    return table.read(spark).withColumnRenamed("entity_name", "movie_id")


def reject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the line items that a keyed load would reject for having duplicate keys."""
    key_columns = ["l_orderkey", "l_linenumber"]
    line_items_df = (
        Workspace(spark, data_dir).input("lineitem").select(*key_columns, "l_partkey")
    )
    flagged_df = entities.reject_duplicate_keys(line_items_df, key_columns)
    return flagged_df.select(
        *line_items_df.columns, F.col("failure").isNotNull().alias("rejected")
    )


# Equivalent DuckDB queries, used by the tests to verify the plans' results.

REJECT_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey,
    count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS rejected
FROM lineitem
"""
