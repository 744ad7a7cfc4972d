"""Plans that store, enqueue, replay and retry dead-letter records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions import json_text, json_values
from millrace.jobs import recovery
from millrace.operators.dead_letters import LAST_ERROR, RETRY_COUNT
from millrace.operators.frames import evaluate_once, union_inputs
from millrace.operators.messages import attribute_pairs
from millrace.plans.workspace import Workspace
from millrace.sources.patterns import parent_folder
from millrace.streaming.dead_letter_queue import DeadLetterQueue


def _missing_order_id_error(purchase: Column) -> Column:
    return F.when(
        ~json_values.has_value(json_values.member(purchase, "order_id")),
        "missing order_id",
    )


def _missing_table_error(change: Column) -> Column:
    return F.when(
        json_values.string(change, "_metadata_table").isNull(), '{"reason":"no table"}'
    )


def _read_queue_entries(
    spark: SparkSession, queue: DeadLetterQueue, route: str
) -> DataFrame:
    return evaluate_once(
        queue.lines(spark, route), entry=json_text.members(F.col("line"))
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter purchases that are not JSON objects or lack an order ID.

    Return the messages published to the dead-letter topic.
    """
    work = Workspace(spark, data_dir)
    dead_letter_topic = work.topic("dead")
    recovery.dead_letter_table(
        spark,
        work.input_topic("purchases"),
        _missing_order_id_error,
        work.table("errors"),
        dead_letter_topic,
    )
    return work.published(dead_letter_topic).select(
        "message_id",
        F.hex("payload").alias("payload_hex"),
        attribute_pairs(F.col("attributes")).alias("attribute_pairs"),
    )


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter purchases that are not JSON objects or lack an order ID.

    Return the rows written to the error table.
    """
    work = Workspace(spark, data_dir)
    error_table = work.table("errors")
    recovery.dead_letter_table(
        spark,
        work.input_topic("purchases"),
        _missing_order_id_error,
        error_table,
        work.topic("dead"),
    )
    return error_table.read(spark).select(
        F.col("timestamp").alias("failed_at"),
        F.col("payloadString").alias("payload_string"),
        F.hex("payloadBytes").alias("payload_hex"),
        attribute_pairs(F.map_from_entries("attributes")).alias("attribute_pairs"),
        F.col("errorMessage").alias("error_message"),
        "stacktrace",
    )


def dead_letter_queue_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write change events with no table name to the dead-letter queue and return its entries."""
    work = Workspace(spark, data_dir)
    queue = work.queue()
    recovery.queue_failed_messages(
        spark, work.input_topic("row_changes"), _missing_table_error, queue, work.run()
    )
    entry = F.col("entry")
    return _read_queue_entries(spark, queue, "retry").select(
        parent_folder("file_path").alias("folder"),
        json_text.type_name(entry["message"]).alias("message_type"),
        json_text.type_name(entry["error_message"]).alias("error_type"),
        json_text.string(entry["message"]).alias("message_text"),
        "line",
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored dead-letter queue with a five-retry limit and return each entry's route."""
    work = Workspace(spark, data_dir)
    queue = DeadLetterQueue(storage.join(work.text_files("dlq/retry"), "dlq"))
    retry_topic = work.topic("retries")
    recovery.replay_dead_letters(spark, queue, retry_topic, work.run())

    payload = F.col("payload").cast("string")
    message = F.col("entry")["message"]
    retried_df = work.published(retry_topic).select(
        F.lit("retry"), "attributes", payload, payload
    )
    permanent_failures = _read_queue_entries(spark, queue, "severe").select(
        F.lit("severe"),
        F.from_json(F.col("entry")["found_at"], "map<string,string>"),
        message,
        json_text.as_text(message),
    )
    routed_df = retried_df.union(permanent_failures).toDF(
        "route", "found_at", "message", "record"
    )
    change = F.col("json")
    return evaluate_once(routed_df, json=F.parse_json("message")).select(
        F.concat(F.lit("dlq/retry/"), F.col("found_at")["file_path"]).alias(
            "file_path"
        ),
        F.col("found_at")["line_no"].cast("long").alias("line_no"),
        "route",
        json_values.integer(change, RETRY_COUNT).alias("retry_count"),
        json_values.string(change, LAST_ERROR).alias("error_text"),
        json_values.integer(change, "account_id").alias("account_id"),
        "record",
    )


def retry_until_parents_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts after their parent rows, with up to five retries, and return each outcome."""
    work = Workspace(spark, data_dir)
    table = work.table("accounts")
    queue = work.queue()
    recovery.load_after_parents(
        spark, work.input_path("accounts"), "account_id", "parent_id", table, queue
    )
    entry_schema = f"message struct<account_id long, parent_id long, {RETRY_COUNT} int>"
    permanent_failures = (
        queue.lines(spark, "severe")
        .select(F.from_json("line", entry_schema).alias("entry"))
        .select("entry.message.*")
    )
    outcomes = union_inputs(
        table.read(spark).withColumn("outcome", F.lit("loaded")),
        permanent_failures.withColumn("outcome", F.lit("severe")),
    )
    return outcomes.select(
        "account_id", "parent_id", "outcome", F.col(RETRY_COUNT).alias("retry_count")
    )


# DuckDB reference queries that the tests use to verify the plan results.

RETRY_UNTIL_PARENTS_EXIST_SQL = """
WITH RECURSIVE loaded AS (
    SELECT account_id, 0 AS attempt FROM accounts WHERE coalesce(parent_id = account_id, true)
    UNION ALL
    SELECT child.account_id, attempt + 1
    FROM accounts child JOIN loaded ON child.parent_id = loaded.account_id
    WHERE child.parent_id <> child.account_id AND attempt < 5)
SELECT account_id, parent_id, if(attempt IS NULL, 'severe', 'loaded') AS outcome,
    coalesce(attempt, 6) AS retry_count
FROM accounts LEFT JOIN loaded USING (account_id)
"""
