"""Plans that prepare logs, stock files and ledger entries for search indexes and log collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json_text, json_values
from millrace.jobs import search
from millrace.operators.frames import evaluate_once, union_inputs
from millrace.plans.workspace import Workspace
from millrace.sinks.bulk_index import BulkFileTarget, read_bulk_index
from millrace.sources.tables import Query

STOCK_COLUMNS = ("sku", "label", "price", "qty", "in_stock")

LEDGER_WITH_HOLDERS = """
SELECT entry_id, account_id, holder, amount, memo, currency
FROM {ledger_entries} LEFT JOIN {accounts} USING (account_id)
"""


def _forward_and_parse_events(work: Workspace, read_metadata: bool) -> DataFrame:
    """Forward log messages and parse the request bodies into one row per event."""
    outbox = work.table("outbox")
    search.messages_to_log_events(
        work.spark,
        work.input_topic("logs"),
        outbox,
        work.topic("dead"),
        work.run(),
        read_metadata=read_metadata,
    )
    id_line_pairs = F.arrays_zip(
        F.col("message_ids").alias("message_id"), F.split("body", "\n").alias("line")
    )
    lines = outbox.read(work.spark).select(
        "sender", "batch_id", "batch_size", F.inline(id_line_pairs)
    )
    return evaluate_once(lines, members=json_text.members(F.col("line")))


def messages_to_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward log messages as collector events and return their timestamps and routing metadata."""
    event = F.col("members")
    return _forward_and_parse_events(
        Workspace(spark, data_dir), read_metadata=True
    ).select(
        "message_id",
        event["time"].cast("long").alias("time_ms"),
        *[
            json_text.string(event[name]).alias(name)
            for name in ("host", "source", "sourcetype")
        ],
        json_text.string(event["index"]).alias("index_name"),
        event["fields"].alias("fields"),
        json_text.string(event["event"]).alias("event"),
    )


def batch_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch log messages across eight senders, 100 per request, and return batch assignments."""
    events = _forward_and_parse_events(Workspace(spark, data_dir), read_metadata=False)
    event_text = json_text.string(F.col("members")["event"]).alias("event")
    return events.select("message_id", event_text, "sender", "batch_id", "batch_size")


def messages_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index log messages as enriched audit documents and summarize each document."""
    work = Workspace(spark, data_dir)
    target = BulkFileTarget(work.path("bulk"))
    search.messages_to_search_index(
        spark,
        work.input_topic("logs"),
        target,
        work.topic("dead"),
        work.run(),
        "audit",
        clock="2024-03-02T00:00:00Z",
    )
    return evaluate_once(
        read_bulk_index(spark, target), json=F.parse_json("document")
    ).select(
        F.col("doc_id").alias("message_id"),
        "index_name",
        json_values.string(F.col("json"), "@timestamp").alias("at_timestamp"),
        json_values.string(F.col("json"), "severity").alias("severity"),
        json_text.member_names(F.col("document")).alias("member_names"),
        F.col("document").alias("doc"),
    )


def csv_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stock files that have the expected header.

    Return one row per record, either indexed or dead-lettered.
    """
    work = Workspace(spark, data_dir)
    target = BulkFileTarget(work.path("bulk"))
    error_table = work.table("dead_letters")
    search.csv_to_search_index(
        spark,
        work.text_files("csv"),
        "stock",
        target,
        error_table,
        header=",".join(STOCK_COLUMNS),
    )
    parsed_doc = F.from_json(
        "document", ", ".join(f"{name} string" for name in STOCK_COLUMNS)
    )
    indexed_df = (
        read_bulk_index(spark, target)
        .withColumn("cells", parsed_doc)
        .select(F.lit(True).alias("indexed"), "cells.*")
    )
    failed_df = error_table.read(spark).where(F.col("failedStep") != "header")
    return union_inputs(
        indexed_df,
        failed_df.select(
            F.lit(False).alias("indexed"), F.col("payloadString").alias("dead_line")
        ),
    )


def table_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index ledger entries joined to their account holders, with one index per currency.

    Return the bulk index actions.
    """
    work = Workspace(spark, data_dir)
    target = BulkFileTarget(work.path("bulk"))
    query = Query(
        LEDGER_WITH_HOLDERS,
        {name: work.input_path(name) for name in ("ledger_entries", "accounts")},
    )
    fields = ["entry_id", "account_id", "holder", "amount", "memo"]
    search.table_to_search_index(
        spark,
        query,
        "'ledger-' || coalesce(currency, 'none')",
        target,
        "entry_id",
        fields,
    )
    parsed_doc = F.from_json(
        "document", "holder string, amount decimal(18,2), memo string"
    )
    actions = read_bulk_index(spark, target).withColumn("values", parsed_doc)
    return actions.select(
        "doc_id", "index_name", "values.*", F.col("document").alias("doc"), "batch_id"
    )
