"""Event time, replay and five-minute window plans for message topics and the keyed log."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import audits, messaging, windows
from millrace.operators.messages import attribute_pairs
from millrace.plans.workspace import Workspace
from millrace.sinks.files import WindowedFileSink
from millrace.sources.messages import LOG_POSITION_COLUMNS

_ARCHIVED = "attributes map<string,string>, timestamp long"


def messages_to_windowed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log messages as text and return each written line with its folder."""
    workspace = Workspace(spark, data_dir)
    sink = WindowedFileSink(workspace.path("archive"), "text")
    windows.messages_to_windowed_files(
        spark, [workspace.input_topic("logs")], sink, workspace.run()
    )
    return workspace.written_files(sink.location, "text", "line string").select(
        "folder", "line"
    )


def messages_to_windowed_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive full messages from all topics as Avro and return each record with its folder."""
    workspace = Workspace(spark, data_dir)
    sink = WindowedFileSink(workspace.path("archive"), "avro")
    windows.messages_to_windowed_files(
        spark, [workspace.input_topic()], sink, workspace.run()
    )
    return workspace.written_files(
        sink.location, "avro", f"message binary, {_ARCHIVED}"
    ).select(
        "folder",
        F.hex("message").alias("message_hex"),
        attribute_pairs(F.col("attributes")).alias("attribute_pairs"),
        F.col("timestamp").alias("timestamp_ms"),
    )


def keyed_log_to_windowed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the meter readings as Parquet and return each record with its folder."""
    workspace = Workspace(spark, data_dir)
    sink = WindowedFileSink(workspace.path("archive"), "parquet")
    windows.keyed_log_to_windowed_files(
        spark, workspace.input_log(), sink, workspace.run()
    )
    return workspace.written_files(
        sink.location, "parquet", f"message string, {_ARCHIVED}"
    ).select(
        "folder",
        "message",
        F.get(F.map_keys("attributes"), 0).alias("attribute_key"),
        F.get(F.map_values("attributes"), 0).alias("attribute_value"),
        F.col("timestamp").alias("timestamp_ms"),
    )


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log topic's records in five-minute windows with a ten-minute watermark."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("window_counts")
    windows.count_log_windows(
        spark, workspace.input_log(topic_prefix=""), table, workspace.run()
    )
    return table.read(spark)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late log records using a ten-minute watermark per partition."""
    log = Workspace(spark, data_dir).input_log(topic_prefix="")
    return audits.audit_lateness(spark, log, timedelta(minutes=10))


def replay_log_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the meter topics from each partition's offset at the start of 1 March 2024."""
    log = Workspace(spark, data_dir).input_log()
    replayed_df = messaging.replay_log(spark, log, datetime(2024, 3, 1, tzinfo=UTC))
    return replayed_df.select(
        *LOG_POSITION_COLUMNS, "start_offset", "record_key", "record_value"
    )


# Equivalent DuckDB queries, which give the expected results in tests.

_FOLDER_SQL = """
strftime(time_bucket(INTERVAL 5 MINUTE, moment) + INTERVAL 5 MINUTE, '%Y/%m/%d/%H/%M') AS folder
"""

MESSAGES_TO_WINDOWED_AVRO_SQL = f"""
SELECT {_FOLDER_SQL}, hex(payload) AS message_hex,
    coalesce(list_sort([concat(e.key, '=', e.value) FOR e IN map_entries(attributes)]), [])
        AS attribute_pairs,
    floor(epoch_us(moment) / 1000)::BIGINT AS timestamp_ms
FROM (SELECT *, publish_time AS moment FROM messages)
"""

KEYED_LOG_TO_WINDOWED_FILES_SQL = f"""
SELECT {_FOLDER_SQL}, record_value AS message,
    if(record_value IS NULL, NULL, coalesce(record_key, '')) AS attribute_key,
    record_value AS attribute_value, floor(epoch_us(moment) / 1000)::BIGINT AS timestamp_ms
FROM (SELECT *, append_time AS moment FROM log_records)
WHERE topic IN ('meters_north', 'meters_south')
"""

ASSIGN_EVENT_TIME_SQL = """
SELECT *, coalesce(event_time < watermark, false) AS is_late FROM (
    SELECT topic, partition_id, log_offset, least(create_time, append_time) AS event_time,
        max(least(create_time, append_time)) OVER (
            PARTITION BY topic, partition_id ORDER BY log_offset
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM log_records)
"""

REPLAY_LOG_FROM_TIME_SQL = """
SELECT topic, partition_id, log_offset,
    min(log_offset) FILTER (append_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00')
        OVER (PARTITION BY topic, partition_id) AS start_offset,
    record_key, record_value
FROM log_records WHERE topic IN ('meters_north', 'meters_south')
QUALIFY log_offset >= start_offset
"""
