"""Event time and watermarks for log records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import validate_choice
from millrace.functions.columns import floor_div, is_true
from millrace.operators.ordering import max_before
from millrace.sources.messages import LOG_PARTITION_COLUMNS, LOG_POSITION_COLUMNS

_OFFSETS_PER_BLOCK = 1 << 18


def event_time(policy: str = "record") -> Column:
    """Return the processing time, log append time or record timestamp, depending on ``policy``.

    The record timestamp is capped at the append time, so that a producer whose clock runs ahead
    cannot advance the watermark.
    """
    policies = {
        "processing": F.current_timestamp(),
        "log_append": F.col("append_time"),
        "record": F.least("create_time", "append_time"),
    }
    validate_choice("the time policy", policy, list(policies))
    return policies[policy]


def assign_event_time(
    records: DataFrame, policy: str, max_delay: timedelta
) -> DataFrame:
    """Add ``event_time``, the log partition's ``watermark`` at record arrival, and ``is_late``."""
    events = records.withColumn("event_time", event_time(policy))
    offset = F.col("log_offset")
    running_max = max_before(
        events.groupBy(LOG_POSITION_COLUMNS).agg(
            F.max("event_time").alias("event_time")
        ),
        LOG_PARTITION_COLUMNS,
        [offset],
        "event_time",
        floor_div(offset, _OFFSETS_PER_BLOCK),
    )
    watermarks = running_max.select(
        *LOG_POSITION_COLUMNS, (F.col("max_before") - max_delay).alias("watermark")
    )
    is_late = is_true(F.col("event_time") < F.col("watermark"))
    return events.join(watermarks, LOG_POSITION_COLUMNS).withColumn("is_late", is_late)


def count_per_window(
    records: DataFrame, policy: str, window: str, max_delay: str
) -> DataFrame:
    """Count streaming records per topic and tumbling window.

    State for windows older than the watermark is evicted.
    """
    return (
        records.withColumn("event_time", event_time(policy))
        .withWatermark("event_time", max_delay)
        .groupBy("topic", F.window("event_time", window))
        .agg(F.count("*").alias("record_count"))
        .select("topic", F.col("window.end").alias("window_end"), "record_count")
    )
