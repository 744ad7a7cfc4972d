"""Read-only data quality checks that return their findings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.merges import ChangeOrder, diff_tables
from millrace.operators.rows import project_fields
from millrace.sources.csv import get_distinct_headers, read_headers
from millrace.sources.messages import LOG_POSITION_COLUMNS, KeyedLog, read_keyed_log
from millrace.sources.tables import Source, read_table
from millrace.streaming.event_time import assign_event_time


def audit_replica(
    spark: SparkSession,
    table: Source,
    changelog: Source,
    order: ChangeOrder,
    fields: Sequence[str],
) -> DataFrame:
    """List the keys where a table differs from the state derived from its changelog."""
    compared_fields = [*order.keys, *fields]
    actual_df = project_fields(read_table(spark, table), compared_fields)
    expected_df = order.winners(read_table(spark, changelog)).where(~order.is_delete())
    diff_df = diff_tables(
        actual_df, project_fields(expected_df, compared_fields), order.keys
    )
    finding_labels = {"only_left": "only_in_table", "only_right": "only_in_changes"}
    return diff_df.replace(finding_labels, subset="finding")


def check_csv_headers(
    spark: SparkSession, pattern: str, encoding: str = "UTF-8", strict: bool = False
) -> DataFrame:
    """List the distinct CSV headers per top-level folder. With ``strict``, raise on a mismatch."""
    headers_df = get_distinct_headers(read_headers(spark, pattern, encoding))
    if strict and (mismatch := headers_df.where("NOT folder_ok").first()):
        raise ValueError(
            f"the files of folder {mismatch.folder!r} have different headers"
        )
    return headers_df


def audit_lateness(
    spark: SparkSession, log: KeyedLog, max_delay: timedelta, policy: str = "record"
) -> DataFrame:
    """Report whether each log record would be late with a watermark delay of ``max_delay``."""
    events_df = assign_event_time(read_keyed_log(spark, log), policy, max_delay)
    return events_df.select(*LOG_POSITION_COLUMNS, "event_time", "watermark", "is_late")
