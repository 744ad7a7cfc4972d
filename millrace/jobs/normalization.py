"""Batch jobs that convert stored CDC lines to normalized change events or typed mutations.

Both read a table with the columns ``file_path``, ``line_no`` and ``line``. Invalid lines are
written to the target's error table with the failure reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json_text
from millrace.operators.changes import METADATA_SCHEMA, normalize_change_json
from millrace.operators.frames import ensure_scan_parallelism
from millrace.operators.mutations import changes_to_mutations
from millrace.schemas import TableSpec
from millrace.sinks.loads import TableLoader
from millrace.sources.tables import Source, read_table
from millrace.tables import Table


def _records(spark: SparkSession, source: Source) -> DataFrame:
    return ensure_scan_parallelism(read_table(spark, source)).select(
        "file_path", "line_no", F.col("line").alias("text")
    )


def _load(records: DataFrame, target: Table) -> None:
    lineage_columns = ["file_path", "line_no"]
    TableLoader(target, F.col("text"), F.current_timestamp(), lineage_columns)(
        records.select(*lineage_columns, "text", "row", "failure")
    )


def normalize_change_lines(
    spark: SparkSession,
    source: Source,
    target: Table,
    lowercase: bool = False,
    copy_columns: Mapping[str, str] | None = None,
) -> None:
    """Append each change event's metadata columns and its row as a JSON string in ``payload``."""
    changes = normalize_change_json(_records(spark, source), lowercase, copy_columns)
    payload = json_text.object_from_map(F.col("members")).alias("payload")
    _load(changes.withColumn("row", F.struct(payload, *METADATA_SCHEMA.names)), target)


def change_lines_to_mutations(
    spark: SparkSession, source: Source, spec: TableSpec, target: Table
) -> None:
    """Append the changes of one source table as upserts and deletes, typed by its spec."""
    changes = normalize_change_json(_records(spark, source), lowercase=True)
    table_changes = changes.where(
        (F.col("_metadata_table") == spec.name) & F.col("members").isNotNull()
    )
    _load(
        changes_to_mutations(table_changes, spec).withColumnRenamed("mutation", "row"),
        target,
    )
