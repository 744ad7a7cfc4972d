"""Jobs that back up, restore and load wide-column tables.

A wide-column table has one row per cell version: ``row_key``, ``family``, ``qualifier``,
``ts_micros`` and ``cell_value``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.arguments import validate_choice
from millrace.functions.columns import column
from millrace.operators.cells import (
    CELL_KEY,
    MAX_CELLS_PER_WRITE,
    WIDE_ROW_SCHEMA,
    cells_to_wide_rows,
    flatten_to_cells,
    mutations_to_cells,
    rows_to_cells,
    wide_rows_to_mutations,
)
from millrace.operators.entities import reject_duplicate_keys
from millrace.operators.failures import split
from millrace.operators.frames import ensure_scan_parallelism
from millrace.sinks.files import write_avro, write_parquet
from millrace.sinks.loads import error_table
from millrace.sources.formats import read_wide_rows
from millrace.sources.tables import Source, read_table
from millrace.tables import Table

_BACKUP_FORMATS = ("avro", "parquet")


def _resolve_cell_timestamp(ts_micros: int | None) -> int:
    return time.time_ns() // 1000 if ts_micros is None else ts_micros


def cells_to_wide_row_files(
    spark: SparkSession,
    source: Source,
    output: str,
    file_format: str = "avro",
    split_above: int | None = None,
) -> None:
    """Back up a table as one record per row key. See ``cells_to_wide_rows`` for very large rows."""
    validate_choice("the backup format", file_format, _BACKUP_FORMATS)
    rows = cells_to_wide_rows(read_table(spark, source), split_above)
    if file_format == "avro":
        write_avro(rows, output, schema=WIDE_ROW_SCHEMA)
    else:
        write_parquet(rows, output)


def wide_row_files_to_cells(
    spark: SparkSession,
    pattern: str,
    target: Table,
    file_format: str = "avro",
    split_large_rows: bool = False,
    action_column: str | None = None,
) -> None:
    """Upsert a backup into a live table. Cells that are not in the backup are left unchanged.

    ``split_large_rows`` splits records into size-limited mutations, repartitioned across tasks.
    """
    validate_choice("the backup format", file_format, _BACKUP_FORMATS)
    rows = read_wide_rows(spark, pattern, file_format)
    if split_large_rows:
        mutations = wide_rows_to_mutations(rows, MAX_CELLS_PER_WRITE).repartition(
            "key", "first"
        )
    else:
        mutations = wide_rows_to_mutations(rows)
    target.keyed(CELL_KEY).upsert(mutations_to_cells(mutations), action_column)


def collection_table_to_cells(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str],
    target: Table,
    separator: str = "#",
    family: str = "default",
    ts_micros: int | None = None,
) -> None:
    """Migrate a table with lists and maps. ``keys`` is its primary key, partition columns first."""
    rows = ensure_scan_parallelism(read_table(spark, source))
    cells = flatten_to_cells(
        rows, keys, family, _resolve_cell_timestamp(ts_micros), separator
    )
    target.keyed(CELL_KEY).upsert(cells)


def table_to_cells(
    spark: SparkSession,
    source: Source,
    key_column: str,
    family: str,
    target: Table,
    ts_micros: int | None = None,
) -> None:
    """Load rows for lookup by key, with one text cell per column.

    Rows with duplicate keys are rejected and appended to the target's error table.
    """
    rows = read_table(spark, source).select(
        column(key_column).alias("key"), F.struct("*").alias("row")
    )
    unique_df, duplicates_df = split(reject_duplicate_keys(rows, ["key"]))
    cells = rows_to_cells(
        unique_df.select("row.*"),
        key_column,
        family,
        _resolve_cell_timestamp(ts_micros),
    )
    target.keyed(CELL_KEY).upsert(cells)
    error_table(target).append(duplicates_df.select("row.*"))
