"""Plans that back up and restore wide-column tables and convert relational tables to cells."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import wide_columns
from millrace.operators.cells import WIDE_ROW_CELLS
from millrace.operators.frames import union_inputs
from millrace.plans.workspace import Workspace
from millrace.session import run_concurrently
from millrace.sinks.files import write_avro
from millrace.sources.formats import read_wide_rows
from millrace.sources.tables import Query

ACCOUNT_TOTALS = """
SELECT account_id, holder, active, coalesce(entries, 0) AS entry_count, total
FROM {accounts}
LEFT JOIN (
    SELECT account_id, count(*) AS entries, sum(amount) AS total
    FROM {ledger_entries} GROUP BY account_id
) USING (account_id)
"""


def cells_to_wide_row_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cells to Avro and Parquet and return each cell with its position in its record."""
    work = Workspace(spark, data_dir)

    def export_and_read(file_format: str) -> DataFrame:
        output_dir = work.path(file_format)
        wide_columns.cells_to_wide_row_files(
            spark, work.input_path("wide_cells"), output_dir, file_format
        )
        return read_wide_rows(spark, output_dir, file_format).withColumn(
            "file_format", F.lit(file_format)
        )

    records = union_inputs(
        *run_concurrently(
            spark, [partial(export_and_read, fmt) for fmt in ("avro", "parquet")]
        )
    )
    records_with_counts = records.withColumn("cell_count", F.size("cells"))
    return records_with_counts.select(
        "*", F.posexplode("cells").alias("cell_no", "cell")
    ).select(
        "file_format",
        F.hex("key").alias("row_key_hex"),
        "cell_no",
        "cell_count",
        "cell.family",
        F.hex("cell.qualifier").alias("qualifier_hex"),
        F.col("cell.timestamp").alias("ts_micros"),
        F.hex("cell.value").alias("value_hex"),
    )


def wide_row_files_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore wide rows into the existing cell table and return every cell with its origin."""
    work = Workspace(spark, data_dir)
    table = work.table("cells", work.input("wide_cells"))
    backup_dir = work.path("backup")
    write_avro(
        work.input("wide_rows").select(
            F.col("row_key").alias("key"), F.col("cells").cast(WIDE_ROW_CELLS)
        ),
        backup_dir,
    )
    wide_columns.wide_row_files_to_cells(
        spark, backup_dir, table, split_large_rows=True, action_column="origin"
    )
    return table.read(spark).select(
        F.hex("row_key").alias("row_key_hex"),
        "family",
        F.hex("qualifier").alias("qualifier_hex"),
        "ts_micros",
        F.hex("cell_value").alias("value_hex"),
        F.replace("origin", F.lit("inserted"), F.lit("added")).alias("origin"),
    )


def _cell_key_as_strings() -> list:
    return [
        F.col("row_key").cast("string"),
        F.col("family"),
        F.col("qualifier").cast("string"),
    ]


def collection_table_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate device states, including their alarm and counter collections, to binary cells."""
    work = Workspace(spark, data_dir)
    table = work.table("cells")
    wide_columns.collection_table_to_cells(
        spark,
        work.input_path("device_states"),
        ["site", "device_id", "serial_no"],
        table,
    )
    return table.read(spark).select(
        *_cell_key_as_strings(), F.hex("cell_value").alias("value_hex")
    )


def table_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts and their ledger totals as text cells, using account ID as the row key."""
    work = Workspace(spark, data_dir)
    table = work.table("cells")
    query = Query(
        ACCOUNT_TOTALS,
        {name: work.input_path(name) for name in ("accounts", "ledger_entries")},
    )
    wide_columns.table_to_cells(spark, query, "account_id", "profile", table)
    return table.read(spark).select(
        *_cell_key_as_strings(), F.col("cell_value").cast("string")
    )


def split_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export wide rows in records of at most 250 cells and count records and cells per row key."""
    work = Workspace(spark, data_dir)
    wide_columns.cells_to_wide_row_files(
        spark, work.input_path("wide_cells"), work.path("backup"), split_above=250
    )
    records = read_wide_rows(spark, work.path("backup"), "avro")
    return records.groupBy(F.hex("key").alias("row_key_hex")).agg(
        F.count("*").alias("record_count"), F.sum(F.size("cells")).alias("cell_count")
    )


# DuckDB reference queries that the tests use to verify the plan results.

CELLS_TO_WIDE_ROW_FILES_SQL = """
SELECT unnest(['avro', 'parquet']) AS file_format, * FROM (
    SELECT hex(row_key) AS row_key_hex,
        row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, ts_micros DESC)::INT - 1
            AS cell_no,
        count(*) OVER (PARTITION BY row_key)::INT AS cell_count,
        family, hex(qualifier) AS qualifier_hex, ts_micros, hex(cell_value) AS value_hex
    FROM wide_cells)
"""

SPLIT_WIDE_ROWS_SQL = """
SELECT hex(row_key) AS row_key_hex, ceil(count(*) / 250)::BIGINT AS record_count,
    count(*) AS cell_count
FROM wide_cells GROUP BY row_key
"""

TABLE_TO_CELLS_SQL = """
SELECT account_id::VARCHAR AS row_key, 'profile' AS family,
    unnest(['holder', 'active', 'entry_count', 'total']) AS qualifier,
    unnest([concat(holder), concat(active), concat(count(entry_id)), concat(sum(amount))])
        AS cell_value
FROM accounts LEFT JOIN ledger_entries USING (account_id) GROUP BY account_id, holder, active
"""
