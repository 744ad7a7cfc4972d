"""Jobs that de-identify data on ingestion. Raw values are never written to tables or reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.columns import column, is_true
from millrace.functions.csv_text import Dialect, split_cells
from millrace.functions.privacy import PiiInspector, Rule
from millrace.operators.failures import fail_when, split_once
from millrace.operators.frames import (
    collect_distinct_values,
    evaluate_once,
    ensure_scan_parallelism,
)
from millrace.operators.rows import project_fields
from millrace.session import run_concurrently
from millrace.sources.tables import Source, read_table
from millrace.sources.text import add_line_numbers, watch_files
from millrace.streaming.runs import Batch, StreamRun
from millrace.tables import Dataset, Table

LINEAGE_COLUMNS = ["_file_path", "_line_no"]

_TABLE_FILE_PATTERN = r"(?:\A|/)(\w+)\.csv\z"


def column_names(header: Sequence[str] | None, num_columns: int) -> list[str]:
    """Sanitize header names: replace whitespace with ``_`` and remove apostrophes and slashes.

    Falls back to numbered columns if the names are invalid, because the line may contain data.
    """
    names = [re.sub(r"['/]", "", re.sub(r"\s", "_", cell)) for cell in header or []]
    valid_names = {name.lower() for name in names if name.isidentifier()} - set(
        LINEAGE_COLUMNS
    )
    if len(names) == len(valid_names) == num_columns:
        return names
    return [f"column_{number}" for number in range(1, num_columns + 1)]


def deidentify_csv_stream(
    spark: SparkSession,
    pattern: str,
    rules: Sequence[Rule],
    target: Dataset,
    report: Table,
    run: StreamRun,
    dialect: Dialect = Dialect(),
    poll_interval: str = "30 seconds",
) -> StreamingQuery:
    """Watch for ``TABLE.csv`` files, apply one rule per column and append the records to TABLE.

    A table takes its column names from its first file. ``report`` lists rejected files and the
    file path and line number of each quarantined record.
    """

    def append_to_table(
        df: DataFrame, table_name: str, header: list[str] | None, batch: Batch
    ) -> None:
        table = target.table(table_name)
        names = table.version().schema.names or [
            *LINEAGE_COLUMNS,
            *column_names(header, len(rules)),
        ]
        table_df = df.where(F.col("table_name") == table_name).select(
            "file_path", "line_no", "row.*"
        )
        table.append(table_df.toDF(*names), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(
            _deidentify_lines(add_line_numbers(batch_df), rules, dialect)
        ) as (valid_df, failed_df):
            headers = valid_df.where(F.col("line_no") == 1).groupBy("table_name")
            first_headers = headers.agg(F.min_by("header", "file_path").alias("header"))
            tables = collect_distinct_values(first_headers, "table_name", "header")
            records = valid_df.where(F.col("line_no") > 1)
            run_concurrently(
                spark,
                [partial(append_to_table, records, *table, batch) for table in tables],
            )
            report.append(
                failed_df.select("file_path", "line_no", "failure.error"), batch
            )

    return run.start(watch_files(spark, pattern, run), process_batch, poll_interval)


def _deidentify_lines(
    lines: DataFrame, rules: Sequence[Rule], dialect: Dialect
) -> DataFrame:
    """Parse lines into a ``header`` per file and de-identified ``row`` structs.

    A rejected file produces a single failure record.
    """
    is_header = F.col("line_no") == 1
    is_rejected = F.col("table_name") == ""
    with_table_name = lines.withColumn(
        "table_name", F.regexp_extract("file_path", _TABLE_FILE_PATTERN, 1)
    )
    records = evaluate_once(
        with_table_name.where(is_header | ~is_rejected),
        cells=split_cells(F.col("line"), dialect),
    )
    is_well_formed = is_header | is_true(F.size("cells") == len(rules))
    reason = F.when(is_rejected, "the file name is not TABLE.csv").when(
        ~is_well_formed, f"a quote is not closed, or there are not {len(rules)} cells"
    )
    deidentified_cells = [
        rule(F.get("cells", i)).alias(f"cell_{i}") for i, rule in enumerate(rules)
    ]
    return fail_when(records, "parse", reason).select(
        "table_name",
        "file_path",
        F.when(~is_rejected, F.col("line_no")).alias("line_no"),
        F.when(is_header, F.col("cells")).alias("header"),
        F.struct(*deidentified_cells).alias("row"),
        "failure",
    )


def deidentify_table(
    spark: SparkSession, source: Source, rules: Mapping[str, Rule], target: Table
) -> None:
    """De-identify and append only the columns that have a rule, so new columns cannot leak PII."""
    rows = project_fields(read_table(spark, source), list(rules))
    target.append(
        rows.select([rule(column(name)).alias(name) for name, rule in rules.items()])
    )


def deidentify_by_inspection(
    spark: SparkSession,
    source: Source,
    text_columns: Sequence[str],
    target: Table,
    inspector: PiiInspector = PiiInspector(),
) -> None:
    """Replace PII detected in free-text columns and append the rows to the target.

    Adds a ``COLUMN_findings`` column per text column, with the PII type of each replaced span.
    """
    rows = ensure_scan_parallelism(read_table(spark, source))
    for name in text_columns:
        findings_column = f"{name}_findings"
        rows = evaluate_once(
            rows, **{findings_column: inspector.findings(column(name))}
        ).withColumns(
            {
                name: inspector.replace(column(name), column(findings_column)),
                findings_column: column(findings_column)["kind"],
            }
        )
    target.append(rows)
