"""Load CSV exports from other systems, or headerless CSV files listed in a manifest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from millrace import storage
from millrace.functions.csv_text import Dialect
from millrace.operators.csv_records import TextFormat, csv_to_records, parse_typed_text
from millrace.operators.failures import raise_if_failures, split_once
from millrace.operators.frames import union_inputs
from millrace.operators.mutations import (
    DELETED,
    SEQUENCE,
    apply_mutations,
    fold_mutations,
)
from millrace.schemas import (
    Schema,
    TableSpec,
    load_schema,
    parse_type_name,
    sort_by_dependency,
)
from millrace.sinks.files import append_files
from millrace.sinks.loads import TableLoader
from millrace.sources.csv import read_csv_lines
from millrace.sources.text import read_position
from millrace.tables import Dataset, Table


def csv_files_to_table(
    spark: SparkSession,
    pattern: str,
    dialect: str,
    schema: Schema,
    table: Table,
    delimiter: str | None = None,
    encoding: str = "UTF-8",
    header: bool = True,
) -> None:
    """Append records from CSV files in a named dialect, preserving their text verbatim.

    Fields map to columns by position. Records that don't match the schema go to the error table
    with their source file path.
    """
    csv_dialect = replace(Dialect.named(dialect, delimiter, encoding), header=header)
    lines_df = read_csv_lines(spark, pattern, csv_dialect)
    records_df = csv_to_records(
        lines_df, load_schema(schema), csv_dialect, exact_width=True
    )
    TableLoader(table, F.col("line"), F.col("file_time"), ["file_path"])(records_df)


def import_csv_manifest(
    spark: SparkSession,
    manifest: str,
    target: Dataset,
    specs: Sequence[TableSpec],
    quarantine: str | None = None,
    text_format: TextFormat = TextFormat(),
) -> None:
    """Upsert rows in file path and line order, leaving columns missing from a line unchanged.

    The manifest is ``{"tables": [{"table_name", "file_patterns", "columns": [{"column_name",
    "type_name"}]}]}``, where ``columns`` defaults to all stored columns. The whole manifest is
    validated before loading. Invalid lines are written to the ``quarantine`` directory. If it is
    not set, they fail the load of their table.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    entries = storage.read_json(manifest)["tables"]
    file_schemas = [_resolve_file_columns(entry, specs_by_name) for entry in entries]
    for spec in sort_by_dependency(specs):
        for entry, fields in zip(entries, file_schemas, strict=True):
            if entry["table_name"] == spec.name and entry["file_patterns"]:
                lines_df = _read_ordered_lines(
                    spark, entry["file_patterns"], text_format
                )
                _upsert_lines(
                    parse_typed_text(lines_df, fields, spec.keys, text_format),
                    spec,
                    target,
                    quarantine,
                )


def _resolve_file_columns(
    entry: Mapping, specs: Mapping[str, TableSpec]
) -> list[StructField]:
    if entry["table_name"] not in specs:
        raise ValueError(f"unknown table {entry['table_name']}")
    spec = specs[entry["table_name"]]
    fields = []
    for column in entry.get("columns", []):
        name = column["column_name"]
        if name not in spec.schema.names or name in spec.generated:
            raise ValueError(f"column {name} of {spec.name} is unknown or generated")
        declared_type = parse_type_name(column["type_name"])
        actual_type = spec.schema[name].dataType
        if declared_type.typeName() != actual_type.typeName():
            raise ValueError(
                f"column {name} of {spec.name} is not of type {column['type_name']}"
            )
        fields.append(spec.schema[name])
    fields = fields or spec.stored_fields
    if not set(spec.keys) <= {field.name for field in fields}:
        raise ValueError(f"the files of {spec.name} lack a key column")
    return fields


def _read_ordered_lines(
    spark: SparkSession, patterns: Sequence[str], text_format: TextFormat
) -> DataFrame:
    dfs = []
    for pattern_index, pattern in enumerate(patterns):
        lines_df = read_csv_lines(spark, pattern, text_format.dialect)
        sequence = F.struct(F.lit(pattern_index), "file_path", read_position())
        dfs.append(lines_df.select("file_path", "line", sequence.alias(SEQUENCE)))
    return union_inputs(*dfs)


def _upsert_lines(
    parsed_df: DataFrame, spec: TableSpec, target: Dataset, quarantine: str | None
) -> None:
    value_columns = [
        name
        for name in parsed_df.schema["mutation"].dataType.names
        if name not in spec.keys
    ]
    table = target.keyed(spec.name, spec.keys)
    with split_once(parsed_df) as (valid_df, invalid_df):
        if quarantine is None:
            raise_if_failures(invalid_df)
        else:
            append_files(
                invalid_df.select("file_path", "line", "failure"), quarantine, "json"
            )
        mutations_df = valid_df.select(
            "mutation.*", SEQUENCE, F.lit(False).alias(DELETED)
        )
        net_changes_df = fold_mutations(mutations_df, spec.keys, value_columns)
        table.create(spec.schema)
        table.update(
            mutations_df,
            lambda existing_df: spec.complete(
                apply_mutations(existing_df, net_changes_df, spec.keys, value_columns)
            ),
        )
