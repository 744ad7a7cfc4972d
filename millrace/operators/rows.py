"""Convert between JSON text and typed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import json_text, json_values
from millrace.functions.columns import column, columns, coalesce_strings
from millrace.functions.keys import fill_template, placeholders
from millrace.operators.failures import fail_when, parse_objects
from millrace.operators.frames import evaluate_once

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# String formats for dates and timestamps in warehouse tables.
_TEMPORAL_FORMATS = {
    "date": "yyyy-MM-dd",
    "timestamp_ntz": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestamp": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def json_to_rows(
    records: DataFrame, schema: StructType, require_all: bool = False
) -> DataFrame:
    """Parse ``text`` into the ``row`` struct, marking records that violate the schema as failed.

    Missing and null fields become null, extra fields are ignored, names are case-sensitive and
    types are not coerced. With ``require_all``, every column must be present, even if it is null.
    """
    document = F.col("json")
    missing_field_errors = [
        F.when(json_values.member(document, name).isNull(), f"$.{name} is absent")
        for name in (schema.names if require_all else [])
    ]
    reason = coalesce_strings(
        [
            *missing_field_errors,
            json_values.type_mismatch_reason(document, F.col("row"), schema),
        ]
    )
    typed_df = evaluate_once(
        parse_objects(records), row=json_values.typed(document, schema)
    )
    return fail_when(typed_df, "validate", reason).drop("json")


def json_to_members(records: DataFrame) -> DataFrame:
    """Parse ``text`` into ``members``, marking records that are not JSON objects as failed."""
    members = F.when(F.col("failure").isNull(), json_text.members(F.col("text")))
    return evaluate_once(parse_objects(records), members=members)


def row_json(column_names: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object with explicit nulls and microsecond precision."""
    return F.to_json(F.struct(*columns(column_names)), JSON_OPTIONS)


def rows_to_json(rows: DataFrame) -> DataFrame:
    return rows.select(row_json(rows.columns).alias("text"))


def project_fields(
    rows: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``include`` (default: all), except those in ``exclude``."""
    if unknown_cols := [name for name in include if name not in rows.columns]:
        raise ValueError(f"unknown columns: {', '.join(unknown_cols)}")
    return rows.select(
        columns(name for name in include or rows.columns if name not in exclude)
    )


def format_temporal_columns(rows: DataFrame) -> DataFrame:
    """Format each date and timestamp column as a string, using the standard format for its type."""
    return rows.withColumns(
        {
            name: F.date_format(column(name), _TEMPORAL_FORMATS[dtype])
            for name, dtype in rows.dtypes
            if dtype in _TEMPORAL_FORMATS
        }
    )


def flatten_documents(
    records: DataFrame, extractors: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Build the ``row`` struct by applying one extractor per column to the parsed ``text``."""
    values = [
        extract(F.col("json")).alias(name) for name, extract in extractors.items()
    ]
    return parse_objects(records).withColumn("row", F.struct(*values)).drop("json")


def derive_routes(
    records: DataFrame,
    resolve_placeholder: Callable[[str], Column],
    table_template: str,
    dataset_template: str | None = None,
) -> DataFrame:
    """Set ``table_name`` from templates like ``{_metadata_table}_log``.

    ``$`` in the table name is replaced with ``_``, and the dataset, if any, is prepended with a
    dot. A record is marked as failed if ``resolve_placeholder`` yields null for any placeholder.
    """
    table_name = F.translate(
        fill_template(table_template, resolve_placeholder), "$", "_"
    )
    if dataset_template:
        table_name = F.concat(
            fill_template(dataset_template, resolve_placeholder), F.lit("."), table_name
        )
    placeholder_errors = [
        F.when(
            resolve_placeholder(placeholder).isNull(),
            f"no {placeholder} to name a table by",
        )
        for placeholder in placeholders(f"{dataset_template} {table_template}")
    ]
    return fail_when(
        records.withColumn("table_name", table_name),
        "route",
        coalesce_strings(placeholder_errors),
    )
