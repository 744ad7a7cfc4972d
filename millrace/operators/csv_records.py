"""Parse CSV lines into JSON documents, typed records and mutations. Empty lines are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.binary import from_base64
from millrace.functions.coercion import from_epoch_micros, parse_number
from millrace.functions.columns import coalesce_strings, match_or_null
from millrace.functions.csv_text import Dialect, split_cells
from millrace.functions.times import TIME_OF_DAY, DATE, parse_date, parse_instant
from millrace.operators.failures import fail_when
from millrace.operators.frames import evaluate_once, local_frame
from millrace.operators.rows import JSON_OPTIONS
from millrace.operators.transforms import Transform, apply_failsafe_udf


def parse_header(spark: SparkSession, header: str, dialect: Dialect) -> list[str]:
    (column_names,) = (
        local_frame(spark, [(header,)], "line string")
        .select(split_cells(F.col("line"), dialect))
        .first()
    )
    if column_names is None:
        raise ValueError(f"the header {header!r} has an unclosed quote")
    return column_names


def split_lines(
    lines: DataFrame, dialect: Dialect, min_cells: int = 0, max_cells: int | None = None
) -> DataFrame:
    """Split ``line`` into ``cells``. Lines with an unclosed quote or invalid cell count fail."""
    non_empty_lines = lines.where(F.col("line") != "")
    cells = F.col("cells")
    reason = F.when(cells.isNull(), "a quote is not closed").when(
        F.size(cells) < min_cells, "too few cells"
    )
    if max_cells is not None:
        reason = reason.when(F.size(cells) > max_cells, "too many cells")
    return fail_when(
        evaluate_once(non_empty_lines, cells=split_cells(F.col("line"), dialect)),
        "parse",
        reason,
    )


def cells_to_columns(column_names: Sequence[str]) -> list[Column]:
    return [
        F.get("cells", position).alias(name)
        for position, name in enumerate(column_names)
    ]


def csv_to_records(
    lines: DataFrame,
    schema: StructType,
    dialect: Dialect = Dialect(),
    exact_width: bool = False,
) -> DataFrame:
    """Cast cells by position into the struct ``row``. Extra cells fail only with ``exact_width``.

    Cells are not trimmed. An empty cell becomes null, except in a string column that is
    non-nullable or whose dialect defines a null marker.
    """
    values, reasons = [], []
    for position, field in enumerate(schema):
        cell = F.get("cells", position)
        preserve_empty = (
            dialect.null_text is not None and field.dataType == StringType()
        )
        has_value = cell.isNotNull() if preserve_empty else cell != ""
        has_value = has_value if field.nullable else F.lit(True)
        values.append(
            F.when(has_value, _cast_cell(cell, field.dataType)).alias(field.name)
        )
        reasons.append(
            F.when(has_value & F.col("row")[field.name].isNull(), f"bad {field.name}")
        )
    records = split_lines(
        lines, dialect, len(schema), len(schema) if exact_width else None
    )
    typed = evaluate_once(records, row=F.struct(*values))
    return fail_when(typed, "validate", coalesce_strings(reasons)).drop("cells")


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return cell
        case NumericType():
            return parse_number(cell, data_type)
        case BooleanType():
            return F.lower(cell) == "true"
        case DateType():
            return parse_date(cell)
        case TimestampType():
            return parse_instant(cell)
    raise ValueError(f"a CSV cell cannot hold {data_type.simpleString()}")


def csv_to_json(
    lines: DataFrame,
    dialect: Dialect = Dialect(),
    transform: Transform | None = None,
    schema: StructType | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Convert lines to JSON in ``text`` using the transform, schema or header, in priority order."""
    if transform is not None:
        non_empty_lines = lines.where(F.col("line") != "")
        return apply_failsafe_udf(
            non_empty_lines.withColumn("text", F.col("line")), transform
        )
    if schema is not None:
        records = csv_to_records(lines, schema, dialect)
        return records.withColumn("text", F.to_json("row", JSON_OPTIONS)).drop("row")
    if header is None:
        raise ValueError("documents need a transform, a schema or a header")
    records = split_lines(lines, dialect, len(header))
    return records.withColumn(
        "text", F.to_json(F.struct(*cells_to_columns(header)))
    ).drop("cells")


@dataclass(frozen=True)
class TextFormat:
    """Format options for an import file. Date and timestamp formats are Spark datetime patterns."""

    dialect: Dialect = Dialect(header=False)
    trailing_delimiter: bool = True
    null_text: str | None = None
    date_format: str | None = None
    timestamp_format: str | None = None

    def value(self, text: Column, data_type: DataType) -> Column:
        match data_type:
            case BooleanType():
                return match_or_null(text, "(?i:true|false)").cast(data_type)
            case BinaryType():
                return from_base64(text)
            case DateType() if self.date_format:
                return F.try_to_timestamp(text, F.lit(self.date_format)).cast(data_type)
            case DateType():
                return match_or_null(text, r"\d{4}-\d\d?-\d\d?(?: 00:00:00)?").try_cast(
                    data_type
                )
            case TimestampType():
                return F.coalesce(
                    self._formatted_time(text),
                    from_epoch_micros(parse_number(text, LongType())),
                )
        return _cast_cell(text, data_type)

    def _formatted_time(self, text: Column) -> Column:
        if self.timestamp_format:
            return F.try_to_timestamp(text, F.lit(self.timestamp_format))
        return parse_instant(text, f"{DATE}T{TIME_OF_DAY}Z")


def parse_typed_text(
    lines: DataFrame,
    fields: Sequence[StructField],
    keys: Sequence[str],
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Parse lines into the struct ``mutation``, which sets only the columns present in each line.

    Key columns hold their value directly, while other columns wrap it in a struct; see
    ``mutations``. Non-string cells are trimmed and become null if empty.
    """
    records = split_lines(lines, text_format.dialect)
    if text_format.trailing_delimiter:
        last_cell_is_empty = (F.element_at("cells", -1) == "").cast("int")
        records = evaluate_once(
            records, cells=F.slice("cells", 1, F.size("cells") - last_cell_is_empty)
        )

    values, mutation_fields = [], []
    reasons = [F.when(F.size("cells") > len(fields), "too many cells")]
    for position, field in enumerate(fields):
        text = cell = F.get("cells", position)
        if text_format.null_text is not None:
            text = F.nullif(text, F.lit(text_format.null_text))
        if field.dataType != StringType():
            text = F.nullif(F.trim(text), F.lit(""))
        values.append(text_format.value(text, field.dataType).alias(field.name))
        value = F.col("row")[field.name]
        if field.name in keys:
            mutation_fields.append(value.alias(field.name))
            reasons.append(F.when(value.isNull(), f"bad or missing key {field.name}"))
        else:
            mutation_fields.append(
                F.when(cell.isNotNull(), F.struct(value.alias("value"))).alias(
                    field.name
                )
            )
            reasons.append(
                F.when(text.isNotNull() & value.isNull(), f"bad {field.name}")
            )
    typed = fail_when(
        evaluate_once(records, row=F.struct(*values)),
        "validate",
        coalesce_strings(reasons),
    )
    return typed.withColumn("mutation", F.struct(*mutation_fields)).drop("cells", "row")
