"""Type coercion for untyped text. Every conversion returns null for values it cannot convert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions import json_text
from millrace.functions.columns import full_match, match_or_null
from millrace.functions.times import truncate_to_millis, parse_date, parse_instant

INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

# Strings treated as true in change events (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on")

# Suffixes that source databases add when they serialize a date as a timestamp.
_MIDNIGHT = r"T00:00:00(?:Z|\.000)\z"

_TIMESTAMP_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a number, rejecting the padding, suffixes and special values that a cast accepts."""
    return match_or_null(
        text, INTEGER if isinstance(data_type, IntegralType) else DECIMAL
    ).try_cast(data_type)


def _truncate_toward_zero(text: Column, data_type: IntegralType) -> Column:
    """Strip the fraction from the string, since casting through a double would lose precision."""
    integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
    truncated_decimal = parse_number(text, DecimalType(38, 18)).try_cast(data_type)
    return F.when(full_match(text, rf"{INTEGER}(?:\.\d*)?"), integer_part).otherwise(
        truncated_decimal
    )


def coerce(value: Column, data_type: DataType) -> Column:
    """Leniently coerce a JSON value from a change event to ``data_type``.

    Numeric strings are accepted, and fractions are truncated for integer types. Any nonzero number
    is true. Timestamps default to UTC, are truncated to milliseconds, and are accepted as dates.
    """
    text = json_text.as_text(value)
    match data_type:
        case StringType() | BinaryType():
            return text.cast(data_type)
        case IntegralType():
            return _truncate_toward_zero(text, data_type)
        case FractionalType():
            return parse_number(text, data_type)
        case BooleanType():
            is_string_or_bool = value.startswith('"') | value.isin("true", "false")
            return F.when(
                is_string_or_bool, F.lower(text).isin(*TRUE_STRINGS)
            ).otherwise(parse_number(value, DoubleType()) != 0)
        case TimestampType() | TimestampNTZType():
            return truncate_to_millis(parse_instant(text)).cast(data_type)
        case DateType():
            return F.coalesce(parse_date(text), parse_instant(text).cast("date"))
    raise ValueError(
        f"changes cannot be loaded into a column of type {data_type.simpleString()}"
    )


def coerce_strict(value: Column, data_type: DataType) -> Column:
    """Coerce a JSON value for a replica, returning null instead of truncating a fraction or time.

    String columns accept any value, and date columns accept timestamps at midnight.
    """
    match data_type:
        case IntegralType():
            return parse_number(json_text.as_text(value), data_type)
        case DateType():
            return parse_date(F.regexp_replace(json_text.string(value), _MIDNIGHT, ""))
        case TimestampType() | TimestampNTZType():
            return parse_instant(json_text.string(value)).cast(data_type)
    return coerce(value, data_type)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_micros(F.when(micros.between(*_TIMESTAMP_MICROS_RANGE), micros))


def widen(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a stored value to ``target_type``. Strings are parsed; numbers are never narrowed.

    A long is interpreted as epoch microseconds when the target is a timestamp.
    """
    type_pair = source_type.simpleString(), target_type.simpleString()
    match source_type, target_type:
        case _ if type_pair[0] == type_pair[1] or type_pair in _WIDENINGS:
            return value.cast(target_type)
        case ArrayType(), ArrayType():
            items = F.transform(
                value,
                lambda item: widen(
                    item, source_type.elementType, target_type.elementType
                ),
            )
            return F.when(
                F.size(F.array_compact(items)) == F.size(F.array_compact(value)), items
            )
        case LongType(), TimestampType():
            return from_epoch_micros(value)
        case StringType(), DateType():
            return parse_date(value)
        case StringType(), TimestampType():
            return parse_instant(value)
        case StringType(), NumericType() | BooleanType():
            return value.try_cast(target_type)
        case NumericType() | BooleanType(), StringType():
            return value.cast(target_type)
        case (IntegralType() | DecimalType(), DecimalType()) | (
            IntegerType(),
            IntegralType(),
        ):
            # Avro has no integer type below 32 bits, so allow these casts when they are lossless.
            return F.when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
    return F.lit(None).cast(target_type)
