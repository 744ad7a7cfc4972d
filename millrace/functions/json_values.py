"""Strict, typed access to JSON through Spark's variant type.

``from_json`` accepts single quotes and trailing garbage, and silently coerces numbers to strings.
Loads must detect such input, so nothing here coerces: a value of the wrong type reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.binary import from_base64
from millrace.functions.columns import coalesce_strings
from millrace.functions.times import parse_date, parse_instant

_END_SENTINEL = "millrace_end_of_text"


def parse(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with a sentinel, which is the second element only if nothing else follows the value.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    )
    index_if_valid = F.try_variant_get(wrapped, f"$[1].{_END_SENTINEL}", "int")
    return F.get(F.array(F.try_variant_get(wrapped, "$[0]", "variant")), index_if_valid)


def member(value: Column, *names: str) -> Column:
    """Return the value at a path of case-sensitive keys, or SQL null if it is missing."""
    if all(name.isidentifier() for name in names):
        return F.try_variant_get(value, ".".join(["$", *names]), "variant")
    for name in names:
        value = F.try_element_at(_as_map(value), F.lit(name))
    return value


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def has_value(value: Column) -> Column:
    """Return whether a value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _get_scalar(value: Column, names: tuple[str, ...], sql_type: str) -> Column:
    value = member(value, *names) if names else value
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )


def string(value: Column, *names: str) -> Column:
    return _get_scalar(value, names, "STRING")


def integer(value: Column, *names: str) -> Column:
    """Read an integer that fits in 64 bits and is written without a fraction or exponent."""
    return _get_scalar(value, names, "BIGINT")


def boolean(value: Column, *names: str) -> Column:
    return _get_scalar(value, names, "BOOLEAN")


def _number(value: Column, dtype: DataType) -> Column:
    is_number = (
        F.schema_of_variant(value).substr(1, 6).isin("BIGINT", "DOUBLE", "DECIMA")
    )
    return F.when(is_number, F.try_variant_get(value, "$", dtype.simpleString()))


def typed(value: Column, dtype: DataType) -> Column:
    """Read a JSON value as ``dtype``. Values of the wrong type, at any depth, become null."""
    match dtype:
        case StructType():
            fields = [
                typed(member(value, field.name), field.dataType).alias(field.name)
                for field in dtype
            ]
            return F.when(is_object(value), F.struct(*fields))
        case ArrayType():
            return F.transform(
                as_array(value), lambda item: typed(item, dtype.elementType)
            )
        case MapType():
            entries = F.transform_values(
                _as_map(value), lambda _, item: typed(item, dtype.valueType)
            )
            return entries.cast(MapType(dtype.keyType, dtype.valueType))
        case StringType():
            return string(value)
        case BooleanType():
            return boolean(value)
        case IntegralType():
            return integer(value).try_cast(dtype)
        case FractionalType():
            return _number(value, dtype)
        case DateType():
            return parse_date(string(value))
        case TimestampType() | TimestampNTZType():
            return parse_instant(string(value)).cast(dtype)
        case BinaryType():
            return from_base64(string(value))
    raise ValueError(
        f"JSON cannot be loaded into a column of type {dtype.simpleString()}"
    )


def type_mismatch_reason(
    value: Column,
    result: Column,
    dtype: DataType,
    required: bool = False,
    path: str = "$",
) -> Column:
    """Return a JSON value's schema violation given the ``result`` of ``typed``, or null if none."""
    nested_error = None
    match dtype:
        case StructType():
            nested_error = coalesce_strings(
                type_mismatch_reason(
                    member(value, name),
                    result[name],
                    field.dataType,
                    not field.nullable,
                    f"{path}.{name}",
                )
                for name, field in zip(dtype.names, dtype, strict=True)
            )
        case ArrayType():
            nested_error = _first_type_mismatch(
                as_array(value), result, dtype.elementType, dtype.containsNull, path
            )
        case MapType():
            items = F.map_values(_as_map(value))
            results = F.map_values(result)
            nested_error = _first_type_mismatch(
                items, results, dtype.valueType, dtype.valueContainsNull, path
            )
    return (
        F.when(result.isNotNull(), nested_error)
        .when(has_value(value), f"{path} is not of type {dtype.typeName()}")
        .otherwise(f"{path} is required" if required else None)
    )


def _first_type_mismatch(
    items: Column, results: Column, dtype: DataType, nullable: bool, path: str
) -> Column:
    def check_item(item: Column, result: Column) -> Column:
        return type_mismatch_reason(item, result, dtype, not nullable, f"{path}[]")

    return F.array_min(F.zip_with(items, results, check_item))
