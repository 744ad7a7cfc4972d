"""Convert table rows to feature lists for ML examples and assign them to dataset splits."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.columns import column, deterministic_uniform


def rows_to_features(schema: StructType) -> Column:
    """Build a struct with one list of integers, floats or bytes per column, omitting null values."""
    return F.struct(*[_to_feature(field).alias(field.name) for field in schema])


def _to_feature(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.array_compact(value),
            lambda item: _feature_value(item, data_type.elementType),
        )
    return F.when(value.isNotNull(), F.array(_feature_value(value, data_type)))


def _feature_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case IntegralType() | BooleanType():
            return value.cast("long")
        case TimestampType():
            return F.unix_micros(value)
        case FloatType() | DoubleType():
            return value.cast("float")
        case BinaryType():
            return value
        case StringType() | DateType() | TimestampNTZType():
            return value.cast("string").cast("binary")
    raise ValueError(f"a feature cannot hold {data_type.simpleString()}")


def split_dataset(key: Column, fractions: Mapping[str, float], seed: int) -> Column:
    """Return the name of each row's split. Assignment is deterministic for a given seed and key."""
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(f"the shares must add up to 1, and {dict(fractions)} don't")
    *leading_splits, last_split = [
        name for name, fraction in fractions.items() if fraction
    ]
    uniform_value = deterministic_uniform(F.lit(seed), key)
    bounds = accumulate(fractions[name] for name in leading_splits)
    return F.coalesce(
        *[
            F.when(uniform_value < bound, name)
            for name, bound in zip(leading_splits, bounds, strict=True)
        ],
        F.lit(last_split),
    )
