"""Apply user-defined transforms to the ``text`` column.

Only the text is sent to the Python workers, in Arrow batches. Transforms written with built-in
Spark functions avoid that overhead entirely: see ``Expression``.
"""

from __future__ import annotations

import json
import traceback
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from millrace.operators.failures import (
    NOT_AN_OBJECT,
    fail_when,
    stop_on_failure,
    with_failure_column,
)
from millrace.operators.frames import evaluate_once
from millrace.schemas import normalize_type


@dataclass(frozen=True)
class Expression:
    """A native Spark transform with expressions for the new text and an optional failure reason."""

    result: Callable[[Column], Column]
    error: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class FlatMap:
    """A transform that maps a JSON object, parsed as a dict, to a dict, a list of dicts or None."""

    function: Callable[[dict], dict | list[dict] | None]


Transform = Callable[[str], str | None] | Expression | FlatMap


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)
_ENCODER = json.JSONEncoder(separators=(",", ":"))


def load_object(text: str) -> dict:
    """Parse a JSON object strictly. Intended for use in transforms."""
    value = _DECODER.decode(text)
    if not isinstance(value, dict):
        raise ValueError(NOT_AN_OBJECT)
    return value


def dump_object(value: dict) -> str:
    if not isinstance(value, dict):
        raise TypeError(f"a record must be a dict, not {type(value).__name__}")
    return _ENCODER.encode(value)


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()


def _make_safe_udf(
    function: Callable[[Any], Any],
    result_type: DataType,
    fatal: tuple[type[Exception], ...],
) -> Callable[[Column], Column]:
    """Wrap a function as a UDF that returns ``result``, or ``error`` and ``trace`` if it raises.

    Null inputs are skipped. The UDF is marked nondeterministic so that Spark does not re-evaluate
    it in pushed-down filters.
    """
    output_schema = (
        StructType()
        .add("result", normalize_type(result_type))
        .add("error", "string")
        .add("trace", "string")
    )
    arrow_type = to_arrow_type(output_schema)

    def try_apply(value: Any) -> tuple:
        try:
            return (None if value is None else function(value)), None, None
        except fatal:
            raise
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            return (
                None,
                _escape_surrogates(message),
                _escape_surrogates(_format_traceback(error)),
            )

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array([try_apply(value) for value in values.to_pylist()], arrow_type)

    return F.arrow_udf(process_batch, output_schema).asNondeterministic()


def _format_traceback(error: Exception) -> str:
    """Format an exception's stack frames. Source lines are omitted because the lookup is slow."""
    return "\n".join(
        f"{frame.f_code.co_filename}:{line_no} in {frame.f_code.co_name}"
        for frame, line_no in traceback.walk_tb(error.__traceback__)
    )


def apply_with_error_capture(
    records: DataFrame,
    step: str,
    function: Callable[[Any], Any],
    input_col: str,
    result_type: DataType,
    fatal: tuple[type[Exception], ...] = (),
) -> DataFrame:
    """Set ``result`` by applying ``function`` to a column, marking records as failed if it raises.

    ``fatal`` errors are not caused by the record, so they fail the task, which Spark then retries.
    """
    valid_input = F.when(F.col("failure").isNull(), F.col(input_col))
    udf = _make_safe_udf(function, result_type, fatal)
    # Query planning fails if Spark inlines certain expressions into a Python UDF's argument.
    input_df = evaluate_once(
        with_failure_column(records),
        **{name: F.col(name) for name in (input_col, "failure")},
    )
    result_df = input_df.withColumn("result", udf(valid_input))
    checked_df = fail_when(
        result_df, step, F.col("result.error"), F.col("result.trace")
    )
    return checked_df.withColumn("result", F.col("result.result"))


def apply_failsafe_udf(
    records: DataFrame, transform: Transform | None, keep_dropped: bool = False
) -> DataFrame:
    """Replace ``text`` with the transform's result.

    A record is marked as failed if the transform raises or returns a non-string value. It is
    dropped if the result is None or empty; ``keep_dropped`` retains it with null text for counting.
    """
    if transform is None:
        return with_failure_column(records)
    if isinstance(transform, Expression):
        result_df = _apply_expression(records, transform)
    elif isinstance(transform, FlatMap):
        result_df = _apply_flatmap(records, transform.function)
    else:
        result_df = _apply_function(records, transform)
    result_df = result_df.withColumn("text", F.nullif("result", F.lit(""))).drop(
        "result", "json"
    )
    if keep_dropped:
        return result_df
    return result_df.where(F.col("text").isNotNull() | F.col("failure").isNotNull())


def apply_flatmap_udf(
    records: DataFrame, function: Callable[[dict], dict | list[dict] | None]
) -> DataFrame:
    """Emit one record per object that ``function`` returns, or one failed record if it raises."""
    return apply_failsafe_udf(records, FlatMap(function))


def apply_text_udf(records: DataFrame, transform: Transform | None) -> DataFrame:
    """Like ``apply_failsafe_udf``, but the first failure stops the job."""
    return stop_on_failure(apply_failsafe_udf(records, transform))


def _apply_expression(records: DataFrame, transform: Expression) -> DataFrame:
    if transform.error:
        records = fail_when(records, "transform", transform.error(F.col("text")))
    result = F.when(F.col("failure").isNull(), transform.result(F.col("text")))
    return with_failure_column(records).withColumn("result", result)


def _apply_function(
    records: DataFrame, function: Callable[[str], str | None]
) -> DataFrame:
    def apply_and_validate(text: str) -> bytes | None:
        result = function(text)
        if not isinstance(result, str | None):
            raise TypeError(
                f"a transform must return text, not {type(result).__name__}"
            )
        return result.encode() if result else None

    return apply_with_error_capture(
        records, "transform", apply_and_validate, "text", StringType()
    )


def _apply_flatmap(records: DataFrame, function: Callable) -> DataFrame:
    def apply_and_serialize(text: str) -> list[str]:
        result = function(load_object(text))
        if result is None:
            return []
        return [
            dump_object(item)
            for item in (result if isinstance(result, list) else [result])
        ]

    result_df = apply_with_error_capture(
        records, "transform", apply_and_serialize, "text", ArrayType(StringType())
    )
    return result_df.withColumn("result", F.explode_outer("result"))
