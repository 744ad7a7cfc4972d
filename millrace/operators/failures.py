"""Row-level error handling. Failures are stored as data, so a bad record never blocks or masks others.

Each record carries its source columns, its current ``text`` and a ``failure`` column that is null
until a step fails. Later steps skip failed records, so the first failure is preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json_values
from millrace.functions.binary import try_decode_utf8
from millrace.operators.frames import cached, evaluate_once

NOT_AN_OBJECT = "not a JSON object"

_FAILURE_SCHEMA = "struct<step:string,error:string,trace:string>"


class BadRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


class Outcome(NamedTuple):
    good: DataFrame
    bad: DataFrame


def with_failure_column(records: DataFrame) -> DataFrame:
    """Add a null ``failure`` column if it does not already exist."""
    if "failure" in records.columns:
        return records
    return records.withColumn("failure", F.lit(None).cast(_FAILURE_SCHEMA))


def fail_when(
    records: DataFrame, step: str | Column, reason: Column, trace: Column | None = None
) -> DataFrame:
    """Mark records as failed where ``reason`` is not null."""
    details = F.struct(
        F.lit(step), reason, F.lit(None) if trace is None else trace
    ).cast(_FAILURE_SCHEMA)
    failure = F.coalesce("failure", F.when(reason.isNotNull(), details))
    return with_failure_column(records).withColumn("failure", failure)


def decode_text(records: DataFrame, content: Column) -> DataFrame:
    """Decode bytes or unvalidated strings into ``text``. Null or non-UTF-8 content is marked failed."""
    reason = F.when(content.isNull(), "no content").when(
        F.col("text").isNull(), "not UTF-8 text"
    )
    return fail_when(
        records.withColumn("text", try_decode_utf8(content)), "decode", reason
    )


def parse_objects(records: DataFrame) -> DataFrame:
    """Parse ``text`` into the variant column ``json``, failing what is not a JSON object.

    Records that still have that column are not parsed again.
    """
    if "json" in records.columns:
        return records
    parsed = evaluate_once(records, json=json_values.parse(F.col("text")))
    return fail_when(
        parsed, "parse", F.when(~json_values.is_object(F.col("json")), NOT_AN_OBJECT)
    )


def split(records: DataFrame) -> Outcome:
    records = with_failure_column(records)
    has_failure = F.col("failure").isNotNull()
    return Outcome(
        records.where(~has_failure).drop("failure"), records.where(has_failure)
    )


@contextmanager
def split_once(records: DataFrame) -> Iterator[Outcome]:
    """Cache and split records, so writing both outputs runs the upstream steps only once."""
    with cached(records.drop("json")) as cached_records:
        yield split(cached_records)


def stop_on_failure(records: DataFrame) -> DataFrame:
    """Abort the job on the first failed record when the DataFrame is evaluated."""
    raise_error = F.raise_error(F.col("failure.error"))
    return records.where(
        F.when(F.col("failure").isNull(), True).otherwise(raise_error)
    ).drop("failure")


def raise_if_failures(failed_records: DataFrame) -> None:
    """Raise ``BadRecordError`` if there are any failed records."""
    first_failure = failed_records.select("failure.error").first()
    if first_failure:
        raise BadRecordError(
            f"the input has bad records, such as: {first_failure.error}"
        )


def count_outcomes(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count unparsed, filtered (``dropped``), rejected and loaded rows, which sum to ``input_rows``."""
    is_retained = ~F.col("dropped")
    step = F.col("failure.step")
    return records.groupBy(*group_columns).agg(
        F.count("*").alias("input_rows"),
        F.count_if(is_retained & (step != "validate")).alias("unparsed_rows"),
        F.count_if(~is_retained).alias("filtered_rows"),
        F.count_if(is_retained & (step == "validate")).alias("rejected_rows"),
        F.count_if(is_retained & step.isNull()).alias("loaded_rows"),
    )
