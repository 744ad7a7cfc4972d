"""Generate synthetic records from a JSON template with fields like ``{{integer(1, 6)}}``.

Each value is derived from a hash of the seed, the field and the record number, so fields are
independent and the output is deterministic regardless of partitioning.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import deterministic_uniform
from millrace.functions.json_text import STRING

_FIELD_PATTERN = re.compile(r"\{\{\s*(\w+)\((.*?)\)\s*\}\}")
_PLACEHOLDER = "\ue000"
_RECORDS_PER_TASK = 5_000_000

# Sample values for synthetic usernames and countries.
_SYLLABLES = (
    "ba",
    "del",
    "fen",
    "gor",
    "hu",
    "ka",
    "lom",
    "mi",
    "nar",
    "os",
    "pel",
    "tev",
    "vo",
)
_COUNTRIES = (
    "Brazil",
    "Canada",
    "Egypt",
    "France",
    "India",
    "Japan",
    "Kenya",
    "Norway",
    "Peru",
)


@dataclass(frozen=True)
class _FieldGenerator:
    """Value generator for one template field. Each public method is a supported field kind."""

    seed: int
    number: int

    def _seeds(self, draw_index: int = 0) -> list[Column]:
        return [F.lit(f"{self.seed}/{self.number}/{draw_index}"), F.col("record_no")]

    def _below(self, bound: int, draw_index: int = 0) -> Column:
        return F.pmod(F.xxhash64(*self._seeds(draw_index)), F.lit(bound))

    def _choice(self, options: tuple, draw_index: int = 0) -> Column:
        return F.get(
            F.lit(list(options)), self._below(len(options), draw_index).cast("int")
        )

    def _hex(self) -> Column:
        return F.md5(F.concat_ws("/", *self._seeds()))

    def uuid(self) -> Column:
        return F.regexp_replace(
            self._hex(), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )

    def integer(self, low: int, high: int) -> Column:
        return self._below(high - low + 1) + low

    def double(self, low: float, high: float) -> Column:
        return deterministic_uniform(*self._seeds()) * (high - low) + low

    def timestamp(self, start: str | None = None, end: str | None = None) -> Column:
        """Return epoch milliseconds in ``[start, end)``, or the current time if no range is set."""
        if start is None:
            return F.unix_millis(F.current_timestamp())
        start_ms, end_ms = (
            F.unix_millis(F.lit(time).cast("timestamp")) for time in (start, end)
        )
        return start_ms + F.pmod(F.xxhash64(*self._seeds()), end_ms - start_ms)

    def bool(self) -> Column:
        return self._below(2) == 1

    def random(self, *options: Any) -> Column:
        return self._choice(options)

    def ipv4(self) -> Column:
        return F.concat_ws(".", *[self._below(256, i) for i in range(4)])

    def ipv6(self) -> Column:
        return F.regexp_replace(self._hex(), r"(.{4})(?!\z)", "$1:")

    def country(self) -> Column:
        return self._choice(_COUNTRIES)

    def username(self) -> Column:
        return F.concat(
            *[self._choice(_SYLLABLES, i) for i in range(3)], self._below(1000, 3)
        )


FIELD_KINDS = sorted(
    name
    for name, value in vars(_FieldGenerator).items()
    if callable(value) and name[0] != "_"
)


def generate_records(
    spark: SparkSession, template: str, count: int, seed: int
) -> DataFrame:
    """Generate ``count`` rows with a zero-based ``record_no`` and a rendered ``record`` struct."""
    field_exprs: list[Column] = []

    def register_field(call: re.Match) -> str:
        if call[1] not in FIELD_KINDS:
            raise ValueError(
                f"unknown field kind {call[1]!r}; known are {', '.join(FIELD_KINDS)}"
            )
        field_exprs.append(
            getattr(_FieldGenerator(seed, len(field_exprs)), call[1])(
                *json.loads(f"[{call[2]}]")
            )
        )
        return f"{_PLACEHOLDER}{len(field_exprs) - 1}{_PLACEHOLDER}"

    def build_column(node: Any) -> Column:
        match node:
            case dict() if _PLACEHOLDER in node:
                return field_exprs[node[_PLACEHOLDER]]
            case dict():
                return F.struct(
                    *[build_column(child).alias(name) for name, child in node.items()]
                )
            case list():
                return F.array(*map(build_column, node))
            case str():
                parts = enumerate(node.split(_PLACEHOLDER))
                return F.concat_ws(
                    "",
                    *[
                        field_exprs[int(part)] if i % 2 else F.lit(part)
                        for i, part in parts
                    ],
                )
        return F.lit(node)

    # Replace unquoted fields with placeholder objects so that the template parses as JSON.
    template_json = re.sub(
        rf"({STRING})|{_PLACEHOLDER}(\d+){_PLACEHOLDER}",
        lambda token: token[1] or f'{{"{_PLACEHOLDER}":{token[2]}}}',
        _FIELD_PATTERN.sub(register_field, template),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _RECORDS_PER_TASK
    )
    range_df = spark.range(count, numPartitions=num_partitions).toDF("record_no")
    return range_df.withColumn("record", build_column(json.loads(template_json)))
