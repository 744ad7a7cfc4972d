"""General building blocks for column expressions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def coalesce_strings(values: Iterable[Column]) -> Column:
    """Return the first non-null string."""
    return F.coalesce(*values, F.lit(None).cast("string"))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(full_match(text, pattern), text)


def is_true(flag: Column) -> Column:
    return flag.eqNullSafe(True)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact 64-bit floor division."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)
