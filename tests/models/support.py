"""Helpers to read input tables, validate JSON and compare plans with their reference models."""

import csv
import json
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INVALID = object()


class Misfit(ValueError):
    pass


class Fraction(float):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __init__(self, text):
        self.text = text


def _refuse(name):
    raise ValueError(name)


def parse(content):
    try:
        text = content.decode() if isinstance(content, bytes) else content
        return json.loads(text, parse_float=Fraction, parse_constant=_refuse)
    except (TypeError, ValueError):
        return INVALID


def parse_object(content):
    return only(parse(content), dict)


def dump_json(value, sort=True):
    if isinstance(value, dict):
        keys = sorted(value) if sort else value
        return (
            "{"
            + ",".join(
                f"{dump_json(key)}:{dump_json(value[key], sort)}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(dump_json(item, sort) for item in value) + "]"
    return (
        value.text
        if isinstance(value, Fraction)
        else json.dumps(value, ensure_ascii=False)
    )


def only(value, expected_type):
    """Return ``value`` if its type is exactly ``expected_type``, otherwise None.

    Integers must also fit in the signed 64-bit range.
    """
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def part(value, name):
    return only(value.get(name), dict) or {}


def strict(value, expected_type, required=False):
    if value is None and not required:
        return None
    if expected_type is float and type(value) in (int, Fraction):
        return float(value)
    if only(value, expected_type) is None:
        raise Misfit(value)
    return value


def require_string_list(value):
    return (
        value if strict(value, list) is None else [strict(item, str) for item in value]
    )


def to_epoch_units(timestamp, **unit):
    return None if timestamp is None else (timestamp - EPOCH) // timedelta(**unit)


def to_hex(content):
    return None if content is None else content.hex().upper()


def nulls_first_key(*values):
    return tuple((value is not None, value) for value in values)


def winners(rows, dedup_key, sort_key):
    return {dedup_key(row): row for row in sorted(rows, key=sort_key)}


def cells(line):
    """Parse a CSV line into fields, returning None if its quoting is malformed."""
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def number(text, target_type, bits=64):
    pattern = (
        r"[+-]?\d+" if target_type is int else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    if not re.fullmatch(pattern, text, re.ASCII):
        raise Misfit(text)
    if target_type is int and not -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
        raise Misfit(text)
    return target_type(text)


class Row(dict):
    __getattr__ = dict.__getitem__

    def pick(self, columns):
        return tuple(self[name] for name in columns.split())


@cache
def _read(path):
    return [Row(row) for row in pq.read_table(path).to_pylist(maps_as_pydicts="strict")]


@dataclass(frozen=True)
class Data:
    folder: str

    def __getattr__(self, table):
        return _read(f"{self.folder}/{table}.parquet")

    def topic(self, name):
        return [message for message in self.messages if message.topic == name]

    def meters(self):
        return [
            row
            for row in self.log_records
            if row.topic in ("meters_north", "meters_south")
        ]

    def lines(self, *prefixes):
        matching_rows = [
            row for row in self.file_lines if row.file_path.startswith(prefixes)
        ]
        return sorted(matching_rows, key=lambda row: (row.file_path, row.line_no))

    def files(self, *prefixes):
        return {
            row.file_path: row.content
            for row in self.stored_files
            if row.file_path.startswith(prefixes)
        }


def comparable(value):
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return "NaN" if value != value else value


def assert_same_rows(actual, expected):
    actual = Counter(map(comparable, actual))
    expected = Counter(map(comparable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


@dataclass(frozen=True)
class Model:
    """A plan paired with the reference implementation that produces its expected rows.

    Columns in ``json`` are compared as parsed values; columns in ``free`` are ignored.
    """

    plan: Callable
    rows: Callable
    json: tuple[str, ...]
    free: tuple[str, ...]

    def check(self, result, data_dir):
        def normalize_value(name, value):
            is_json = name in self.json and parse(value) is not INVALID
            return dump_json(parse(value)) if is_json else value

        columns = [name for name in result.column_names if name not in self.free]
        actual = [
            [normalize_value(name, row[name]) for name in columns]
            for row in result.to_pylist()
        ]
        expected = [
            [
                normalize_value(name, value)
                for name, value in zip(columns, row, strict=True)
            ]
            for row in self.rows(Data(data_dir))
        ]
        assert_same_rows(actual, expected)


MODELS: dict[str, Model] = {}


def model_of(plan_module, json=(), free=()):
    """Register a function as the reference model for the same-named plan in ``plan_module``."""

    def register(rows):
        MODELS[rows.__name__] = Model(
            getattr(plan_module, rows.__name__), rows, json, free
        )
        return rows

    return register
