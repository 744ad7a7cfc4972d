"""Edit JSON objects while preserving the original text of unchanged values.

An object is represented by its *members*: a ``map<string,string>`` from each key to the raw JSON
text of its value. Parsing and reserializing would reformat numbers (``2.0`` as ``2``), round long
ones and sort nested keys; splitting the text avoids this.

All input must be valid JSON, which can be checked with ``json_values.parse``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import bind

# Matches a JSON string. The first alternative is a fast path for strings without escaped quotes.
STRING = r'(?>"(?>[^"]*)(?<!\\)"|"[^"\\]*(?:\\.[^"\\]*)*+")'

_TOKEN = rf'{STRING}|[^"\[\]{{}},:]+|.'

# Maximum nesting depth handled by a single regex. Deeper values fall back to a slower token scan.
_PATTERN_DEPTH = 12


def _build_value_pattern() -> str:
    nested = "(?!)"
    for _ in range(_PATTERN_DEPTH):
        nested = rf'[\[{{](?:{STRING}|[^"\[\]{{}}]+|{nested})*+[\]}}]'
    return rf"(?>{STRING}|[\w.+-]+|{nested})"


_VALUE = _build_value_pattern()
_MEMBER = rf"\G\s*[{{,]\s*{STRING}\s*:\s*({_VALUE})"


def members(text: Column) -> Column:
    """Return a JSON object's members as a map, or null for any other JSON value."""

    def build_map(arrays: Column) -> Column:
        is_complete = F.size(arrays[0]) == F.size(arrays[1])
        return F.when(is_complete, F.map_from_arrays(arrays[0], arrays[1])).when(
            arrays[0].isNotNull(),
            F.map_from_arrays(arrays[0], _extract_member_values(text)),
        )

    keys = F.json_object_keys(text)
    values = F.regexp_extract_all(text, F.lit(_MEMBER))
    return bind(F.array(keys, values), build_map)


def _extract_member_values(text: Column) -> Column:
    """Extract an object's raw values by splitting on top-level colons, commas and closing brace."""

    def split_on_delimiters(tokens: Column) -> Column:
        def scan_token(state: Column, token: Column) -> Column:
            depth = state["depth"]
            position = state["passed"] + 1
            offsets = state["marks"]
            is_delimiter = (depth == 1) & token.isin(":", ",", "}")
            delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
            offsets = F.when(is_delimiter, F.array_append(offsets, position)).otherwise(
                offsets
            )
            return F.struct(
                (depth + delta).alias("depth"),
                position.alias("passed"),
                offsets.alias("marks"),
            )

        def extract_values(state: Column) -> Column:
            def get_value(colon: Column, index: Column) -> Column:
                span = F.slice(
                    tokens, colon + 1, F.get(state["marks"], 2 * index + 1) - colon - 1
                )
                return F.btrim(F.array_join(span, ""), F.lit(" \t\r\n"))

            return F.transform(
                F.filter(state["marks"], lambda _, index: index % 2 == 0), get_value
            )

        initial = F.expr(
            "struct(0 as depth, 0 as passed, cast(array() as array<int>) as marks)"
        )
        return F.aggregate(tokens, initial, scan_token, extract_values)

    return bind(F.regexp_extract_all(text, F.lit(_TOKEN), 0), split_on_delimiters)


def member(text: Column, name: str) -> Column:
    """Return the raw JSON text of one member of an object.

    Envelopes usually end with their payload, so a fast path extracts the last member without
    parsing the others.
    """
    key_pattern = re.escape(json.dumps(name))
    tail_pattern = rf"{key_pattern}(?<!\\{key_pattern})\s*:\s*({_VALUE})\s*\}}\s*\z"
    return F.coalesce(
        F.get(F.regexp_extract_all(text, F.lit(tail_pattern)), 0), members(text)[name]
    )


def member_names(text: Column) -> Column:
    """Return a JSON object's distinct top-level keys in byte order, or null for other values."""
    return F.sort_array(F.array_distinct(F.json_object_keys(text)))


def object_from_map(member_map: Column) -> Column:
    """Build a JSON object from a map of keys to raw JSON values."""

    def format_member(key: Column, value: Column) -> Column:
        unescaped = F.concat(F.lit('"'), key, F.lit('":'), value)
        needs_escaping = key.rlike(r'["\\\x00-\x1f]')
        return F.when(needs_escaping, F.concat_ws(":", quote(key), value)).otherwise(
            unescaped
        )

    entries = F.transform(
        F.map_entries(member_map), lambda e: format_member(e["key"], e["value"])
    )
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def object_from_columns(values: Mapping[str, Column]) -> Column:
    """Build a JSON object from fixed keys and raw JSON columns, omitting SQL nulls."""
    entries = [
        F.concat(F.lit(f"{json.dumps(key)}:"), value) for key, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def concat_objects(*objects: Column) -> Column:
    """Concatenate JSON objects with disjoint keys into a single object."""
    bodies = [
        F.get(F.regexp_extract_all(text, F.lit(r'(?s)(".*)\}')), 0) for text in objects
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *bodies), F.lit("}"))


def merge_objects(base: Column, overrides: Column) -> Column:
    """Merge two JSON objects, with ``overrides`` taking precedence on duplicate keys."""
    concatenated = concat_objects(base, overrides)
    keys_overlap = F.arrays_overlap(
        F.json_object_keys(base), F.json_object_keys(overrides)
    )
    return F.when(
        keys_overlap, bind(concatenated, lambda text: object_from_map(members(text)))
    ).otherwise(concatenated)


def with_members(member_map: Column, values: Mapping[str, Column]) -> Column:
    """Set members to the given raw JSON values, overwriting existing keys."""
    if not values:
        return member_map
    map_args = [arg for key, value in values.items() for arg in (F.lit(key), value)]
    return F.map_concat(member_map, F.create_map(*map_args))


def without_members(member_map: Column, names: Iterable[str]) -> Column:
    excluded = list(names)
    return (
        F.map_filter(member_map, lambda key, _: ~key.isin(excluded))
        if excluded
        else member_map
    )


def map_or_empty(string_map: Column) -> Column:
    """Return the string map, or an empty map if it is null."""
    return F.coalesce(string_map, F.create_map().cast("map<string,string>"))


def quote(text: Column) -> Column:
    """Encode text as a JSON string. SQL null becomes JSON null."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def encode(value: Column) -> Column:
    """Serialize a value of any type to JSON. SQL null becomes JSON null."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)\[(.*)\]", 1)


def compact(text: Column) -> Column:
    """Minify JSON text by removing optional whitespace, including line breaks."""
    return F.regexp_replace(text, rf'\G((?:[^"\s]+|{STRING})*+)\s+', "$1")


def string(text: Column) -> Column:
    """Decode a JSON string, returning null for any other value."""
    decoded = F.when(
        text.contains("\\"), F.try_parse_json(text).cast("string")
    ).otherwise(F.btrim(text, F.lit('"')))
    return F.when(text.startswith('"'), decoded)


def as_text(text: Column) -> Column:
    """Convert JSON to a text column: decode strings, map null to SQL null and minify the rest."""
    return (
        F.when(text.startswith('"'), string(text))
        .when(text.startswith("{") | text.startswith("["), compact(text))
        .when(text != "null", text)
    )


def type_name(text: Column) -> Column:
    """Return the JSON type: object, array, string, boolean, null or number."""
    first_char = F.regexp_extract(text, r"\S", 0)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )
