"""Parsing and formatting of CSV lines.

``from_csv`` repairs unclosed quotes and pads short lines. Load jobs must quarantine such lines, so
this module parses with regular expressions instead.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from millrace.arguments import validate_choice
from millrace.functions.binary import to_base64
from millrace.functions.columns import full_match


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Embedded quotes are doubled or preceded by ``escape``.

    With ``multiline``, quoted cells may contain line breaks, and each file is read by one task.
    An unquoted cell equal to ``null_text`` is null. If ``null_text`` is None, empty cells are null.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str | None = None
    header: bool = True
    encoding: str = "UTF-8"
    multiline: bool = False
    null_text: str | None = None

    def __post_init__(self) -> None:
        special_chars = [
            self.delimiter,
            self.quote,
            *([self.escape] if self.escape else []),
        ]
        if any(len(char) != 1 for char in special_chars) or len(
            set(special_chars)
        ) < len(special_chars):
            raise ValueError(
                "delimiter, quote and escape must be different single characters"
            )
        try:
            codecs.lookup(self.encoding)
        except LookupError:
            raise ValueError(f"there is no encoding {self.encoding!r}") from None

    @classmethod
    def named(
        cls, name: str, delimiter: str | None = None, encoding: str = "UTF-8"
    ) -> Dialect:
        """Return a preset from ``DIALECTS``, optionally overriding its delimiter."""
        validate_choice("the CSV dialect", name, DIALECTS)
        preset = DIALECTS[name]
        return replace(
            preset, delimiter=delimiter or preset.delimiter, encoding=encoding
        )

    @classmethod
    def of(cls, dialect: Dialect | str) -> Dialect:
        return cls.named(dialect) if isinstance(dialect, str) else dialect


# Presets for the CSV dialects used by other systems.
DIALECTS = {
    "Default": Dialect(multiline=True),
    "Excel": Dialect(multiline=True),
    "RFC4180": Dialect(multiline=True),
    "TDF": Dialect(delimiter="\t", multiline=True),
    "MySQL": Dialect(delimiter="\t", quote="\uffff", escape="\\", null_text=r"\N"),
    "PostgreSQLCsv": Dialect(multiline=True, null_text=""),
    "Oracle": Dialect(escape="\\", multiline=True, null_text=r"\N"),
    "InformixUnload": Dialect(delimiter="|", escape="\\", multiline=True),
}

# Recognized escape sequences. Any other escaped character is treated as a literal.
_ESCAPE_SEQUENCES = {"0": "\0", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


def _escape_regex_char(character: str) -> str:
    return f"\\x{{{ord(character):x}}}"


def split_cells(line: Column, dialect: Dialect) -> Column:
    """Split a line into untrimmed cells, or return null if a quoted cell is not closed properly."""
    delimiter = _escape_regex_char(dialect.delimiter)
    quote = _escape_regex_char(dialect.quote)
    escape = _escape_regex_char(dialect.escape) if dialect.escape else ""
    escape_pattern = f"|{escape}(?s:.)" if escape else ""
    quoted_pattern = (
        f"{quote}(?:[^{quote}{escape}]++|{quote}{quote}{escape_pattern})*+{quote}"
    )
    cell_pattern = f"(?:{quoted_pattern}|(?!{quote})(?:[^{delimiter}{escape}]++{escape_pattern})*+)"

    def unescape(text: Column, escape_chars: str) -> Column:
        if not escape:
            return (
                F.regexp_replace(text, f"(?s)[{escape_chars}](.)", "$1")
                if escape_chars
                else text
            )

        def decode_token(token: Column) -> Column:
            escape_map = F.create_map(
                *[F.lit(part) for pair in _ESCAPE_SEQUENCES.items() for part in pair]
            )
            decoded = F.coalesce(escape_map[token.substr(2, 1)], token.substr(2, 1))
            return F.when(token.rlike(f"^[{escape_chars}]"), decoded).otherwise(token)

        tokens = F.regexp_extract_all(text, F.lit(f"(?s)[^{escape_chars}]+|.."), 0)
        return F.array_join(F.transform(tokens, decode_token), "")

    def apply_null_marker(raw: Column, value: Column) -> Column:
        return (
            value
            if dialect.null_text is None
            else F.when(raw != dialect.null_text, value)
        )

    def parse_cell(raw: Column) -> Column:
        quoted_value = unescape(raw.substr(F.lit(2), F.length(raw) - 2), quote + escape)
        unquoted_value = apply_null_marker(raw, unescape(raw, escape))
        return F.when(raw.startswith(dialect.quote), quoted_value).otherwise(
            unquoted_value
        )

    plain_cells = F.split(line, delimiter)
    if dialect.null_text is not None:
        plain_cells = F.transform(plain_cells, lambda raw: apply_null_marker(raw, raw))
    terminated_line = F.concat(line, F.lit(dialect.delimiter))
    raw_cells = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({cell_pattern}){delimiter}")
    )
    return F.when(~line.rlike(f"[{quote}{escape}]"), plain_cells).when(
        full_match(terminated_line, f"(?:{cell_pattern}{delimiter})*+"),
        F.transform(raw_cells, parse_cell),
    )


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a value for export: binary as base64, timestamps as ISO 8601, nested types as JSON."""
    match data_type:
        case BinaryType():
            return to_base64(value)
        case TimestampType():
            return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        case ArrayType() | MapType() | StructType():
            return F.to_json(
                value, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
            )
    return value.cast("string")


def join_cells(cells: Iterable[Column]) -> Column:
    """Build a CSV record, quoting every non-null cell to distinguish empty strings from nulls."""
    quote = F.lit('"')
    quoted_cells = [
        F.concat(quote, F.replace(cell, quote, F.lit('""')), quote) for cell in cells
    ]
    return F.array_join(F.array(*quoted_cells), ",", "")
