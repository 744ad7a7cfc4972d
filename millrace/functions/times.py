"""Timestamp parsing and formatting, tumbling windows and dated folder names. All times are UTC."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import floor_div, match_or_null

DATE = r"\d{4}-\d\d-\d\d"
TIME_OF_DAY = r"\d\d:\d\d:\d\d(?:\.\d+)?"
ZONE_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

ISO_TIME = rf"{DATE}[T ]{TIME_OF_DAY}{ZONE_OFFSET}?"
UTC_TIME = rf"{DATE}[T ]{TIME_OF_DAY}Z?"
RFC_3339 = rf"{DATE}T{TIME_OF_DAY}{ZONE_OFFSET}"

MINUTE_FOLDER_TEMPLATE = "YYYY/MM/DD/HH/mm"

# Maps folder template placeholders to Spark datetime patterns.
_FOLDER_FIELDS = {"YYYY": "yyyy", "MM": "MM", "DD": "dd", "HH": "HH", "mm": "mm"}
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600}


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date, returning null if it is invalid."""
    return match_or_null(text, DATE).try_cast("date")


def parse_instant(text: Column, pattern: str = ISO_TIME) -> Column:
    """Parse a timestamp matching the regex ``pattern``, or return null. The default zone is UTC."""
    return match_or_null(text, pattern).try_cast("timestamp")


def truncate_to_millis(timestamp: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(timestamp))


def _strip_trailing_zeros(decimal_text: Column) -> Column:
    return F.regexp_replace(decimal_text, r"\.?0*\z", "")


def format_iso_timestamp(
    timestamp: Column, offset_millis: Column | None = None
) -> Column:
    """Format a timestamp as ISO 8601, in UTC or at the given offset.

    Fractional seconds are truncated to milliseconds and have no trailing zeros.
    """
    zone = F.lit("Z")
    if offset_millis is not None:
        timestamp = F.timestamp_millis(F.unix_millis(timestamp) + offset_millis)
        offset = F.date_format(
            F.timestamp_millis(F.abs(offset_millis.cast("long"))), "HH:mm:ss"
        )
        sign = F.when(offset_millis < 0, "-").otherwise("+")
        zone = F.when(offset == "00:00:00", zone).otherwise(
            F.concat(sign, F.regexp_replace(offset, r":00\z", ""))
        )
    return F.concat(
        _strip_trailing_zeros(F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS")),
        zone,
    )


def format_iso_duration(micros: Column) -> Column:
    """Format a duration like ``PT8H12.5S``, truncating to milliseconds and omitting zero parts."""
    millis = floor_div(F.abs(micros), 1000)
    sign = F.when(micros < 0, "-").otherwise("")

    def format_part(amount: Column, unit: str) -> Column:
        text = _strip_trailing_zeros(amount.cast("decimal(20,3)").cast("string"))
        return F.when(amount != 0, F.concat(sign, text, F.lit(unit))).otherwise("")

    parts = (
        format_part(floor_div(millis, 3_600_000), "H"),
        format_part(floor_div(millis, 60_000) % 60, "M"),
        format_part(millis % 60_000 / 1000, "S"),
    )
    return F.when(millis == 0, "PT0S").when(millis > 0, F.concat(F.lit("PT"), *parts))


def parse_window_seconds(duration: str) -> int:
    """Convert a window duration such as ``30s``, ``5m`` or ``2h`` to seconds."""
    match = re.fullmatch(r"([1-9]\d*)([smh])", duration)
    if not match:
        raise ValueError(
            f"a window is a positive number followed by s, m or h, not {duration!r}"
        )
    return int(match[1]) * _UNIT_SECONDS[match[2]]


def window_end(timestamp: Column, duration: str) -> Column:
    """Return the end of the epoch-aligned tumbling window containing the timestamp."""
    seconds = parse_window_seconds(duration)
    return F.timestamp_seconds(
        (floor_div(F.unix_seconds(timestamp), seconds) + 1) * seconds
    )


def format_folder_template(
    timestamp: Column, template: str = MINUTE_FOLDER_TEMPLATE
) -> Column:
    """Substitute ``YYYY``, ``MM``, ``DD``, ``HH`` and ``mm`` in a folder template."""
    parts = re.split(f"({'|'.join(_FOLDER_FIELDS)})", template)
    return F.concat(
        *[
            (
                F.date_format(timestamp, _FOLDER_FIELDS[part])
                if part in _FOLDER_FIELDS
                else F.lit(part)
            )
            for part in parts
            if part
        ]
    )
