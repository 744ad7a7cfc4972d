"""Conversions between bytes, text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import match_or_null

_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?"


def try_decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def decode_utf8_lossy(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def to_base64(content: Column) -> Column:
    """Encode bytes as padded base64 without line breaks."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode a base64 string, returning null for invalid input."""
    return F.unbase64(match_or_null(text, _BASE64))


def to_big_endian_bytes(number: Column, num_bytes: int) -> Column:
    """Encode an integer as ``num_bytes`` bytes of big-endian two's complement."""
    return F.unhex(
        F.right(F.lpad(F.hex(number.cast("long")), 16, "0"), F.lit(2 * num_bytes))
    )


def to_ieee754_bytes(number: Column, num_bytes: int) -> Column:
    """Encode a float (4 bytes) or double (8 bytes) in big-endian IEEE 754 format."""
    class_name, method = (
        ("Float", "floatToIntBits")
        if num_bytes == 4
        else ("Double", "doubleToLongBits")
    )
    bits = F.java_method(F.lit(f"java.lang.{class_name}"), F.lit(method), number)
    return F.when(number.isNotNull(), to_big_endian_bytes(bits, num_bytes))
