"""Streaming reader for an array inside a JSON object that is too large to parse at once."""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from typing import Any, BinaryIO, NoReturn

from millrace.storage import read_chunks

_MAX_VALUE_SIZE = 64 << 20
_WHITESPACE = json.decoder.WHITESPACE


def _reject_constant(text: str) -> NoReturn:
    raise ValueError(f"{text} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def iter_array_elements(source: BinaryIO, array_key: str) -> Iterator[Any]:
    """Yield the elements of the array stored under ``array_key``.

    Raises ``ValueError``, possibly mid-iteration, unless the file is a JSON object with exactly
    one such array.
    """
    reader, match_count = _JsonStreamReader(source), 0
    for _ in reader.items("{", "}"):
        key = reader.value()
        reader.require(":")
        if not isinstance(key, str):
            _reject_constant(f"the name {key}")
        if key == array_key:
            match_count += 1
            yield from (reader.value() for _ in reader.items("[", "]"))
        else:
            reader.value()
    reader.require("")
    if match_count != 1:
        raise ValueError(f"the object has {match_count} members named {array_key}")


class _JsonStreamReader:
    def __init__(self, source: BinaryIO) -> None:
        self._chunks = codecs.iterdecode(read_chunks(source), "utf-8")
        self._text, self._position = "", 0

    def items(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each item in a container so that the caller can consume it."""
        self.require(opening)
        if self._skip(closing):
            return
        yield
        while self._skip(","):
            yield
        self.require(closing)

    def value(self) -> Any:
        self._skip_space()
        while True:
            try:
                value, end = _DECODER.raw_decode(self._text, self._position)
            except ValueError:
                if (
                    len(self._text) - self._position > _MAX_VALUE_SIZE
                    or not self._read_on()
                ):
                    raise
            else:
                # A number may span a chunk boundary: "1" or "1e+" could be the start of "1e+5".
                if end + 2 < len(self._text) or not self._read_on():
                    self._position = end
                    return value

    def require(self, delimiter: str) -> None:
        if not self._skip(delimiter):
            raise ValueError(f"expected {delimiter or 'the end'}")

    def _skip(self, delimiter: str) -> bool:
        self._skip_space()
        matched = self._text[self._position : self._position + 1] == delimiter
        self._position += matched
        return matched

    def _skip_space(self) -> None:
        self._position = _WHITESPACE.match(self._text, self._position).end()
        while self._position == len(self._text) and self._read_on():
            self._position = _WHITESPACE.match(self._text).end()

    def _read_on(self) -> bool:
        if chunk := next(self._chunks, ""):
            self._text, self._position = self._text[self._position :] + chunk, 0
        return bool(chunk)
