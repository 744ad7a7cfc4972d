"""Type signatures of JSON objects, built with an explicit stack to avoid the recursion limit."""

from __future__ import annotations

import json
import re

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<STRING_VALUE>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<INTEGER_VALUE>-?(?:0|[1-9][0-9]*+)(?![.eE]))
      | (?P<DOUBLE_VALUE>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<BOOLEAN_VALUE>true|false)
      | (?P<NULL_VALUE>null)
      | (?P<mark>.|\Z)
    )""",
    re.VERBOSE,
)


def object_signature(text: str) -> str | None:
    """Return the type signature as JSON, or None if the text is not exactly one JSON object.

    Object keys are sorted, arrays are reduced to their distinct element signatures, and scalars
    are replaced by their type names.
    """
    try:
        signature = _parse_signature(_JsonTokenizer(text))
    except ValueError:
        return None
    return signature if signature.startswith("{") else None


class _JsonTokenizer:
    def __init__(self, text: str) -> None:
        self._next = _TOKEN.match(text)

    def take(self) -> re.Match:
        token = self._next
        self._next = _TOKEN.match(token.string, token.end())
        return token

    def skip(self, delimiter: str) -> bool:
        return self._next["mark"] == delimiter and bool(self.take())

    def require(self, delimiter: str) -> None:
        if not self.skip(delimiter):
            raise ValueError(f"{delimiter!r} is missing")

    def name(self) -> str:
        key = json.loads(self.take()["STRING_VALUE"] or "")
        self.require(":")
        return key

    def scalar(self) -> str:
        token_type = self.take().lastgroup
        if token_type == "mark":
            raise ValueError("a value is missing")
        return f'"{token_type}"'


def _parse_signature(tokenizer: _JsonTokenizer) -> str:
    # Track each open container's parsed entries and current key (None for arrays).
    container_stack: list[dict[str, str]] = []
    key_stack: list[str | None] = []
    while True:
        is_object = tokenizer.skip("{")
        if not is_object and not tokenizer.skip("["):
            signature = tokenizer.scalar()
        elif tokenizer.skip("}" if is_object else "]"):
            signature = _format_container({}, is_object)
        else:
            container_stack.append({})
            key_stack.append(tokenizer.name() if is_object else None)
            continue

        while container_stack:
            is_object = key_stack[-1] is not None
            container_stack[-1][key_stack[-1] if is_object else signature] = signature
            if tokenizer.skip(","):
                key_stack[-1] = tokenizer.name() if is_object else None
                break
            tokenizer.require("}" if is_object else "]")
            key_stack.pop()
            signature = _format_container(container_stack.pop(), is_object)
        else:
            tokenizer.require("")
            return signature


def _format_container(entries: dict[str, str], is_object: bool) -> str:
    if not is_object:
        return "[" + ",".join(sorted(entries)) + "]"
    pairs = (
        f"{json.dumps(key, ensure_ascii=False)}:{entries[key]}"
        for key in sorted(entries)
    )
    return "{" + ",".join(pairs) + "}"
