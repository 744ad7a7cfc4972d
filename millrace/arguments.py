"""Argument validation that lets jobs fail fast."""

from __future__ import annotations

from collections.abc import Collection


def validate_choice(label: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{label} must be one of {', '.join(choices)}, not {value!r}")
