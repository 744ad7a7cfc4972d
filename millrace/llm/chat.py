"""Render conversations as training text that is guaranteed to parse back to the same turns.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import bind
from millrace.operators.frames import evaluate_once

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template with the grammar ``(opening role separator text closing)*`` and escaping.

    Within a role or text, ``\0`` encodes a backslash, ``\1`` to ``\3`` the three markers and
    ``\4`` to ``\6`` their first characters. Any other backslash is literal. Markers are also
    matched, and therefore escaped, without their leading and trailing whitespace.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if not all(markers) or re.search(r"[\\0-6]", "".join(markers)):
            raise ValueError(
                "markers may not be empty or hold a backslash or the digits 0 to 6"
            )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), text, F.lit(self.closing))

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)``. Malformed turns become null."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substr(raw_turn, F.lit(len(self.opening) + 1))
            has_marker = body.contains(_strip_marker(self.opening)) | body.contains(
                _strip_marker(self.closing)
            )
            fields = F.transform(
                _split(body, self.separator, 2), lambda x: self.unescape(x)
            )
            is_valid = (
                raw_turn.startswith(self.opening)
                & body.contains(self.separator)
                & ~has_marker
            )
            return F.when(
                is_valid, bind(fields, lambda pair: _turn_struct(pair[0], pair[1]))
            )

        def parse_turns(parts: Column) -> Column:
            parsed = F.transform(F.slice(parts, 1, F.size(parts) - 1), parse_turn)
            is_unterminated = F.element_at(parts, -1) != ""
            return F.when(
                is_unterminated, F.concat(parsed, F.array(F.lit(None)))
            ).otherwise(parsed)

        return bind(_split(formatted, self.closing), parse_turns)

    def unescape(self, text: Column) -> Column:
        for code, literal in reversed(list(enumerate(self._controls()))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(literal))
        return text

    def safe_turn(self, role: Column, text: Column) -> Column:
        """Return ``(role, text, level)`` at the lowest escape level that round-trips.

        Level 0 escapes nothing. Level 1 escapes backslashes and the opening and closing markers.
        Level 2 escapes the first character of every marker, which also handles separators in the
        role and markers that only form when concatenated with what follows. If a turn still does
        not round-trip, the job fails because the template itself is ambiguous.
        """
        result = F.raise_error(F.lit("the chat template cannot represent a turn"))
        for level, codes in reversed(list(enumerate([(), (0, 1, 3), (0, 4, 5, 6)]))):
            escaped = self._escape(role, codes), self._escape(text, codes)
            round_trips = self.parse(self.render(*escaped)) == F.array(
                _turn_struct(role, text)
            )
            result = F.when(
                round_trips, _turn_struct(*escaped).withField("level", F.lit(level))
            ).otherwise(result)
        return result

    def _escape(self, text: Column, codes: Sequence[int]) -> Column:
        for code in codes:
            text = F.replace(
                text, F.lit(self._controls()[code]), F.lit(f"{_ESCAPE}{code}")
            )
        return text

    def _controls(self) -> list[str]:
        markers = [
            _strip_marker(marker)
            for marker in (self.opening, self.separator, self.closing)
        ]
        return [_ESCAPE, *markers, *(marker[0] for marker in markers)]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as one row per conversation.

    The result has ``conv_id``, ``part``, the ``formatted`` text, ``n_turns``, ``n_escaped`` (turns
    that needed escaping) and ``loss_spans``: the ``(start, size)`` in UTF-8 bytes of each text
    whose role is in ``loss_roles``. Turns are validated and escaped before the shuffle. A
    conversation must fit in one row; set ``turns_per_part`` to split longer ones by turn number
    into parts that are built in separate tasks.

    Null roles and texts become empty strings. Turns are ordered by ``turn``, nulls last, then by
    role and text; duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are dropped, and empty input produces an empty result.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    df = turns.select(
        "conv_id", part.alias("part"), "turn", role.alias("role"), text.alias("text")
    )
    df = evaluate_once(df, safe=template.safe_turn(F.col("role"), F.col("text")))
    df = df.withColumn(
        "rendered", template.render(F.col("safe.role"), F.col("safe.text"))
    )
    df = df.withColumns(
        {
            "header_size": F.octet_length(template.header(F.col("safe.role"))),
            "size": F.octet_length("safe.text"),
            "escaped": F.col("safe.level") > 0,
        }
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    size = F.octet_length("rendered")
    offset = (
        F.sum(size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    span = F.struct(
        (F.col("offset") + F.col("header_size")).cast("int").alias("start"), "size"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", "rendered")))
    spans = F.sort_array(
        F.collect_list(F.when(F.col("role").isin(list(loss_roles)), span))
    )
    return (
        df.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.count("*").alias("n_turns"),
            F.count_if("escaped").alias("n_escaped"),
            spans.alias("loss_spans"),
        )
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""

    def concat_spans(data: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.substring(data, span["start"] + 1, span["size"])
        )
        return F.array_join(
            F.transform(texts, lambda x: template.unescape(x.cast("string"))), ""
        )

    return bind(formatted.cast("binary"), concat_spans)


def _strip_marker(marker: str) -> str:
    return marker.strip() or marker


def _split(text: Column, marker: str, limit: int = -1) -> Column:
    return F.split(text, rf"\Q{marker}\E", limit)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
