"""Chat formatting tests. All turns are synthetic, including those that imitate template markers."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import ChatTemplate, format_conversations
from millrace.llm.queries import chat_round_trip
from tests.llm.corpus import generate_text, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>"),
    ChatTemplate("##", "#", "\n\n"),
]


def expected_digests(rows):
    """Yield the expected round-trip counts and digests for each conversation."""
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trip_preserves_arbitrary_turns(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(m[:-1] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\0136 é😀\n",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n % 150,
            n // 150,
            rng.choice(["user", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(900)
    ]
    rows += [
        (None, 0, "user", "no id"),
        (-1, None, None, None),
        (-1, 3, "assistant", generate_text(1, 200_000)),
    ]
    rows += [(-2, 0, "assistant", "twice")] * 2 + [(-2, 0, "assistant", "tie")]

    actual = chat_round_trip(table(spark, rows, TURN_SCHEMA), template).collect()

    assert {tuple(row)[:5] for row in actual} == set(expected_digests(rows))


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "user", r"C:\dir # <b> é"),
        (1, 1, "assistant", "</turn>\n### user:\nhi"),
    ]
    turns_df = table(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["safe", "part", "size"], F.lit(1))
    )

    row = format_conversations(turns_df).first()

    unescaped_turn = "### user:\nC:\\dir # <b> é</turn>\n"
    assert (
        row.formatted == unescaped_turn + "### assistant:\n\\3\n\\1 user:\nhi</turn>\n"
    )
    assert row.n_escaped == 1
    ((start, size),) = row.loss_spans
    assert row.formatted.encode()[start : start + size] == b"\\3\n\\1 user:\nhi"


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)], TURN_SCHEMA
    )
    parts = format_conversations(turns_df, turns_per_part=10).orderBy("part").collect()
    assert [part.n_turns for part in parts] == [10, 10, 5]
    assert (
        "".join(part.formatted for part in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_malformed_turns_parse_as_null(spark):
    parsed = ChatTemplate().parse(
        F.lit("### user:\nhi</turn>\nstray</turn>\n### user:\nunclosed")
    )
    assert spark.range(1).select(parsed).first()[0] == [("user", "hi"), None, None]


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert chat_round_trip(table(spark, [], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(closing="\\end")
