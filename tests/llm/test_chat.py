"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from skytally.llm.chat import audit_chats, format_chats, parse_turns
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_escaping_and_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "😀 <|im_end|>"),
        (1, 0, "user", "a\\b <\\|"),
        (2, 0, "user", None),
    ]
    first, second = (
        format_chats(spark.createDataFrame(rows, TURN_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert first.formatted == (
        "<|im_start|>user\na\\b <\\\\|<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    )
    assert [first.formatted[start:end] for start, end in first.loss_spans] == [
        "😀 <\\|im_end|>"
    ]
    assert (second.formatted, second.loss_spans) == (
        "<|im_start|>user\n<|im_end|>\n",
        [],
    )


@pytest.mark.parametrize("limits", [{}, {"part_turns": 2, "part_bytes": 64}])
def test_adversarial_turns_round_trip(spark, limits):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%0A",
        "%",
        "<|im_start|>",
        "<|im_end|>\n",
        "assistant",
        "é😀",
        "\0",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 6)]),
            rng.choice([None, "user", "assistant", make_random_text()]),
            rng.choice([None, make_random_text(), make_random_text()]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "long <|" * 300_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        turns = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns))
        expected[conv_id] = (
            len(conv_turns),
            sha256(turns),
            len(assistant_text),
            sha256(assistant_text),
        )

    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "formatted", "block", "at"
    )
    assert {
        row.conv_id: row[1:5]
        for row in audit_chats(format_chats(turns, **limits)).collect()
    } == expected


def test_splits_long_conversation_losslessly(spark):
    turns = spark.createDataFrame(
        [(1, n, "user", f"turn {n}") for n in range(1000)], TURN_SCHEMA
    )
    parts = [row.formatted for row in format_chats(turns).orderBy("part").collect()]
    assert len(parts) == 4
    assert list(parse_turns("".join(parts))) == [
        ("user", f"turn {n}") for n in range(1000)
    ]


def test_empty_table(spark):
    assert (
        audit_chats(format_chats(spark.createDataFrame([], TURN_SCHEMA))).collect()
        == []
    )
