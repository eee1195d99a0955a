"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest

from shelfcast.llm.chat import ChatTemplate, format_conversations
from shelfcast.llm.chat_digests import chat_digests
from tests.llm.corpora import with_clashing_columns


def make_turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(df)


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "a&b"),
        (1, 0, "user", "😀</s>"),
        (1, 1, "assistant", "<|end|>"),
    ]
    (example,) = format_conversations(
        make_turns(spark, [*rows, (1, 3, "user", None)])
    ).collect()
    assert example.formatted == (
        "<|start|>user<|message|>😀&#60;/s><|end|>"
        "<|start|>assistant<|message|>&#60;|end|><|continue|>a&#38;b<|end|>"
        "<|start|>user<|message|><|end|>"
    )
    assert [example.formatted[a:b] for a, b in example.loss_spans] == [
        "&#60;|end|>",
        "a&#38;b",
    ]


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "user", "x") for turn in [*range(10), None]]
    actual = format_conversations(make_turns(spark, rows), segment_turns=4).collect()
    assert {row.segment: row.formatted.count("x") for row in actual} == {
        0: 4,
        1: 4,
        2: 3,
    }


def test_segments_by_turn_count_regardless_of_numbering(spark):
    rows = [(1, 1_700_000_000 + 5000 * n, "user", f"x{n}") for n in range(4)]
    rows += [(2, 7, "user", f"x{n}") for n in range(9)]
    rows += [(None, None, "user", "x0")] * 5
    actual = format_conversations(
        make_turns(spark, rows[::-1]), segment_turns=4
    ).collect()
    assert {row[:3]: "".join(filter(str.isdigit, row.formatted)) for row in actual} == {
        (1, 0, 1): "0123",
        (2, 0, 3): "0123",
        (2, 1, 3): "4567",
        (2, 2, 3): "8",
        (None, 0, 2): "0000",
        (None, 1, 2): "0",
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "[INST]", "\n", "</s>")]
)
def test_round_trips_adversarial_text_and_edge_case_rows(spark, template):
    fragments = [
        template.start,
        template.body,
        template.between,
        template.end,
        *template.reserved,
    ]
    fragments += ["&", "&#60;", "&#38;", "#60;", "<", "<|", "end|>"]
    fragments += ["\n", "\\", "%s", "😀", "\ufeff", " "]
    roles = ["user", "assistant", "assistant", "system", None, template.body]
    rng = random.Random(9)
    rows = [
        (
            conv_id,
            rng.choice([None, -1, *range(8)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n)),
        )
        for conv_id in [None, *range(60)]
        for n in range(rng.randint(1, 9))
    ]
    rows += [
        rows[3],
        rows[3],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "é</s>" * 100000),
    ]
    rows += [(72, turn, roles[turn % 3], f"turn {turn}") for turn in range(3000)]
    rng.shuffle(rows)

    def compute_digests(conv_id):
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        ]
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        lines_sha, loss_sha = (
            hashlib.sha256(x.encode()).hexdigest() for x in (lines, loss_text)
        )
        return conv_id, len(turns), lines_sha, len(loss_text), loss_sha

    actual = [
        row[:5] for row in chat_digests(make_turns(spark, rows), template).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        map(compute_digests, {row[0] for row in rows}), key=str
    )


def test_rejects_control_strings_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(end="###")
