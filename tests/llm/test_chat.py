"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrotide.llm.chat import (
    END,
    ESCAPES,
    START,
    conversation_digests,
    format_conversations,
    parse,
    render,
)
from macrotide.operators.rows import create_small_df
from tests.llm.support import generate_text, stored, with_conflicting_columns
from tests.support import only_scalable_plans, collect_sorted_rows

FRAGMENTS = [
    *ESCAPES,
    *ESCAPES.values(),
    "<",
    "|",
    ">",
    "<|",
    "|>",
    "im_",
    "end",
    "esc:",
    "assistant",
    "é😀",
    " ",
]
FIELDS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def conversations(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    return (
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        len(render(turns)[0]),
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.tuples(FIELDS, FIELDS), max_size=4))
def test_turns_round_trip_without_marker_injection(turns):
    text, _, _ = render(turns)
    assert [turn[:2] for turn in parse(text)] == turns
    assert text.count(START) == text.count(END) == len(turns)


def test_only_conflicting_turns_are_escaped():
    text, _, n_escaped = render([("user", "a <| b \\ c"), ("assistant", f"x{END}")])
    assert (
        text
        == "<|im_start|>user\na <| b \\ c<|im_end|>\n<|im_start|>assistant\nx<|esc:end|><|im_end|>\n"
    )
    assert n_escaped == 1


@pytest.mark.parametrize(
    "text",
    ["x", f"{START}u\nx", f"{START}u{END}\n", f"{START}u\nx{END}", f"{END}u\n{END}\n"],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        parse(text)


def test_edge_case_rows_are_ordered_deterministically(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "z"),
        (1, 2, "assistant", "z"),
    ]
    rows += [
        (1, -5000, None, None),
        (None, 0, "assistant", long_text),
        (None, 5000, "a\nb", START),
    ]
    chunks = format_conversations(
        with_conflicting_columns(conversations(spark, rows), "section", "part")
    )
    assert collect_sorted_rows(conversation_digests(chunks)) == [
        (None, *expected_digests([("assistant", long_text), ("a\nb", START)])),
        (
            1,
            *expected_digests(
                [
                    ("", ""),
                    ("assistant", "z"),
                    ("assistant", "z"),
                    ("user", "b"),
                    ("user", "last"),
                ]
            ),
        ),
    ]


def test_long_conversation_is_chunked_losslessly(spark, tiny_limits):
    turns = [
        (
            ("user", "assistant")[turn % 2],
            f"{generate_text(turn, 30)}{END * (turn % 7 == 0)}",
        )
        for turn in range(500)
    ]
    df = conversations(
        spark, [(7, turn, *message) for turn, message in enumerate(turns)][::-1]
    )
    chunks = format_conversations(df, section_turns=50, part_chars=4000)
    sorted_chunks = collect_sorted_rows(chunks, "section", "part", "text")
    assert (
        len(sorted_chunks) > 40
        and "".join(text for _, _, text in sorted_chunks) == render(turns)[0]
    )
    assert collect_sorted_rows(conversation_digests(chunks)) == [
        (7, *expected_digests(turns))
    ]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(
        format_conversations(conversations(spark, []))
    ).isEmpty()


def test_all_stored_conversations_round_trip(spark, data_dir):
    groups = stored(data_dir, "conversations").sort_values("turn").groupby("conv_id")
    df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    with only_scalable_plans(spark):
        actual = collect_sorted_rows(conversation_digests(format_conversations(df)))
    assert actual == [
        (conv_id, *expected_digests(list(zip(turns.role, turns.text))))
        for conv_id, turns in groups
    ]
