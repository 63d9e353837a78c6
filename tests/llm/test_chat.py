"""Tests for chat template formatting and round-trip parsing. All turns are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    TURNS_SCHEMA,
    collect_by_id,
    find_plan_nodes,
    with_conflicting_columns,
)
from tests.support import make_df
from tillroll.llm.chat import format_chats, parse_turns
from tillroll.llm.queries import compute_chat_digests

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "\n",
    "%",
    "+",
    "😀",
    " a",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def test_merges_consecutive_same_role_turns_and_escapes_special_tokens(spark):
    rows = [
        (1, 2, "assistant", "😀"),
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "assistant", "Hi"),
    ]
    (chat,) = format_chats(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert chat.formatted == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_sep|>😀<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Hi", "😀"]


@settings(max_examples=4)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 5),
            st.none() | st.integers(-2, 4),
            st.sampled_from(["user", "assistant", "assistant", None]) | EDGE_CASE_TEXT,
            st.none() | EDGE_CASE_TEXT,
        ),
        min_size=50,
    )
)
def test_arbitrary_turns_round_trip(spark, rows):
    rows = rows + rows[:5]
    chats = format_chats(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), turns_per_part=7
    )
    assert collect_by_id(
        compute_chat_digests(chats), *DIGEST_COLUMNS
    ) == brute_force.chat_digests(rows)


def test_splits_long_conversation_into_bounded_parts(spark):
    roles = ["user", "assistant", "assistant"]
    rows = [(1, turn, roles[turn % 3], f"turn {turn}") for turn in range(1000)]
    rows.append((2, 0, "assistant", "long <| " * 100_000))
    chats = format_chats(make_df(spark, TURNS_SCHEMA, rows).repartition(4))
    parsed_df = chats.select(
        "conv_id", "part", "parts", parse_turns(F.col("formatted"))
    )
    parts = sorted(parsed_df.collect())
    sizes = [
        (conv_id, part, total, len(turns)) for conv_id, part, total, turns in parts
    ]
    assert sizes == [
        (1, 0, 4, 256),
        (1, 1, 4, 256),
        (1, 2, 4, 256),
        (1, 3, 4, 232),
        (2, 0, 1, 1),
    ]
    assert [tuple(turn) for *_, turns in parts for turn in turns] == [
        row[2:] for row in rows
    ]
    assert find_plan_nodes(chats, ["Python", "Arrow"]) == []


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(format_chats(make_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
