"""Format conversations as training text, with loss spans over the assistant's turns.

A message consists of ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``.
Any ``<|`` in the text is escaped with a backslash between the two characters, and roles are
URL-encoded, so neither can inject a special token and every turn round-trips exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let
from tillroll.llm.documents import broadcast_if_small
from tillroll.llm.expressions import null_to_empty
from tillroll.operators.ranking import with_row_index
from tillroll.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``parts``, the ``formatted`` text and its ``loss_spans``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Each span holds the
    ``start`` and ``end`` offsets (code points, end exclusive) of the text of one
    ``trained_role`` turn, excluding special tokens.

    A conversation with more than ``turns_per_part`` turns is sorted across multiple tasks and
    split into well-formed ``parts``, numbered from 0. No turns are dropped.

    A null text or role is treated as an empty string. Null turn numbers sort last, ties are
    broken by role and then text, and duplicate rows are kept. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and an empty input produces no rows.
    """
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        null_to_empty(F.col("role").cast("string")).alias("role"),
        null_to_empty(F.col("text").cast("string")).alias("text"),
    )
    sortable_turns = turns.select(F.col("conv_id").cast("long"), sort_key.alias("turn"))
    return (
        _assign_parts(sortable_turns, turns_per_part)
        .groupBy("conv_id", "part", "parts")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn(
            "segments",
            _build_segments(_merge_consecutive_turns(F.col("turns")), trained_role),
        )
        .select(
            *("conv_id", "part", "parts"),
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias(
                "formatted"
            ),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns with ``role`` and ``text`` fields."""

    def parse_message(header_and_body: Column) -> Column:
        role = F.url_decode(header_and_body[0])
        return F.transform(
            F.split(header_and_body[1], re.escape(SEPARATOR)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    message_pattern = F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    messages = F.regexp_extract_all(formatted, message_pattern, 1)
    return F.flatten(
        F.transform(messages, lambda msg: let(F.split(msg, "\n", 2), parse_message))
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by ``spans``, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")


def escape(text: Column) -> Column:
    """Insert a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's number of ``parts``."""
    join_key = F.struct("conv_id").alias("key")
    long_chats = materialize(
        turns.groupBy(join_key).count().filter(F.col("count") > turns_per_part)
    )
    single_part = {"part": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")}
    num_long_chats = long_chats.count()
    if not num_long_chats:
        return turns.withColumns(single_part)
    keyed = turns.select("*", join_key)
    long_chats = broadcast_if_small(long_chats, num_long_chats)
    split_turns = with_row_index(
        keyed.join(long_chats, "key"), ["key"], [F.col("turn")]
    ).select(
        *turns.columns,
        F.floor(F.col("position") / turns_per_part).alias("part"),
        F.ceil(F.col("count") / turns_per_part).alias("parts"),
    )
    return (
        keyed.join(long_chats, "key", "anti")
        .drop("key")
        .withColumns(single_part)
        .unionByName(split_turns)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and its consecutive ``texts``."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        previous = F.try_element_at(messages, F.lit(-1))
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        extended = previous.withField(
            "texts", F.array_append(previous["texts"], turn["text"])
        )
        merged_messages = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended
        )
        return F.when(previous["role"] == turn["role"], merged_messages).otherwise(
            F.array_append(messages, new_message)
        )

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, merge_turn)


def _build_segments(messages: Column, trained_role: str) -> Column:
    """Render messages as text segments, flagged as ``trained`` if they count toward the loss."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
        segment_pairs = F.transform(
            message["texts"],
            lambda text, index: F.array(
                make_segment(F.when(index == 0, header).otherwise(SEPARATOR)),
                make_segment(escape(text), message["role"] == trained_role),
            ),
        )
        return F.array_append(F.flatten(segment_pairs), make_segment(END))

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["place"] + F.length(segment["text"])
        span = F.struct(acc["place"].alias("start"), end.alias("end"))
        spans = F.when(segment["trained"], F.array_append(acc["spans"], span))
        return F.struct(
            end.alias("place"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("place"), empty_spans.alias("spans"))
    return F.aggregate(
        segments, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
