"""Format conversations as training text with a loss mask, using only Spark expressions.

A turn is ``<turn>ROLE<text>MESSAGE</turn>`` followed by a newline. Consecutive messages with the
same role are merged into one turn, each keeping its own ``<text>`` tag. In roles and messages,
``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;``, so content cannot be mistaken for a tag and
messages round-trip exactly.

Messages are ordered by ``turn`` (nulls first), with ties broken by role and then text; duplicate
rows are retained. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
conversation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import null_to_empty
from tillhouse.operators.ordered import preceding_sum, with_running_aggregates

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"))

MESSAGES_PER_EXAMPLE = 1024

_TURNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    messages_per_example: int = MESSAGES_PER_EXAMPLE,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text and ``loss_spans``:
    the zero-based, end-exclusive code point offsets of the messages from ``trained_roles``.
    Conversations longer than ``messages_per_example`` continue in parts 1, 2 and so on, so that no
    single row or task has to hold an arbitrarily long conversation.
    """
    messages_df = messages.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    indexed_df = with_running_aggregates(
        messages_df,
        ["conv_id"],
        ["turn", "role", "text"],
        place=preceding_sum(F.lit(1)),
    )
    part = F.floor(F.col("place") / messages_per_example).alias("part")
    sorted_messages = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    return (
        indexed_df.groupBy("conv_id", part)
        .agg(_merge_turns(sorted_messages).alias("turns"))
        .withColumn("pieces", _pieces(F.col("turns"), trained_roles))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def compute_round_trip_digests(examples: DataFrame) -> DataFrame:
    """Parse the examples and compute per-conversation digests to validate against the source.

    ``n_turns`` and ``turns_sha256`` cover each message, serialized as role, newline, text, newline.
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask. Partial digests cannot be
    combined, so unlike formatting, this check holds an entire conversation in memory.
    """
    lines = F.transform(
        "messages", lambda m: F.concat_ws("\n", m["role"], m["text"], F.lit(""))
    )
    parts_df = examples.withColumn("messages", parse_messages("formatted")).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(lines, "").alias("transcript"),
        extract_trained_text("formatted", "loss_spans").alias("trained"),
        F.length("formatted").alias("formatted_chars"),
    )

    def digest(col_name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))[
            col_name
        ]
        return F.sha2(F.array_join(sorted_parts, ""), 256)

    return parts_df.groupBy("conv_id").agg(
        F.sum("n_messages").alias("n_turns"),
        digest("transcript").alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        digest("trained").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def parse_messages(formatted: str | Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each message."""

    def parse_turn(parts: Column) -> Column:
        role = unescape(F.substr(parts[0], F.lit(len(OPEN) + 1))).alias("role")
        texts = F.slice(parts, 2, F.size(parts))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    turns = F.transform(F.split(formatted, CLOSE), lambda turn: F.split(turn, TEXT))
    return F.flatten(F.transform(turns, parse_turn))


def extract_trained_text(formatted: str | Column, loss_spans: str | Column) -> Column:
    """Return the unescaped text under the loss mask, concatenated without separators."""

    def extract_span(span: Column) -> Column:
        return F.substring(formatted, span["start"] + 1, span["end"] - span["start"])

    return unescape(F.array_join(F.transform(loss_spans, extract_span), ""))


def escape(text: Column) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair[::-1])), ESCAPES[::-1], text
    )


def _merge_turns(messages: Column) -> Column:
    def append_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        new_texts = F.array(message["text"])
        extended_turn = last_turn.withField(
            "texts", F.concat(last_turn["texts"], new_texts)
        )
        new_turn = F.struct(message["role"].alias("role"), new_texts.alias("texts"))
        merged_turns = F.concat(
            F.slice(turns, 1, F.size(turns) - 1), F.array(extended_turn)
        )
        is_same_role = last_turn["role"] == message["role"]
        return F.when(is_same_role, merged_turns).otherwise(
            F.concat(turns, F.array(new_turn))
        )

    return F.aggregate(messages, F.array().cast(_TURNS_TYPE), append_message)


def _pieces(turns: Column, trained_roles: Sequence[str]) -> Column:
    """Format turns as text segments, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, is_trained: Column = F.lit(False)) -> Column:
        return F.array(F.struct(text.alias("text"), is_trained.alias("trained")))

    def format_turn(turn: Column) -> Column:
        is_trained = turn["role"].isin(*trained_roles)
        message_segments = F.transform(
            turn["texts"],
            lambda text: F.concat(
                make_segment(F.lit(TEXT)), make_segment(escape(text), is_trained)
            ),
        )
        header = make_segment(F.concat(F.lit(OPEN), escape(turn["role"])))
        return F.concat(header, F.flatten(message_segments), make_segment(F.lit(CLOSE)))

    return F.flatten(F.transform(turns, format_turn))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = (acc["end"] + F.length(segment["text"])).alias("end")
        span = F.array(F.struct(acc["end"].alias("start"), end))
        spans = F.when(segment["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end, spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(segments, initial_state, accumulate_spans)["spans"]
