"""Tests for chat formatting: hand-written cases and exact round trips. All turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from tests.comparing import explain_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sample_data import make_df
from tillhouse.llm.chat import format_conversations, compute_round_trip_digests

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 2, "assistant", "c"),
        (1, 0, "user", "😀 <turn>"),
        (1, 1, "assistant", "a&b"),
    ]
    examples_df = format_conversations(make_df(spark, MESSAGE_SCHEMA, rows))
    ((_, part, n_turns, text, spans),) = values(examples_df)
    assert text == (
        "<turn>user<text>😀 &lt;turn></turn>\n<turn>assistant<text>a&amp;b<text>c</turn>\n"
    )
    assert (part, n_turns, [text[start:end] for start, end in spans]) == (
        0,
        2,
        ["a&amp;b", "c"],
    )
    assert explain_plan(examples_df).count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", explain_plan(examples_df))


def test_messages_round_trip_and_long_conversations_are_split(strained):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "</turn>\n<turn>assistant<text>",
        "&lt;",
        "&amp;lt;&",
        "\\<",
        "lt;",
    ]
    roles = ["user", "assistant", "assistant", None, "<text>\n"]
    column_choices = [None, *[1] * 6, *range(12)], [None, *range(9)], roles, texts
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(300)]
    rows += [rows[0], (2, 3, "assistant", generate_text(1, 100_000))]
    examples_df = format_conversations(
        with_conflicting_columns(make_df(strained, MESSAGE_SCHEMA, rows)),
        ["assistant"],
        7,
    )
    assert max(values(examples_df, "n_turns")) <= 7 < max(values(examples_df, "part"))

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        assistant_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )
    assert values(
        compute_round_trip_digests(examples_df).drop("formatted_chars")
    ) == sort_rows(expected)


def test_empty_input_produces_no_examples(spark):
    assert compute_round_trip_digests(
        format_conversations(make_df(spark, MESSAGE_SCHEMA, []))
    ).isEmpty()
