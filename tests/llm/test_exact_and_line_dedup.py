"""Tests for exact and line-level deduplication against the brute-force reference."""

import random
import re

from tests.comparing import explain_plan, values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillhouse.llm.line_dedup import remove_repeated_lines

LONG_TEXT = generate_text("long", 100_000)
DUPLICATE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(10, "Été Noël"), (11, "Été NOëL"), (12, "été noël"), (13, "ONE"), (13, "ONE")],
    *[
        (20, LONG_TEXT + "a"),
        (21, LONG_TEXT + "A"),
        (22, LONG_TEXT + "b"),
        (22, "same id, other text"),
    ],
    *[(None, "one"), (None, "nobody else has this")],
    *[(100 + i, "a hot text") for i in range(60)],
]


def test_exact_dedup_ignores_ascii_case_only(strained):
    result_df = exact_duplicates(documents(strained, DUPLICATE_ROWS))
    assert values(result_df) == sort_rows(
        brute_force.find_exact_duplicates(DUPLICATE_ROWS)
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, DUPLICATE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [
        1,
        2,
        4,
        5,
        11,
        12,
        13,
        21,
        22,
        22,
        159,
        None,
    ]


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    rows = enumerate(["abcd", "abcD", "abce", "xbcd", "abcde"])
    candidates_df, unique_df = exact_dedup._split_duplicate_candidates(
        documents(spark, rows), prefix_chars=3
    )
    assert values(candidates_df, "row.doc_id") == [0, 1, 2] and values(
        unique_df, "row.doc_id"
    ) == [3, 4]


def test_removes_repeated_line_windows_after_first_occurrence(strained):
    rng = random.Random(1)
    lines = ["a", "b", " a\r", "c", "", "é"]
    rows = [
        (10 + n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a\nb\nc"),
        rows[3],
        (10, "other\ntext\nhere"),
    ]
    rows.append((99, "\n".join(f"line {i % 20_000}" for i in range(30_000))))
    rows.append((100, "\n".join(f"x\ny\nz\n{i}" for i in range(60_000))))
    cleaned_df = remove_repeated_lines(documents(strained, rows))
    expected = sort_rows(brute_force.without_repeated_lines(rows))
    assert values(cleaned_df, "doc_id", "text", "n_removed") == expected


def test_overlapping_windows_are_removed_as_one_span(spark):
    rows = [(2, "new\na\nb\n\nc\nd\nown\na\nb"), (1, "a\nb\nc\nd")]
    assert values(remove_repeated_lines(documents(spark, rows))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "new\nown\na\nb", 9, 5, [(1, 6)]),
    ]
