"""Tests for substring deduplication and the suffix index against the brute-force reference."""

import random
from contextlib import ExitStack

import pytest

from tests.comparing import explain_plan, values
from tests.faults import SimulatedFailure, failing
from tests.llm.brute_force import without_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)
from tillhouse import settings
from tillhouse.llm.packed import CHUNK_BYTES
from tillhouse.llm.suffixes import index as suffix_index
from tillhouse.llm.suffixes.dedup import remove_indexed_repeats, remove_repeated_strings
from tillhouse.llm.suffixes.index import SuffixIndex, merge_scan


def test_removes_all_bytes_of_long_repeated_substrings(spark):
    random_hex = random.Random(3).randbytes(CHUNK_BYTES // 2 + 500).hex()
    block = random_hex[:200][::-1]
    short_block = random_hex[200:399][::-1]
    essay = generate_text("essay", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{block}>",
        f"[{block}]",
        f"<{short_block}>",
        f"[{short_block}]",
        "é" * 101,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        essay,
        replace_words(essay, 50, 60, 200),
        generate_text(1, 60) * 2,
    ]
    # Cover a substring split across adjacent documents and a repeat spanning a chunk boundary.
    texts += [
        random_hex[:100],
        random_hex[100:200],
        random_hex,
        random_hex[CHUNK_BYTES - 150 : CHUNK_BYTES + 250],
    ]
    rows = [
        *enumerate(texts),
        (None, f"x{essay[:300]}"),
        (7, generate_text(2, 99)),
        (7, generate_text(2, 99)),
    ]
    result_df = remove_repeated_strings(documents(spark, rows), batches=1)
    assert values(result_df) == sort_rows(without_repeated_strings(rows, 200))


def test_index_merges_equal_size_levels_and_recovers_from_failed_write(
    strained, tmp_path
):
    rng = random.Random(4)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(150)]

    def open_index(shards: int = 3) -> SuffixIndex:
        return SuffixIndex(strained, str(tmp_path), shards, min_bytes=16)

    for batch, expected_levels in enumerate([{1: 1}, {2: 2}, {3: 1, 2: 2}]):
        docs = documents(strained, rows[batch::3])
        if batch == 0:
            with pytest.raises(SimulatedFailure), failing("batch-1"):
                open_index().add(docs)
        open_index().add(docs)
        assert open_index().levels() == expected_levels

    index = open_index()
    result_df = remove_indexed_repeats(
        documents(strained, rows), index, piece_contexts=8
    )
    assert values(result_df) == sort_rows(without_repeated_strings(rows, 16))
    assert [path.split("/")[-2] for path in index.merged_away()] == ["batch-1"]
    with pytest.raises(ValueError, match="other settings"):
        open_index(shards=4)

    with ExitStack() as stack, settings.overridden(
        strained, suffix_index._SORTED_BUCKET_SCAN_CONF
    ):
        old_level, new_level = (
            index._read_level(index.folder / f"batch-{n}/level", stack) for n in (2, 3)
        )
        plan = explain_plan(merge_scan(old_level, new_level))
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert strained.catalog.listTables() == []
