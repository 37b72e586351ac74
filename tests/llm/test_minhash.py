"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import values
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.sample_data import make_df
from tillhouse.llm.minhash.banding import BandingConfig
from tillhouse.llm.minhash.dedup import near_duplicates
from tillhouse.llm.minhash.remainder import find_remaining_pairs
from tillhouse.llm.minhash.shingles import SimilarityConfig
from tillhouse.llm.workspace import workspace


def test_hashed_shingles_preserve_set_sizes_and_overlaps():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a B",
        "b a",
        "a b a",
        "É",
        "é",
        "x " * 9,
        "x x x x",
    ]
    texts += [
        "abcdefghX1234567",
        "X1234567abcdefgh",
        generate_text(1, 40),
        replace_words(generate_text(1, 40), 7),
    ]
    shingles, offsets = SimilarityConfig().shingle_sets(
        pa.array(["skipped", *texts]).slice(1)
    )
    hashed_sets = list(map(set, np.split(shingles, offsets[1:-1])))
    reference_sets = list(map(brute_force.shingles_of, texts))
    overlaps = [len(a & b) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in reference_sets for b in reference_sets]


@pytest.mark.parametrize(
    ("common", "jaccard", "noise"), [(60, 0.75, 0.001), (35, 1 / 3, 0.03)]
)
def test_lsh_collision_rate_matches_predicted_recall(common, jaccard, noise):
    shingles = np.random.default_rng(1).integers(
        1 << 63, size=(3000, 140 - common), dtype=np.uint64
    )
    banding = BandingConfig()
    offsets = np.arange(3000) * 70
    left, right = (
        banding.halves(sets.ravel(), offsets)
        for sets in (shingles[:, :70], shingles[:, -70:])
    )
    collisions = (left == right).reshape(3000, 2, -1).any(axis=2).all(axis=1)
    assert collisions.mean() == pytest.approx(banding.recall(jaccard), abs=noise)


def test_near_duplicate_groups_match_brute_force(strained):
    rng = random.Random(2)
    template = generate_text("template", 150)
    chain_text = generate_text("chain", 200)
    boundary_text = generate_text("exact", 16)
    long_text = generate_text("huge", 200_000)
    passage = generate_text("passage", 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        replace_words(long_text, 199_999),
    ]
    # Sharing 9 of 12 shingles is exactly at the Jaccard threshold; 8 of 12 is just below it.
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 3)[0],
        generate_text("x", 16),
        generate_text("x", 16).rsplit(" ", 4)[0],
    ]
    texts += [
        replace_words(chain_text, *range(0, 10 * n_edits, 10))
        for n_edits in range(0, 20, 4)
    ]
    texts += [
        replace_words(template, *rng.sample(range(150), n % 6), mark=n)
        for n in range(120)
    ]
    texts += [f"{generate_text(n, n % 40)} {passage}" for n in range(120)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, template),
        (None, "alone"),
        (5, texts[5]),
        (5, "same id"),
    ]
    result_df = near_duplicates(documents(strained, rows))
    assert values(result_df) == sort_rows(brute_force.find_near_duplicates(rows))


def test_prunes_candidate_pairs_from_shared_passage_or_same_component(spark):
    passage = generate_text("passage", 100)
    template = generate_text("template", 100)
    rows = [(n, n, f"{generate_text(n, 45)} {passage}") for n in range(200)]
    rows += [
        (n, 200, replace_words(template, n % 100, mark=n)) for n in range(200, 400)
    ]
    rows += [
        (400, 400, replace_words(rows[7][2], 3)),
        (401, 401, replace_words(rows[250][2], 10, 20, 99)),
    ]
    texts_df = make_df(
        spark, {"node": "bigint", "component": "bigint", "text": "string"}, rows
    )
    with workspace(spark) as scratch:
        candidate_pairs = set(
            values(
                find_remaining_pairs(
                    texts_df, SimilarityConfig(), scratch, tile_nodes=16
                )
            )
        )
    similar_pairs = brute_force.find_similar_pairs(
        [brute_force.shingles_of(text) for _, _, text in rows]
    )
    cross_component_pairs = {
        (a, b) for a, b in similar_pairs if rows[a][1] != rows[b][1]
    }
    assert {(7, 400), (250, 401)} <= cross_component_pairs <= candidate_pairs and len(
        candidate_pairs
    ) < 100
