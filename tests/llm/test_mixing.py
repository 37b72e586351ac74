"""Tests for source mixing: capped targets, min-cost flow optimality and document selection."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.comparing import values
from tests.llm.corpus import documents
from tillhouse.llm.mixing import flow
from tillhouse.llm.mixing.flow import compute_capped_targets, solve_min_cost_flow
from tillhouse.llm.mixing.mixture import MixtureConfig, mix_sources, plan_mixture


def test_shortfall_of_capped_sources_is_redistributed():
    sizes = {"tiny": 1, "small": 10, "large": 89, "empty": 0, "unweighted": 5}
    weights = {"tiny": 2, "small": 1, "large": 1, "empty": 9}
    targets = compute_capped_targets(sizes, weights, 100, max_epochs=3)
    assert targets == {"tiny": 3, "small": 30, "large": 67, "empty": 0, "unweighted": 0}


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed, monkeypatch):
    monkeypatch.setattr(flow, "STEPS_PER_EPOCH", 1)
    rng = random.Random(seed)
    source_sets = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 4)
    pools = {source_set: rng.randint(1, 2) for source_set in source_sets}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pool, source) for pool in pools for source in pool]

    def score_flow(amounts) -> tuple[int, int]:
        sent, received = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts):
            sent[pool] += amount
            received[source] += amount
        if received - Counter(quotas) or any(
            sent[pool] > 2 * pools[pool] for pool in pools
        ):
            return -1, 0
        return sum(amounts), -sum(
            n // pools[pool] for pool in pools for n in range(sent[pool])
        )

    solution = solve_min_cost_flow(pools, quotas, max_epochs=2)
    all_flows = product(
        *[range(min(quotas[s], 2 * pools[pool]) + 1) for pool, s in arcs]
    )
    assert score_flow([solution[pool][source] for pool, source in arcs]) == max(
        map(score_flow, all_flows)
    )


def test_overlapping_sources_reach_targets_regardless_of_partitioning(spark, strained):
    rng = random.Random(9)
    source_sets = [("web",)] * 6 + [("web", "news"), ("news", None), (None,)]
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, size in enumerate(
            [*(rng.randrange(40) for _ in range(900)), 100_000]
        )
        for source in source_sets[doc_id % 9]
    ]
    config = MixtureConfig({"web": 1, "news": 2, None: 2}, share=0.12)
    mixture = plan_mixture(documents(spark, rows, "source"), config)
    selected = values(mixture.documents, "document.doc_id", "size", "uses")
    sampled_sizes = Counter()
    for doc_id, size, uses in selected:
        assert len(uses) <= 3 and set(uses) <= set(source_sets[doc_id % 9])
        for source in uses:
            sampled_sizes[source] += size
    for source, target in values(mixture.sources, "source", "target"):
        assert sampled_sizes[source] == pytest.approx(target, abs=60)
    rerun_df = plan_mixture(documents(strained, rows[::-1], "source"), config).documents
    assert values(rerun_df, "document.doc_id", "size", "uses") == selected


def test_mix_sources_emits_one_row_per_use(spark):
    rows = [(None, "a b", None), (None, "a b", None), (1, None, "x"), (2, "", "x")]
    rows += [(3, "one two", "x"), (3, "same id", "x"), (4, "w " * 8, "unweighted")]
    docs = documents(spark, rows, "source")
    mixed_df = mix_sources(docs, MixtureConfig({None: 9, "x": 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "text")) == {"a b": 3, "one two": 2, "same id": 2}
