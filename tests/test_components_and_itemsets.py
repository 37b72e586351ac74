"""Tests for connected components and frequent itemsets against plain Python reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.sample_data import make_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import generate_candidates, frequent_sets

BASKET_SCHEMA = {"basket": "int", "product": "string"}


@pytest.mark.parametrize("edges_in_memory", [3, 1000])
def test_finds_components_of_chain_star_and_ring_graphs(spark, edges_in_memory):
    chain = random.Random(6).sample(range(-60, 60), 120)
    star = [2**62, *range(1000, 1100)]
    ring = [500, 501, 502]
    edges = [*pairwise(chain), *pairwise(ring * 2), *((leaf, star[0]) for leaf in star)]
    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges), edges_in_memory
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, ring])
    )


@pytest.mark.parametrize("ordinary_basket", [3, 16])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, ordinary_basket
):
    rng = random.Random(7)
    baskets = [
        rng.choices("abcdefghij", k=rng.choice([1, 2, 3, 4, 9])) for _ in range(70)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(5)
        for subset in combinations(sorted(set(basket)), size)
    )
    df = make_df(
        spark,
        BASKET_SCHEMA,
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    itemsets_df = frequent_sets(df, ["basket"], "product", 4, 4, ordinary_basket)
    assert values(itemsets_df) == sorted(
        (list(s), count) for s, count in counts.items() if count >= 4
    )


def test_oversized_basket_is_counted_without_enumerating_subsets(spark):
    large_basket_df = spark.range(20_000).selectExpr(
        "0 AS basket", "string(id) AS product"
    )
    small_baskets_df = make_df(
        spark, BASKET_SCHEMA, [(basket, item) for basket in (1, 2) for item in "123"]
    )
    itemsets_df = frequent_sets(
        large_basket_df.union(small_baskets_df), ["basket"], "product", 3, 3
    )
    subsets = [
        list(subset) for size in range(4) for subset in combinations("123", size)
    ]
    assert values(itemsets_df) == [(subset, 3) for subset in sorted(subsets)]


def test_many_large_baskets_are_counted_exactly(spark):
    rng = random.Random(13)
    baskets = [sorted(map(str, rng.sample(range(1500), 400))) for _ in range(100)]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    df = make_df(
        spark,
        BASKET_SCHEMA,
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    itemsets_df = frequent_sets(df, ["basket"], "product", 16, 2).filter(
        "size(items) = 2"
    )
    assert values(itemsets_df) == sorted(
        (list(s), count) for s, count in counts.items() if count >= 16
    )


def test_candidate_pairs_of_one_basket_are_spread_across_partitions(spark):
    pairs_df = generate_candidates(
        spark.range(1000).selectExpr("0 AS basket", "array(id) AS items"), 2
    )
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 1000 * 999 // 2 > 3 * max(partition_sizes)
