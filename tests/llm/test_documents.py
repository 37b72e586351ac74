"""Tests for the Bloom filter that keeps non-matching documents out of shuffles."""

from tests.comparing import explain_plan
from tillhouse.operators.sieve import split_by_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(strained):
    df = strained.range(100_000)
    keys_df = strained.range(0, 100_000, 5)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")
    assert candidates_df.filter("id % 5 = 0").count() == 20_000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 20_100
    assert "hashpartitioning(id" not in explain_plan(candidates_df.union(unmatched_df))
