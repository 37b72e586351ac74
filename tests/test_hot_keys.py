"""Tests for operators that split hot keys, checked against plain Python reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import explain_plan, values
from tests.sample_data import day, make_df
from tillhouse import settings
from tillhouse.operators import as_of, ordered
from tillhouse.operators.ranking import build_histogram, top_n, values_at_ranks
from tillhouse.operators.skew import find_hot_keys, lookup

SKEWED_KEYS = ["hot"] * 8 + [None] * 5 + list("abcdefghijk")


def max_rows_per_task(df) -> int:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("n").alias("rows")
    )
    return max(values(partition_sizes_df, "rows"))


def test_only_keys_above_row_threshold_are_hot(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, NULL, if(id % 3 = 1, -1, id)) AS key"
    )
    assert values(find_hot_keys(df, ["key"]).table, "key") == [-1, None]
    assert values(find_hot_keys(df.filter("key = -1"), ["key"]).table, "key") == [-1]
    assert find_hot_keys(df.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, how):
    df = make_df(
        strained, {"key": "string", "n": "int"}, zip(SKEWED_KEYS * 5, [*range(60)] * 2)
    )
    labels = [("hot", "x"), ("hot", "y"), ("a", None), (None, "z"), ("unused", "z")]
    lookup_df = make_df(strained, {"key": "string", "label": "string"}, labels)
    joined_df = lookup(df, lookup_df, "key", how=how)
    assert "_salt" in explain_plan(joined_df)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        lookup(spark.range(1), spark.range(1), "id", how="full")


def test_lookup_broadcasts_only_within_size_threshold(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in explain_plan(lookup(df, spark.range(1000), "id"))
    assert "Broadcast" not in explain_plan(lookup(df, spark.range(10**9), "id"))


def test_hot_key_is_split_across_partitions(strained):
    df = strained.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    options = {settings.HOT_KEY_ROWS: "500", "spark.sql.adaptive.enabled": "false"}
    with settings.overridden(strained, options):
        joined_df = lookup(
            df, strained.range(60_000).selectExpr("id AS key", "id AS n"), "key"
        )
        running_df = ordered.with_running_aggregates(
            df, ["key"], ["id"], n=ordered.preceding_sum(F.lit(1))
        )
        assert max_rows_per_task(joined_df) < 60_000 / 4
        assert max_rows_per_task(running_df) < 60_000 / 4


def test_hot_key_is_split_despite_ties_in_leading_sort_column(strained):
    df = strained.range(60_000).selectExpr(
        "0 AS key", "1.5 AS position", "string(id) AS name"
    )
    options = {settings.HOT_KEY_ROWS: "500", "spark.sql.adaptive.enabled": "false"}
    with settings.overridden(strained, options):
        row_index = ordered.preceding_sum(F.lit(1))
        running_df = ordered.with_running_aggregates(
            df, ["key"], ["position", "name"], n=row_index
        )
        assert max_rows_per_task(running_df) < 60_000 / 3
        assert values(running_df.agg(F.count_distinct("n"), F.max("n"))) == [
            (60_000, 59_999)
        ]


def test_duplicate_rows_are_spread_across_partitions(strained):
    df = strained.range(0, 60_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    options = {settings.HOT_KEY_ROWS: "500", "spark.sql.adaptive.enabled": "false"}
    with settings.overridden(strained, options):
        joined_df = lookup(
            df, strained.range(60_000).selectExpr("id AS key", "id AS n"), "key"
        )
        assert max_rows_per_task(joined_df) < 60_000 / 4


def test_salting_preserves_column_pruning(strained, tmp_path):
    wide_df = strained.range(100).selectExpr(
        "0 AS key", "id AS wanted", "id AS unwanted"
    )
    wide_df.write.parquet(str(tmp_path / "rows"))
    df = strained.read.parquet(str(tmp_path / "rows"))
    lookup_df = strained.range(5).toDF("key")
    plan = explain_plan(lookup(df, lookup_df, "key").select("wanted"))
    assert "_salt" in plan and "unwanted" not in plan


def test_running_aggregates_carry_across_slice_boundaries(any_session):
    rng = random.Random(3)
    # Half of the rows share one position, so slice boundaries must also fall within a position.
    positions = [rng.choice([50, rng.randrange(100)]) for _ in range(400)]
    rows = [
        (rng.choice(SKEWED_KEYS), position, n, n if rng.random() < 0.15 else None)
        for n, position in enumerate(positions)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1:3])), key=lambda r: r[0]
    ):
        _, _, row_ids, amounts = zip(*group)
        for index, row_id in enumerate(row_ids):
            preceding_amounts = [
                amount for amount in amounts[:index] if amount is not None
            ]
            next_id = (*row_ids, None)[index + 1]
            expected[row_id] = (
                [None, *preceding_amounts][-1],
                sum(preceding_amounts),
                next_id,
                sum(row_ids),
            )

    schema = {"key": "string", "position": "int", "n": "int", "amount": "int"}
    result_df = ordered.with_running_aggregates(
        make_df(any_session, schema, rows),
        ["key"],
        ["position", "n"],
        last=ordered.previous_non_null(F.col("amount")),
        so_far=ordered.preceding_sum(F.col("amount")),
        following=ordered.next_value(F.col("n")),
        total=ordered.total_sum(F.col("n")),
    )
    actual = values(result_df, "n", "last", "so_far", "following", "total")
    assert actual == [(row_id, *expected[row_id]) for row_id in range(400)]


@pytest.mark.parametrize("short_history", [2, 64], ids=["timeline", "lookup"])
def test_as_of_join_selects_effective_version(any_session, monkeypatch, short_history):
    monkeypatch.setattr(as_of, "SHORT_HISTORY", short_history)
    rng = random.Random(4)
    rows = [
        (n, rng.choice(SKEWED_KEYS), day(rng.choice([10, rng.randrange(30)])))
        for n in range(300)
    ]
    version_keys = dict.fromkeys(
        [("hot", 10), *((rng.choice(SKEWED_KEYS), n // 2 + 3) for n in range(50))]
    )
    versions = [
        (key, day(number), rng.choice([number, None])) for key, number in version_keys
    ]

    def get_version_as_of(key, time):
        candidates = [
            v[1:] for v in versions if key is not None and v[0] == key and v[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of.as_of_join(
        make_df(
            any_session, {"n": "int", "key": "string", "at": "timestamp_ntz"}, rows
        ),
        make_df(
            any_session,
            {"key": "string", "since": "timestamp_ntz", "price": "int"},
            versions,
        ),
        ["key"],
        at="at",
        valid_from="since",
    )
    assert values(joined_df) == [
        (n, key, time, *get_version_as_of(key, time)) for n, key, time in rows
    ]


def test_as_of_join_uses_timeline_only_for_long_histories(spark, monkeypatch):
    original_by_timeline = as_of._by_timeline
    timeline_keys = []

    def spy_by_timeline(df, *args):
        timeline_keys.extend(values(df, "key"))
        return original_by_timeline(df, *args)

    monkeypatch.setattr(as_of, "_by_timeline", spy_by_timeline)
    versions_df = spark.range(200).selectExpr(
        "if(id < 100, 0, id % 4 + 1) AS key", "id AS since"
    )
    df = spark.range(5).selectExpr("id AS key", "101L AS at")
    joined_df = as_of.as_of_join(df, versions_df, ["key"], "at", "since")
    assert timeline_keys == [0] and values(joined_df, "since") == [
        99,
        100,
        101,
        None,
        None,
    ]


def test_order_statistics_are_exact(any_session):
    rng = random.Random(5)
    groups = {"large": [rng.randrange(90) / 2 for _ in range(301)], None: [7.0]}
    rows = [(group, value) for group, numbers in groups.items() for value in numbers]
    schema = {"group": "string", "x": "double"}
    histogram_df = build_histogram(make_df(any_session, schema, rows), ["group"], "x")
    result_df = values_at_ranks(
        histogram_df, ["group"], "x", mid=lambda n: F.ceil(n / 2), last=lambda n: n
    )
    sorted_values = sorted(groups["large"])
    assert values(result_df) == [
        ("large", sorted_values[150], sorted_values[-1]),
        (None, 7.0, 7.0),
    ]


def test_top_n_ranks_rows_globally_and_per_group(spark):
    df = spark.range(10).selectExpr("id", "id < 9 AS small")
    assert values(top_n(df, 2, F.desc("id")), "rank_no", "id") == [(1, 9), (2, 8)]
    assert values(top_n(df, 2, "id", per=["small"]), "rank_no", "id") == [
        (1, 0),
        (1, 9),
        (2, 1),
    ]
