"""Tests for large-input code paths, triggered on small synthetic data by lowering thresholds."""

import re
import uuid
from collections import Counter
from contextlib import ExitStack
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import explain_plan, values
from tests.sample_data import bronze, customer, day, make_df, make_order
from tillhouse import settings
from tillhouse.datasets import Dataset
from tillhouse.entities import SALES, INGESTION_TIME_COL
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.models.recommendations import recommend
from tillhouse.monitoring.quality import key_conflicts, compute_quarantine_recovery
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.validation import build_silver_rows
from tillhouse.operators.versions import counted_latest_versions, latest_versions
from tillhouse.plans.gold.fact import build_fact, fact_table, with_match_flags
from tillhouse.plans.silver.backfill import simulate_daily_runs
from tillhouse.reports.sales import cube
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.replay import ReplayBatches
from tillhouse.streaming.sales import StreamingDailyRevenue


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set(settings.TASK_BYTES, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def written():
    """Record the output path and query plan of every Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        writes.append((path, explain_plan(writer._df)))
        original_parquet(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def versions(session):
    keys = [None, " 7", "7 ", *["hot"] * 9, *map(str, range(25))]
    rows = [make_order(key, day(n % 4), str(n % 5)) for n, key in enumerate(keys * 5)]
    return materialize(bronze(session, SALES, *rows, make_order("3", None)).coalesce(2))


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    df.write.format("noop").save(mode="append")
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def measure_max_task_rows(session, action):
    """Run the action and return its result and the maximum number of rows read by any task."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    rows_per_task = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 1000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            rows_per_task.append(
                metrics.inputMetrics().recordsRead()
                + metrics.shuffleReadMetrics().recordsRead()
            )
    return result, max(rows_per_task)


@pytest.mark.parametrize("choose", [latest_versions, counted_latest_versions])
def test_deduplication_sorts_before_shuffle_only_for_hot_keys(spark, large, choose):
    bronze_df = versions(large)
    expected = values(choose(versions(spark), SALES))
    _, before_shuffle = explain_plan(choose(bronze_df, SALES)).split("Exchange")
    assert "Sort" not in before_shuffle
    assert values(choose(bronze_df, SALES)) == expected
    with settings.overridden(large, {settings.HOT_KEY_ROWS: "20"}):
        latest_df = choose(bronze_df, SALES)
    assert re.search(
        r"Partial|partial_max", explain_plan(latest_df).split("Exchange hash")[-1]
    )
    assert values(latest_df) == expected


def test_cube_partition_count_scales_with_input_size(large):
    stores_df = make_df(large, {"store_id": "string", "province": "string"}, [])
    products_df = make_df(
        large, {"product_id": "string", "product_category": "string"}, []
    )

    def get_num_partitions(orders_df):
        plan = explain_plan(cube(orders_df, stores_df, products_df))
        return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])

    orders_df = materialize(build_silver_rows(versions(large), SALES))
    with settings.overridden(large, {settings.TASK_BYTES: "100"}):
        assert get_num_partitions(orders_df.union(orders_df)) > get_num_partitions(
            orders_df
        )


def test_upsert_shuffles_only_candidate_matches(large, tmp_path, written):
    table = Lake(large, str(tmp_path)).keyed(
        "silver", "kept", {"id": "bigint", "n": "int"}, ["id"]
    )
    table.replace(
        materialize(large.range(500).selectExpr("nullif(id, 0) AS id", "1 AS n"))
    )
    table.upsert(
        large.range(490, 600).selectExpr("int(id) AS id", "2 AS n"), "id = 495"
    )
    expected = [(n, 1 + (n >= 490)) for n in range(1, 600) if n != 495]
    assert values(table.read()) == [*expected, (None, 1)]
    replace_plan, upsert_plan = [
        plan for path, plan in written if path == table.folder.path
    ]
    assert (
        "Exchange" not in replace_plan
        and "REBALANCE" not in upsert_plan
        and "_bitmap" in upsert_plan
    )
    assert large.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_replaced_by_does_not_shuffle_all_existing_keys(large, tmp_path):
    table = Lake(large, str(tmp_path)).keyed(
        "silver", "kept", {"id": "bigint", "n": "int"}, ["id"]
    )
    table.replace(large.range(5000).selectExpr("nullif(id, 4990) AS id", "1 AS n"))
    batch_df = materialize(
        large.range(4980, 5020, 1, 4).selectExpr("nullif(id, 4985) AS id")
    )
    expected = [n for n in range(4980, 5000) if n not in (4985, 4990)]
    assert values(table.replaced_by(batch_df), "id") == expected
    assert (
        values(table.replaced_by(batch_df.selectExpr("int(id) AS id")), "id")
        == expected
    )
    assert count_shuffled_rows(table.replaced_by(batch_df)) < 200


def test_fact_build_avoids_sort_merge_join_for_ids_missing_from_small_dimensions(
    spark, tmp_path, written
):
    lake = Lake(spark, str(tmp_path))
    orders_df = build_silver_rows(
        bronze(spark, SALES, make_order("a", day(1))), SALES
    ).crossJoin(spark.range(5000))
    id_cols = dict.fromkeys(
        ["order_id", "customer_id"], F.md5(F.col("id").cast("string"))
    )
    lake.silver(SALES).replace(orders_df.withColumns(id_cols))
    with settings.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        build_fact(lake)
    (plan,) = [plan for path, plan in written if path == fact_table(lake).standby.path]
    assert "SortMergeJoin" not in plan
    assert values(fact_table(lake).read(), "has_customer") == [False] * 5000


def test_match_flags_shuffle_only_orders_with_possibly_unmatched_ids(spark, large):
    def build_flagged_orders(session):
        id_exprs = {
            "customer": "nullif(id, 0)",
            "product": "id % 1000",
            "store": "id % 500",
        }
        orders_df = session.range(3000).selectExpr(
            "id", *(f"string({id_exprs[dim]}) {dim}_id" for dim in id_exprs)
        )
        unmatched_ids = [
            ("customer", None),
            ("customer", "7"),
            ("product", "7"),
            ("store", "9"),
        ]
        unmatched_df = make_df(
            session, {"dimension": "string", "id": "string"}, unmatched_ids
        )
        return with_match_flags(materialize(orders_df), materialize(unmatched_df))

    expected = [(n, n != 7, n % 1000 != 7, n % 500 != 9) for n in range(3000)]
    for fact_df in map(build_flagged_orders, (spark, large)):
        assert (
            sorted(values(fact_df, "id", "has_customer", "has_product", "has_store"))
            == expected
        )
        assert count_shuffled_rows(fact_df) < 100


def test_streaming_job_shuffles_only_key_and_raw_version(large, tmp_path):
    job = StreamingDailyRevenue(Lake(large, str(tmp_path)))
    updates_df = job.news(job.prepare(versions(large)), job.orders.read_or_empty())
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(updates_df, "formatted")
    )
    assert re.findall(r"(\w+)#", shuffle_input) == ["order_id", "raw_version"]
    assert values(updates_df.filter("order_id = 'hot'"), "order_amount") == [4]


def test_replay_batches_are_zstd_compressed(spark, tmp_path, written):
    versions(spark).write.parquet(str(tmp_path / "bronze_sales.parquet"))
    ReplayBatches(Dataset(spark, str(tmp_path)), "bronze_sales", "ingestion_time", 3)
    batches_df = spark.read.parquet(written[-1][0])
    assert batches_df.count() == 186 and all(
        ".zstd." in file for file in batches_df.inputFiles()
    )


def test_large_append_is_partitioned_without_shuffle(large, tmp_path, written):
    log_table = Lake(large, str(tmp_path)).log(
        "bronze", "parted", {"id": "bigint", "n": "int"}, "n"
    )
    log_table.append(materialize(large.range(500).selectExpr("id", "id % 40 AS n")))
    assert "Exchange" not in written[-1][1]
    assert values(log_table.read(), "id", "n") == [(n, n % 40) for n in range(500)]


def test_recommendations_join_on_pages_instead_of_individual_ranks(
    large, tmp_path, written
):
    purchases = [("all", n) for n in range(150)] + [("most", n) for n in range(147)]
    rows = [
        ("1", customer_id, str(n), "1", 1.0, "store", day(1), day(1))
        for customer_id, n in purchases
    ]
    recommendations_df = recommend(
        Lake(large, str(tmp_path)), make_df(large, SALES.schema, rows), day(9).date()
    )
    assert values(recommendations_df, "customer_id", "product_id") == [
        ("most", str(n)) for n in range(147, 150)
    ]
    assert not any(re.search(r"Join \[.*place#", plan) for _, plan in written)


def test_key_conflicts_avoids_grouping_entire_input_splits(spark, large):
    conflicts_df = key_conflicts(versions(large), SALES)
    assert not re.search(
        r"hashpartitioning\(.*ingestion_time", explain_plan(conflicts_df)
    )
    assert values(conflicts_df) == values(key_conflicts(versions(spark), SALES))
    assert values(conflicts_df.filter("record_key = '7'"), "spellings") == [3]


def test_backfill_does_not_sort_before_shuffle(large):
    daily_df = build_silver_rows(versions(large), SALES).selectExpr(
        "*", "string(NULL) AS reject_reason"
    )
    history_df = simulate_daily_runs(materialize(daily_df), SALES)
    _, before_shuffle = explain_plan(history_df).split("Exchange")
    assert "Sort" not in before_shuffle
    assert values(history_df, *SALES.schema) == values(daily_df, *SALES.schema)


@pytest.mark.parametrize("first_basket", [3, 30], ids=["ordinary", "large"])
def test_frequent_itemsets_bound_rows_per_task(spark, first_basket):
    baskets, counts = {}, Counter()
    for n in range(36_000):
        baskets.setdefault(n // 3 if n >= first_basket else 0, set()).add(n % 35_900)
    for items in baskets.values():
        counts.update(
            itemset
            for size in range(3)
            for itemset in combinations(sorted(items), size)
        )

    session = spark.newSession()
    session.conf.set(settings.TASK_BYTES, "24000")
    original_conf = session.conf.getAll
    basket_items_df = session.range(0, 36_000, 1, 12).selectExpr(
        f"if(id >= {first_basket}, id div 3, 0) AS basket", "id % 35900 AS item"
    )
    actual, max_task_rows = measure_max_task_rows(
        session,
        lambda: values(frequent_sets(basket_items_df, ["basket"], "item", 2, 2)),
    )
    assert actual == sorted((list(items), n) for items, n in counts.items() if n >= 2)
    assert max_task_rows < 36_000 / 4
    assert session.conf.getAll == original_conf


def test_overlapping_config_overrides_are_restored_after_last_exit(large):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = large.conf.get(conf_key)
    with ExitStack() as first_override:
        first_override.enter_context(
            settings.overridden_jointly(large, {conf_key: "30"})
        )
        with settings.overridden_jointly(large, {conf_key: "50"}):
            first_override.close()
            assert large.conf.get(conf_key) == "50"
    assert large.conf.get(conf_key) == original_value


def test_quarantine_recovery_bounds_rows_per_task(large):
    bronze_df = large.range(0, 24_000, 1, 12).select(
        F.expr("string(id div 2)").alias("order_id"),
        *[
            F.lit("1").alias(name)
            for name in SALES.attributes
            if name != "order_amount"
        ],
        F.expr("if(id % 8 = 0, '0', '5')").alias("order_amount"),
        F.when(F.col("id") % 2 == 0, timestamp_literal(day(1)))
        .otherwise(timestamp_literal(day(2)))
        .alias(INGESTION_TIME_COL),
    )
    with settings.overridden(large, {settings.TASK_BYTES: "16000"}):
        actual, max_task_rows = measure_max_task_rows(
            large, lambda: values(compute_quarantine_recovery(bronze_df, SALES))
        )
    expected_recovery = (2, 1, day(1), day(1), day(2), "order_amount")
    assert actual == sorted((str(n), *expected_recovery) for n in range(0, 12_000, 4))
    assert max_task_rows < 24_000 / 4
