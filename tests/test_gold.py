"""Tests for the gold layer: dimensions, the fact table and the daily summary."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import explain_plan, values
from tests.sample_data import bronze, customer, day, make_df, make_order, store
from tillhouse.entities import CUSTOMERS, SALES, STORES
from tillhouse.operators.validation import build_silver_rows
from tillhouse.plans.gold.dimensions import DIM_CUSTOMER, DIM_STORE, DIMENSIONS
from tillhouse.plans.gold.fact import (
    FACT_COLUMNS,
    build_fact,
    fact_table,
    find_unmatched_ids,
    with_match_flags,
)
from tillhouse.plans.gold.history import build_history
from tillhouse.plans.gold.summary import DailySummary
from tillhouse.sources.scratch import materialize


def merge(lake, entity, *rows):
    lake.silver(entity).upsert(
        build_silver_rows(bronze(lake.spark, entity, *rows), entity)
    )


def test_dimension_applies_silver_updates_and_retains_deleted_members(spark, lake):
    merge(lake, STORES, store("1", day(1)), store("2", day(1)), store("3", day(1)))
    DIM_STORE.refresh(lake)
    bronze_df = bronze(spark, STORES, store("1", day(2)), store("2", day(2), "Harbour"))
    lake.silver(STORES).replace(build_silver_rows(bronze_df, STORES))
    snapshot_df = DIM_STORE.refresh(lake)
    assert tuple(snapshot_df.columns) == DIM_STORE.columns
    names = values(snapshot_df, "store_id", "store_name")
    assert names == [("1", "High Street"), ("2", "Harbour"), ("3", "High Street")]


def test_fact_table_keeps_orders_with_unmatched_dimension_keys(lake):
    merge(
        lake,
        SALES,
        make_order("a", day(1), store="1"),
        make_order("b", day(1), store="C2"),
    )
    merge(lake, STORES, store("1", day(1)))
    DIM_STORE.update(lake)
    snapshot_df = build_fact(lake)
    assert tuple(snapshot_df.columns) == FACT_COLUMNS and snapshot_df.count() == 2
    assert all(dimension.table(lake).exists() for dimension in DIMENSIONS)
    flags = values(fact_table(lake).read(), "order_id", "has_store", "has_customer")
    assert flags == [("a", True, False), ("b", False, False)]

    orders_df = lake.silver(SALES).read()
    unmatched_df = find_unmatched_ids(lake, orders_df)
    assert "order_id" not in explain_plan(
        unmatched_df
    ) and "store_name" not in explain_plan(unmatched_df)
    assert "hashpartitioning" not in explain_plan(
        with_match_flags(orders_df, materialize(unmatched_df))
    )


def test_fact_table_includes_channel_type_after_silver_schema_evolution(lake):
    merge(lake, SALES, make_order("a", day(1)), make_order("b", day(1)))
    assert "channel_type" not in build_fact(lake).columns
    evolved_table = replace(
        lake.silver(SALES), schema=SALES.schema | {"channel_type": "string"}
    )
    evolved_table.upsert(
        evolved_table.read()
        .filter("order_id = 'b'")
        .withColumn("channel_type", F.lit("retail"))
    )
    assert values(build_fact(lake), "order_id", "channel_type") == [
        ("a", None),
        ("b", "retail"),
    ]


def test_scd2_history_adds_version_only_when_attributes_change(spark, lake):
    cities = ["Ottawa", " ottawa 1", None, None, "Ottawa"]
    rows = [
        customer(1, day(number), city=city) for number, city in enumerate(cities, 1)
    ]
    rows.append(customer(1, day(6), email="invalid", city="Halifax"))
    history_df = build_history(lake, DIM_CUSTOMER, bronze(spark, CUSTOMERS, *rows))
    assert values(
        history_df, "version_no", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Ottawa", day(1), day(3), False),
        (2, None, day(3), day(5), False),
        (3, "Ottawa", day(5), None, True),
    ]


def test_summary_applies_corrections_exactly(lake):
    summary = DailySummary(lake, "daily", lake.silver(SALES), by="sales_channel")

    def upsert_and_refresh(*rows):
        batch_df = materialize(
            build_silver_rows(bronze(lake.spark, SALES, *rows), SALES)
        )
        summary.note(batch_df)
        lake.silver(SALES).upsert_stored(batch_df)
        summary.refresh()

    upsert_and_refresh(
        make_order("absurd", day(1), "1e300"),
        make_order("small", day(1), "0.1"),
        make_order("moved", day(1), channel=None),
        make_order("untouched", day(1), placed="2024-06-01"),
    )
    upsert_and_refresh(
        make_order("absurd", day(2), "Infinity"),
        make_order("moved", day(300), placed="2025-01-03", channel=None),
    )
    files = summary.read().inputFiles()
    summary.refresh()
    assert summary.read().inputFiles() == files
    assert values(summary.read()) == [
        (date(2024, 6, 1), "store", 1, 10.0, 1),
        (date(2025, 1, 1), "store", 1, 0.1, 2),
        (date(2025, 1, 3), None, 1, 10.0, 2),
    ]


def test_summary_matches_full_rebuild_after_deletes_and_skipped_refreshes(lake):
    rng = random.Random(12)
    orders_table = lake.silver(SALES)
    latest_orders = {}
    summary = DailySummary(lake, "daily", orders_table, by="store_id")
    for step in range(5):
        updates = {
            str(number): (
                str(rng.randrange(9)),
                rng.choice([0.0, 0.07, 19.99, 1e18, math.nan]),
            )
            for number in rng.sample(range(25), 12)
        }
        timestamps = day(1), day(60 * step)
        rows = [
            (key, "1", "1", *sale, None, *timestamps) for key, sale in updates.items()
        ]
        batch_df = make_df(lake.spark, SALES.schema, rows)
        summary.note(batch_df)
        orders_table.upsert_stored(batch_df, delete_where="order_amount = 0")
        latest_orders |= updates
        if step % 2 == 0:
            summary.refresh()

    amounts_by_store = defaultdict(list)
    for store_id, amount in latest_orders.values():
        if amount > 0:
            amounts_by_store[store_id].append(amount)
    assert values(summary.read(), "store_id", "order_count", "revenue") == [
        (store_id, len(amounts), pytest.approx(sum(amounts), rel=1e-11))
        for store_id, amounts in sorted(amounts_by_store.items())
    ]
