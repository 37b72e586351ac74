"""Tests for reports and monitoring views on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tests.comparing import values
from tests.sample_data import (
    ONE_MICROSECOND,
    bronze,
    customer,
    day,
    make_df,
    make_order,
    product,
    make_inventory_row,
    store,
)
from tillhouse.entities import CUSTOMERS, INVENTORY, PRODUCTS, SALES, STORES
from tillhouse.monitoring import deliveries, quality, runs
from tillhouse.operators.validation import build_silver_rows, get_valid_versions
from tillhouse.plans.gold.dimensions import DIM_STORE
from tillhouse.plans.gold.fact import find_orphan_keys
from tillhouse.plans.silver import inspection
from tillhouse.reports import customers, sales, stock
from tillhouse.reports.measures import Period
from tillhouse.sources.inputs import AUDIT_SCHEMA


def make_silver_sales(spark, *orders: tuple):
    rows = [
        ("1", customer_id, "1", "1", amount, None, ts, ts)
        for customer_id, amount, ts in orders
    ]
    return make_df(spark, SALES.schema, rows)


def make_inventory_history(spark, quantity_by_day: dict):
    rows = [
        make_inventory_row("1", day(n), quantity)
        for n, quantity in quantity_by_day.items()
    ]
    return get_valid_versions(bronze(spark, INVENTORY, *rows), INVENTORY)


def test_year_over_year_compares_only_consecutive_years(spark):
    amounts = [
        (2021, 5.0),
        (2023, 10.0),
        (2024, 10.0),
        (2024, 20.0),
        (2024, float("nan")),
    ]
    orders_df = make_silver_sales(
        spark, *[("1", amount, day(1).replace(year)) for year, amount in amounts]
    )
    assert values(sales.by_year(orders_df)) == [
        (2021, 1, 5, 5, None),
        (2023, 1, 10, 10, None),
        (2024, 2, 30, 15, 3),
    ]


def test_rfm_scores_tie_when_spend_is_equal_to_the_cent(spark):
    amounts = [1.0, 2.0, 2.001, 2.0, 3.0, 4.0, 5.0]
    orders_df = make_silver_sales(
        spark, *[(str(n), amount, day(1)) for n, amount in enumerate(amounts)]
    )
    scores_df = customers.compute_rfm_scores(orders_df, date(2025, 1, 11))
    assert values(scores_df, "monetary_score") == [1, 1, 1, 1, 3, 4, 5]
    assert set(values(scores_df, "recency_days", "recency_score")) == {(10, 1)}


def test_stockout_period_includes_start_and_excludes_end(spark):
    inventory_df = make_inventory_history(
        spark, {1: "3", 2: "0", 3: "junk", 4: "0", 5: "9", 6: "0"}
    )
    order_times = [
        day(2) - ONE_MICROSECOND,
        day(2),
        day(5) - ONE_MICROSECOND,
        day(5),
        day(900),
    ]
    periods_df = stock.stockout_periods(
        inventory_df, make_silver_sales(spark, *[("1", 1.0, ts) for ts in order_times])
    )
    assert values(periods_df) == [
        ("1", "1", day(2), day(5), 2, 2),
        ("1", "1", day(6), None, 1, 1),
    ]


def test_month_end_levels_forward_fill_latest_stock_count(spark):
    inventory_df = make_inventory_history(
        spark, {-400: "7", 60: "2", 70: "0", 200: "5"}
    )
    levels_df = stock.month_end_levels(
        inventory_df, Period(date(2025, 1, 1), date(2025, 5, 1))
    )
    assert [row[2:] for row in values(levels_df)] == [
        (1, 0, 7),
        (1, 0, 7),
        (1, 1, 0),
        (1, 1, 0),
    ]


def test_unfinished_run_resets_failure_streak(spark):
    end_statuses = ["Failed", "Failed", None, "Failed", "Success", "Failed"]
    events = [
        (str(n), None, "sales", None, "Started", None, day(n))
        for n in range(len(end_statuses))
    ]
    events += [
        (str(n), None, None, None, status, None, day(n + 0.5))
        for n, status in enumerate(end_statuses)
        if status
    ]
    health_df = runs.source_health(make_df(spark, AUDIT_SCHEMA, events * 2))
    assert values(health_df) == [("sales", 6, 1, 4, 1, "Failed", day(4.5), 43_200, 2)]


def test_reconciliation_accounts_for_every_bronze_row(spark):
    rows = [
        make_order("a", day(1)),
        make_order("a", day(1)),
        make_order(" a", day(2)),
        make_order("a", day(2), "5"),
    ]
    rows += [make_order("b", day(1), "0"), make_order("c", None), make_order("c", None)]
    bronze_df = bronze(spark, SALES, *rows)
    assert values(quality.reconciliation(bronze_df, SALES)) == [(7, 2, 1, 2, 1, 1)]
    assert values(quality.key_conflicts(bronze_df, SALES)) == [
        ("a", None, 2, day(2), 2)
    ]


def test_flags_missing_and_anomalous_daily_volumes(spark):
    volumes = [10, 10, 10, 0, 10, 10, 3, 31]
    ingestion_times = [
        day(1) + timedelta(weeks=week)
        for week, n in enumerate(volumes)
        for _ in range(n)
    ]
    bronze_df = bronze(spark, SALES, *[make_order("1", ts) for ts in ingestion_times])
    statuses = [
        row[-1] for row in values(deliveries.check_daily_volumes(bronze_df, weeks=3))
    ]
    assert statuses == [
        "usual",
        "usual",
        "usual",
        "missing",
        "usual",
        "usual",
        "low",
        "high",
    ]


@pytest.fixture
def orders(spark):
    """Orders from two customers over two months, including unknown product and store IDs."""
    rows = [
        ("a", "1", "1", "1", 10.0, "store", day(1), day(1)),
        ("b", "1", "2", "2", 30.0, "online", day(40), day(40)),
        ("c", "1", "9", "1", 5.0, "online", day(41), day(41)),
        ("d", "2", "1", "3", 10.0, "store", day(2), day(2)),
    ]
    return make_df(spark, SALES.schema, rows)


@pytest.fixture
def products(spark):
    return build_silver_rows(
        bronze(spark, PRODUCTS, product("1", day(1)), product("2", day(1))), PRODUCTS
    )


@pytest.fixture
def stores(spark):
    return build_silver_rows(bronze(spark, STORES, store("1", day(1))), STORES)


@pytest.fixture
def people(spark):
    return build_silver_rows(
        bronze(spark, CUSTOMERS, customer(1, day(1)), customer(3, day(1))), CUSTOMERS
    )


def test_cube_counts_distinct_customers_per_cell(orders, stores, products):
    cube_df = sales.cube(orders, stores, products).filter("rolled_up IN (11, 14, 15)")
    assert values(cube_df.drop("order_year", "product_category")) == [
        (11, "ON", None, 2, 1, 15),
        (11, None, None, 2, 2, 40),
        (14, None, "online", 2, 1, 35),
        (14, None, "store", 2, 2, 20),
        (15, None, None, 4, 2, 55),
    ]


def test_profiles_include_customers_without_orders(people, orders, products):
    profiles = values(customers.build_customer_profiles(people, orders, products))
    assert [row[4:] for row in profiles] == [
        (3, 45, 2, day(1), day(41), "online", "Kitchen"),
        (0, 0, 0, None, None, None, None),
    ]


def test_retention_rate_is_relative_to_full_cohort_size(people, orders):
    assert values(customers.cohort_retention(people, orders)) == [
        (date(2024, 3, 1), 10, 2, 1, 0.5, 10),
        (date(2024, 3, 1), 11, 2, 1, 0.5, 35),
    ]


def test_top_product_share_is_relative_to_category_total(orders, products):
    assert values(sales.top_products_by_category(orders, products, n=1)) == [
        (2025, "Kitchen", 1, "2", "Kettle", 1, 30, 0.6),
        (2025, None, 1, "9", None, 1, 5, 1),
    ]


def test_computes_stock_value_and_days_of_cover(spark, orders, products, stores):
    rows = [
        make_inventory_row(product_id, day(1), quantity)
        for product_id, quantity in zip("128", "604")
    ]
    inventory_df = build_silver_rows(bronze(spark, INVENTORY, *rows), INVENTORY)
    assert values(stock.value_by_store(inventory_df, products, stores)) == [
        ("1", "Kitchen", "High Street", 2, 1, 6, 0, 120),
        ("1", None, "High Street", 1, 0, 4, 4, 0),
    ]
    january = Period(date(2025, 1, 1), date(2025, 1, 31))
    assert values(stock.days_of_cover(inventory_df, orders, january)) == [
        ("1", 6, 2, 90, 1),
        ("2", 0, 0, None, 0),
        ("8", 4, 0, None, 0),
    ]


def test_orphan_keys_are_classified_as_rejected_or_unknown(spark, orders):
    bronze_stores_df = bronze(
        spark, STORES, store("1", day(1)), store("2", day(1), name=None)
    )
    assert values(find_orphan_keys(orders, {DIM_STORE: bronze_stores_df})) == [
        ("store", "2", "rejected", 1, 30, day(40)),
        ("store", "3", "unknown", 1, 10, day(2)),
    ]


def test_rejects_are_summarized_by_order_and_by_month(spark):
    rows = [
        make_order("a", day(1), "0"),
        make_order("a", day(2)),
        make_order("a", day(3), placed="?"),
    ]
    bronze_df = bronze(
        spark, SALES, *rows, make_order("a", day(40)), make_order("b", day(4), "junk")
    )
    assert values(quality.compute_quarantine_recovery(bronze_df, SALES)) == [
        ("a", 4, 2, day(1), day(3), day(40), "order_timestamp"),
        ("b", 1, 1, day(4), day(4), None, "order_amount"),
    ]
    assert values(quality.reject_reason_trend(bronze_df, SALES)) == [
        (date(2025, 1, 1), "accepted", 1, 0.25),
        (date(2025, 1, 1), "order_amount", 2, 0.5),
        (date(2025, 1, 1), "order_timestamp", 1, 0.25),
        (date(2025, 2, 1), "accepted", 1, 1),
    ]


def test_arrival_lag_is_measured_from_order_time_to_first_ingestion(spark):
    arrivals = [("a", 0.5), ("b", 1.5), ("b", 50), ("c", 2), ("d", 4)]
    bronze_df = bronze(
        spark, SALES, *[make_order(order_id, day(n)) for order_id, n in arrivals]
    )
    assert values(quality.compute_arrival_lag(bronze_df)) == [
        (date(2024, 12, 1), 1, 0, 1, -12, -12),
        (date(2025, 1, 1), 3, 1, 0, 24, 72),
    ]


def test_change_feed_lists_changed_columns(spark, orders):
    rows = [
        make_order("a", day(9), "10.0"),
        make_order("d", day(9), "10", store="3"),
        make_order("e", day(9)),
    ]
    changes_df = inspection.classify_changes(
        orders, build_silver_rows(bronze(spark, SALES, *rows), SALES), SALES
    )
    assert values(changes_df, "order_id", "change_type", "changed_columns") == [
        ("a", "unchanged", None),
        ("d", "update", "customer_id,order_timestamp"),
        ("e", "insert", None),
    ]


def test_finds_contactable_customers_rejected_for_missing_name_or_id(spark):
    rows = [customer(1, day(1)), customer(2, day(1), name=None), customer(None, day(1))]
    bronze_df = bronze(
        spark, CUSTOMERS, *rows, customer(3, day(1), name=None, email="invalid")
    )
    assert values(
        inspection.find_rejected_contactable_customers(bronze_df), "customer_id"
    ) == ["2", None]
