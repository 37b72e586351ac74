"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from tests.comparing import explain_plan
from tillhouse.datasets import Dataset
from tillhouse.entities import SALES
from tillhouse.functions.numbers import NUMBER_PATTERN
from tillhouse.monitoring import queries as monitoring
from tillhouse.operators.merge import refusing_repeated_keys
from tillhouse.operators.versions import counted_latest_versions
from tillhouse.reports import queries as reports


@pytest.fixture
def silver_sales(spark, awkward_data):
    return Dataset(spark, awkward_data).silver(SALES)


def test_load_partially_deduplicates_before_its_only_shuffle(silver_sales):
    with refusing_repeated_keys(silver_sales, SALES.keys) as checked_df:
        _, before_shuffle = explain_plan(checked_df).split("Exchange")
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)


def test_counting_versions_adds_no_extra_shuffle(spark, awkward_data):
    latest_df = counted_latest_versions(
        Dataset(spark, awkward_data).bronze(SALES), SALES
    )
    _, before_shuffle = explain_plan(latest_df).split("Exchange")
    assert "partial_max" in before_shuffle


@pytest.mark.parametrize(
    "query", [reports.sales_cube, reports.customer_profile, reports.stockout_periods]
)
def test_reports_prune_unused_columns_before_materializing(
    spark, empty_data, monkeypatch, query
):
    def raise_with_columns(df, *_):
        raise LookupError(df.columns)

    monkeypatch.setattr(reports, "stored_for_lookups", raise_with_columns)
    with pytest.raises(LookupError, match="store_id") as exc_info:
        query(spark, empty_data)
    assert not re.search("order_id|ingestion_time", str(exc_info.value))


def test_order_amount_is_parsed_once(silver_sales):
    assert (
        explain_plan(silver_sales.filter("order_amount > 5")).count(NUMBER_PATTERN) == 1
    )


def test_backlog_reads_only_ingestion_time_from_bronze(spark, awkward_data):
    plan = explain_plan(
        monitoring.control_backlog_by_job(spark, awkward_data), "formatted"
    )
    assert plan.count("ReadSchema: struct<ingestion_time:timestamp_ntz>") == 5


def test_top_customers_avoids_global_sort(spark, awkward_data):
    plan = explain_plan(reports.top_customers(spark, awkward_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_cube,
        reports.store_monthly_trend,
        reports.stock_month_end_levels,
        reports.cohort_retention,
        monitoring.bronze_column_profile,
        monitoring.bronze_silver_reconciliation,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", explain_plan(query(spark, awkward_data))
    )
