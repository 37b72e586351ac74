"""Report queries that run directly on the bronze tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import Dataset
from tillhouse.entities import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    INGESTION_TIME_COL,
    STORES,
)
from tillhouse.lake import Lake
from tillhouse.operators.skew import stored_for_lookups
from tillhouse.operators.validation import get_valid_versions
from tillhouse.reports import customers, estimates, sales, stock
from tillhouse.reports.measures import Period, filter_finite_amounts
from tillhouse.sources.scratch import materialize_all

AS_OF = date(2026, 1, 1)
REPORTING_PERIOD = Period(date(2022, 1, 1), AS_OF)
RECENT_PERIOD = Period(AS_OF - timedelta(days=stock.RECENT_DAYS), AS_OF)


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by customer province."""
    dataset = Dataset(spark, data_dir)
    return sales.by_province(dataset.silver(SALES), dataset.silver(CUSTOMERS))


def sales_by_store_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by store province, which also covers walk-in sales."""
    dataset = Dataset(spark, data_dir)
    return sales.by_province(
        dataset.silver(SALES), dataset.silver(STORES), key="store_id"
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by revenue."""
    dataset = Dataset(spark, data_dir)
    return sales.top_customers(dataset.silver(SALES), dataset.silver(CUSTOMERS))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stores by revenue."""
    dataset = Dataset(spark, data_dir)
    return sales.top_stores(dataset.silver(SALES), dataset.silver(STORES))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly sales trend."""
    return sales.by_year(Dataset(spark, data_dir).silver(SALES))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and year."""
    dataset = Dataset(spark, data_dir)
    return sales.top_products_by_category(
        dataset.silver(SALES), dataset.silver(PRODUCTS)
    )


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store for every month of the reporting period."""
    dataset = Dataset(spark, data_dir)
    return sales.store_monthly_trend(
        dataset.silver(SALES), dataset.silver(STORES), REPORTING_PERIOD
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of year, store province, category and channel."""
    dataset = Dataset(spark, data_dir)
    stores_df, products_df = materialize_all(
        dataset.silver(STORES).select("store_id", "province"),
        dataset.silver(PRODUCTS).select("product_id", "product_category"),
    )
    orders_df = filter_finite_amounts(dataset.silver(SALES)).drop(
        "order_id", INGESTION_TIME_COL
    )
    return sales.cube(
        stored_for_lookups(orders_df, stores_df, products_df), stores_df, products_df
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer profile snapshot, with one wide row per customer."""
    dataset = Dataset(spark, data_dir)
    products_df = dataset.silver(PRODUCTS)
    orders_df = stored_for_lookups(
        filter_finite_amounts(dataset.silver(SALES)).drop(
            "order_id", INGESTION_TIME_COL
        ),
        products_df,
    )
    profiles_df = customers.build_customer_profiles(
        dataset.silver(CUSTOMERS), orders_df, products_df
    )
    return (
        Lake.scratch(spark)
        .snapshot("reporting", "customer_profile")
        .overwrite(profiles_df)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).silver(SALES), AS_OF)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by registration month and months since registration."""
    dataset = Dataset(spark, data_dir)
    return customers.cohort_retention(dataset.silver(CUSTOMERS), dataset.silver(SALES))


def stock_value_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock value at list price, per store and category."""
    dataset = Dataset(spark, data_dir)
    products_df = dataset.silver(PRODUCTS)
    inventory_df = dataset.silver(INVENTORY).select(
        *stock.INVENTORY_KEYS, stock.QUANTITY
    )
    on_hand_df = stored_for_lookups(inventory_df, products_df)
    return stock.value_by_store(on_hand_df, products_df, dataset.silver(STORES))


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of stock cover per product, based on the last 90 days of sales."""
    dataset = Dataset(spark, data_dir)
    return stock.days_of_cover(
        dataset.silver(INVENTORY), dataset.silver(SALES), RECENT_PERIOD
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods per store and product, with the number of orders during each."""
    dataset = Dataset(spark, data_dir)
    inventory_history_df = get_valid_versions(dataset.bronze(INVENTORY), INVENTORY)
    orders_df = dataset.silver(SALES).select(*stock.INVENTORY_KEYS, "order_timestamp")
    return stock.stockout_periods(
        inventory_history_df, stored_for_lookups(orders_df, inventory_history_df)
    )


def stock_month_end_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock levels per store for the reporting period."""
    inventory_history_df = get_valid_versions(
        Dataset(spark, data_dir).bronze(INVENTORY), INVENTORY
    )
    return stock.month_end_levels(inventory_history_df, REPORTING_PERIOD)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store and year, with rollups, from persisted sketches."""
    sketches_df = estimates.buyer_sketches(Dataset(spark, data_dir).silver(SALES))
    stored_sketches_df = (
        Lake.scratch(spark).snapshot("gold", "buyer_sketches").overwrite(sketches_df)
    )
    return estimates.estimate_distinct_buyers(stored_sketches_df)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order amounts, per year and channel."""
    return estimates.estimate_amount_quantiles(Dataset(spark, data_dir).silver(SALES))
