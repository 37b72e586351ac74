"""Run the gold jobs end to end on a data directory, each in its own scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.entities import CUSTOMERS, PRODUCTS, SALES
from tillhouse.lake import Lake
from tillhouse.operators.validation import build_silver_rows
from tillhouse.plans.gold import fact, history
from tillhouse.plans.gold.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSIONS,
    Dimension,
)
from tillhouse.plans.gold.star import load_star_sources
from tillhouse.plans.gold.summary import CHANGE_NO, DailySummary
from tillhouse.plans.silver.replay import LoadReplay


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension snapshot, refreshed after each of two silver runs."""
    return _build_dimension_in_two_runs(spark, data_dir, DIM_CUSTOMER)


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension snapshot, refreshed after each of two silver runs."""
    return _build_dimension_in_two_runs(spark, data_dir, DIM_PRODUCT)


def dim_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension snapshot, refreshed after each of two silver runs."""
    return _build_dimension_in_two_runs(spark, data_dir, DIM_STORE)


def dim_customer_column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the dimension's columns into a wider customer table, and return the table.

    ``ingestion_time`` is not upserted: existing customers keep their value and new ones get null.
    """
    replay = LoadReplay(Dataset(spark, data_dir), Lake.scratch(spark), CUSTOMERS)
    replay.up_to_watermark()
    updates_df = build_silver_rows(replay.waiting(), CUSTOMERS)
    table = replay.load.silver
    table.upsert_columns(
        updates_df, update=DIM_CUSTOMER.columns, insert=DIM_CUSTOMER.columns
    )
    return table.read()


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer, with validity periods."""
    bronze_df = Dataset(spark, data_dir).bronze(CUSTOMERS)
    return history.build_history(Lake.scratch(spark), DIM_CUSTOMER, bronze_df)


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category, price and status."""
    bronze_df = Dataset(spark, data_dir).bronze(PRODUCTS)
    return history.build_history(Lake.scratch(spark), DIM_PRODUCT, bronze_df)


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact snapshot, built from persisted silver orders and dimensions."""
    lake = Lake.scratch(spark)
    load_star_sources(lake, Dataset(spark, data_dir).bronze)
    return fact.build_fact(lake)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, product and store IDs in orders that have no dimension row."""
    dataset = Dataset(spark, data_dir)
    bronze_dfs = {
        dimension: dataset.bronze(dimension.entity) for dimension in DIMENSIONS
    }
    return fact.find_orphan_keys(dataset.silver(SALES), bronze_dfs)


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's province and the list price as of the order time."""
    dataset = Dataset(spark, data_dir)
    return history.point_in_time_sales(
        dataset.silver(SALES), dataset.bronze(CUSTOMERS), dataset.bronze(PRODUCTS)
    )


def daily_sales_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day and store after a merge, flagging the groups that it affected."""
    lake = Lake.scratch(spark)
    summary = DailySummary(lake, "daily_store_sales", lake.silver(SALES), by="store_id")
    replay = LoadReplay(
        Dataset(spark, data_dir), lake, SALES, before_merge=summary.note
    )
    for run_load in (replay.up_to_watermark, replay.past_watermark):
        run_load()
        summary.refresh()
    return summary.read().withColumn("refreshed", F.col(CHANGE_NO) > 1).drop(CHANGE_NO)


def _build_dimension_in_two_runs(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    lake = Lake.scratch(spark)
    replay = LoadReplay(Dataset(spark, data_dir), lake, dimension.entity)
    replay.up_to_watermark()
    dimension.refresh(lake)
    replay.past_watermark()
    return dimension.refresh(lake)
