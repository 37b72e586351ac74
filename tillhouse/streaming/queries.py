"""Queries that run the streaming jobs by replaying a data folder's tables in several batches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import Dataset
from tillhouse.entities import CUSTOMERS, PRODUCTS, STORES
from tillhouse.lake import Lake
from tillhouse.streaming.replay import replay_stream
from tillhouse.streaming.sales import (
    EnrichedSalesFeed,
    StreamingDailyRevenue,
    StreamingSalesSilver,
)
from tillhouse.streaming.stock import StreamingStockLevels
from tillhouse.streaming.watch import IngestionQualityMonitor, OverdueRunMonitor


def stream_sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each order, regardless of arrival order."""
    return replay_stream(
        StreamingSalesSilver(Lake.scratch(spark)),
        Dataset(spark, data_dir),
        "bronze_sales",
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day and channel, counting only each order's latest valid version."""
    return replay_stream(
        StreamingDailyRevenue(Lake.scratch(spark)),
        Dataset(spark, data_dir),
        "bronze_sales",
    )


def stream_sales_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order versions, deduplicated and enriched with dimension attributes."""
    dataset = Dataset(spark, data_dir)
    dimensions = [dataset.silver(entity) for entity in (CUSTOMERS, PRODUCTS, STORES)]
    return replay_stream(
        EnrichedSalesFeed(Lake.scratch(spark), *dimensions), dataset, "bronze_sales"
    )


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level per product and store, flagging new stockouts."""
    return replay_stream(
        StreamingStockLevels(Lake.scratch(spark)),
        Dataset(spark, data_dir),
        "bronze_inventory",
    )


def stream_ingestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and inventory row counts and invalid rates per 24h window, sliding by 6h."""
    job = IngestionQualityMonitor(Lake.scratch(spark))
    return replay_stream(
        job, Dataset(spark, data_dir), "bronze_sales", "bronze_inventory"
    )


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that did not finish within twelve hours."""
    job = OverdueRunMonitor(Lake.scratch(spark))
    return replay_stream(job, Dataset(spark, data_dir), "audit_log", time="logged_at")
