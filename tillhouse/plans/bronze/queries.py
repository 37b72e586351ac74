"""Run the bronze jobs end to end on a data directory, each in its own scratch lake."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.datasets import Dataset
from tillhouse.entities import SALES
from tillhouse.lake import Lake
from tillhouse.plans.bronze.landing import LandingIngest
from tillhouse.plans.bronze.unstamped import quarantine_unstamped, unstamped_keys
from tillhouse.sources.landing import LandingTable
from tillhouse.sources.tables import BATCH

RUN_TIMESTAMP = datetime(2026, 1, 2)


def sales_landing_to_bronze(
    spark: SparkSession, data_dir: str, ingestion_time: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Ingest the sales extracts not yet loaded and return the resulting bronze rows."""
    ingest, _ = _run_sales_ingest(spark, data_dir, ingestion_time)
    return ingest.bronze.read().select(*SALES.raw_schema, "file_name")


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in the new sales extracts, with file name and line number."""
    ingest, _ = _run_sales_ingest(spark, data_dir, RUN_TIMESTAMP)
    return ingest.malformed.read().drop(BATCH)


def file_tracking_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known file's outcome (already loaded, new, retried or lost) and line counts."""
    _, outcomes_df = _run_sales_ingest(spark, data_dir, RUN_TIMESTAMP)
    return outcomes_df


def unstamped_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every source's rows with no ingestion time, and return the affected keys."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    jobs = [
        partial(quarantine_unstamped, lake, *source)
        for source in dataset.all_bronze().items()
    ]
    run_concurrently(spark, *jobs)
    return dataset.per_source(unstamped_keys)


def _run_sales_ingest(
    spark: SparkSession, data_dir: str, ingestion_time: datetime
) -> tuple[LandingIngest, DataFrame]:
    dataset = Dataset(spark, data_dir)
    ingest = LandingIngest(Lake.scratch(spark), SALES, dataset.table("file_tracking"))
    return ingest, ingest.run(
        LandingTable(dataset.table("landing_files")), ingestion_time
    )
