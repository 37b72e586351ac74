"""Entry points that run the monitoring views against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import Dataset
from tillhouse.entities import SALES
from tillhouse.monitoring import deliveries, profiling, quality, runs


def audit_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and duration of every run in the audit log."""
    return runs.run_status(Dataset(spark, data_dir).table("audit_log"))


def audit_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's success and failure counts and longest failure streak."""
    return runs.source_health(Dataset(spark, data_dir).table("audit_log"))


def control_backlog_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's watermark, staleness flag and pending bronze row count."""
    dataset = Dataset(spark, data_dir)
    return runs.backlog_by_job(dataset.table("control_table"), dataset.all_bronze())


def delivery_volume_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per source, flagging missing deliveries and volume anomalies."""
    return Dataset(spark, data_dir).per_source(
        lambda df, _: deliveries.check_daily_volumes(df)
    )


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows by validation outcome, per source and month."""
    return Dataset(spark, data_dir).per_source(quality.reject_reason_trend)


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's bronze rows as unread, duplicate, superseded, rejected or in silver."""
    return Dataset(spark, data_dir).per_source(quality.reconciliation)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys in all sources that are ambiguous without trimming or tie-breaking."""
    return Dataset(spark, data_dir).per_source(quality.key_conflicts)


def sales_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that ever failed validation and when a later version repaired them."""
    return quality.compute_quarantine_recovery(
        Dataset(spark, data_dir).bronze(SALES), SALES
    )


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order arrival lag by month, to help choose a lookback window."""
    return quality.compute_arrival_lag(Dataset(spark, data_dir).bronze(SALES))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column of the five sources."""
    return Dataset(spark, data_dir).per_source(profiling.column_profile)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and stores that account for at least 1% of raw sales rows."""
    sales_df = Dataset(spark, data_dir).bronze(SALES)
    return profiling.find_heavy_hitters(
        sales_df, ["customer_id", "product_id", "store_id"]
    )
