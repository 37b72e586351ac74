"""CLI command handlers. Each runs against a deployment; the CLI displays any returned DataFrame."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.config import Deployment
from tillhouse.declarations import ConfigError
from tillhouse.entities import CUSTOMERS, ENTITIES, PRODUCTS, SALES, STORES, Entity
from tillhouse.functions.times import utc_now
from tillhouse.monitoring import runs
from tillhouse.plans.bronze.landing import bronze_table
from tillhouse.plans.bronze.unstamped import quarantine_unstamped
from tillhouse.plans.runs import incremental
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.plans.runs.control import ControlTable
from tillhouse.plans.runs.erasure import erase_lapsed_customers
from tillhouse.plans.runs.nightly import run_ingest, run_nightly
from tillhouse.plans.runs.warehouse import WAREHOUSE_LOADS
from tillhouse.plans.silver import inspection
from tillhouse.plans.silver.backfill import backfill_by_day
from tillhouse.plans.silver.release import reprocess_quarantined
from tillhouse.reports import publishing
from tillhouse.reports.measures import Period
from tillhouse.sources import inputs
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming.job import read_stream
from tillhouse.streaming.sales import (
    EnrichedSalesFeed,
    StreamingDailyRevenue,
    StreamingSalesSilver,
)
from tillhouse.streaming.stock import StreamingStockLevels
from tillhouse.streaming.watch import IngestionQualityMonitor, OverdueRunMonitor

STREAM_JOBS = {
    job.name: job
    for job in (
        StreamingSalesSilver,
        StreamingDailyRevenue,
        EnrichedSalesFeed,
        StreamingStockLevels,
        IngestionQualityMonitor,
        OverdueRunMonitor,
    )
}


def nightly(site: Deployment) -> DataFrame:
    """Ingest all new extracts, load every source, refresh gold and publish the dashboards."""
    spark = site.lake.spark
    landing_folders = {
        entity: LandingFolder(spark, location)
        for entity, location in site.landing.items()
    }
    return run_nightly(site.lake, landing_folders, site.sources, utc_now())


def ingest(site: Deployment, source: str) -> DataFrame:
    """Ingest a source's new CSV extracts from its landing folder into bronze."""
    entity, _ = site.source(source)
    if entity not in site.landing:
        raise ConfigError(f"there is no [landing.{source}]")
    landing_folder = LandingFolder(site.lake.spark, site.landing[entity])
    return (
        run_ingest(site.lake, entity, landing_folder, utc_now())
        .groupBy("outcome")
        .count()
    )


def run(site: Deployment, lookback: timedelta) -> DataFrame:
    """Incrementally load every source into silver from its watermark, then refresh gold."""
    return incremental.run_all(site.lake, site.sources, lookback)


def load(
    site: Deployment, source: str, lookback: timedelta, until: datetime | None
) -> None:
    """Incrementally load one source into silver from its watermark."""
    incremental.run_source(site.lake, *site.source(source), lookback, until)


def preview(site: Deployment, source: str) -> DataFrame:
    """Show the latest rows that the next load would read, with their validation results."""
    watermark = ControlTable(site.lake).watermark(source)
    entity, bronze_df = _read_bronze_source(site, source, since=watermark)
    return inspection.preview(bronze_df, entity, watermark)


def backfill(site: Deployment, source: str) -> None:
    """Rebuild a silver table from its full history, matching the result of daily loads."""
    job_name = f"backfill_{source}"
    with AuditLog(site.lake).run(job_name, source):
        watermark = backfill_by_day(site.lake, *_read_bronze_source(site, source))
        ControlTable(site.lake).store(source, job_name, watermark)


def unstamped(site: Deployment, source: str) -> None:
    """Scan a source's entire bronze table and quarantine rows with no ingestion timestamp."""
    quarantine_unstamped(site.lake, *_read_bronze_source(site, source))


def release(site: Deployment, source: str) -> DataFrame:
    """Revalidate a source's quarantined rows against current rules and upsert those that pass."""
    entity, _ = site.source(source)
    with AuditLog(site.lake).run(f"release_{source}", source):
        return reprocess_quarantined(site.lake, entity).groupBy("outcome").count()


def erase(site: Deployment, cutoff: date) -> DataFrame:
    """Erase the personal data of customers with no activity on or after the cutoff date."""
    erased_df = erase_lapsed_customers(
        site.lake, site.lake.silver(SALES).read(), cutoff
    )
    return erased_df.selectExpr("count(*) AS erased_ids")


def gold(site: Deployment) -> None:
    """Refresh the dimension tables, the sales fact table and their reporting snapshots."""
    incremental.refresh_gold(
        site.lake, [entity.name for entity in site.sources] or ENTITIES
    )


def warehouse(site: Deployment, source: str) -> None:
    """Stage a source, merge it into silver, and export typed files for a warehouse."""
    entity, bronze_location = site.source(source)
    replace(WAREHOUSE_LOADS[source], entity=entity).run(site.lake, bronze_location)


def publish(site: Deployment, start: date, end: date, only: list[str] | None) -> None:
    """Overwrite the business report snapshots."""
    with AuditLog(site.lake).run("publish_reports", "reporting"):
        publishing.publish(site.lake, Period(start, end), only or publishing.REPORTS)


def health(site: Deployment) -> DataFrame:
    """Show each source's run counts, latest status and longest streak of failures."""
    return runs.source_health(AuditLog(site.lake).read())


def backlog(site: Deployment) -> DataFrame:
    """Show each stored watermark and its backlog of unprocessed bronze rows."""
    bronze_dfs = {
        entity: bronze_table(site.lake, entity).read() for entity in site.landing
    }
    bronze_dfs.update(
        _read_bronze_source(site, entity.name)
        for entity in site.sources.keys() - bronze_dfs.keys()
    )
    return runs.backlog_by_job(ControlTable(site.lake).read(), bronze_dfs)


def stream(site: Deployment, job: str, every: str | None) -> None:
    """Run a streaming job from its checkpoint, either until caught up or on a trigger interval."""
    lake, job_cls = site.lake, STREAM_JOBS[job]
    if job_cls is EnrichedSalesFeed:
        dimension_dfs = [
            lake.silver(entity).read_or_empty()
            for entity in (CUSTOMERS, PRODUCTS, STORES)
        ]
        streaming_job = job_cls(lake, *dimension_dfs)
    else:
        streaming_job = job_cls(lake)
    if job_cls is OverdueRunMonitor:
        sources = [(inputs.Location(AuditLog(lake).folder.path), inputs.AUDIT_SCHEMA)]
    else:
        sources = [
            (site.source(entity.name)[1], entity.raw_schema)
            for entity in streaming_job.entities
        ]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_dfs = [read_stream(lake.spark, *source) for source in sources]
    streaming_job.start(*stream_dfs, **trigger).awaitTermination()


def _read_bronze_source(
    site: Deployment, source: str, since: datetime = datetime.min
) -> tuple[Entity, DataFrame]:
    entity, location = site.source(source)
    return entity, read_bronze(site.lake.spark, location, entity, since)
