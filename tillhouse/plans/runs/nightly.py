"""The end-to-end nightly pipeline, from landing extracts to published dashboards."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.entities import Entity
from tillhouse.lake import Lake
from tillhouse.plans.bronze.landing import LandingIngest
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.plans.runs.incremental import run_all
from tillhouse.reports.publishing import publish_dashboards
from tillhouse.sources.inputs import Location
from tillhouse.sources.landing import LandingSource


def run_ingest(
    lake: Lake,
    entity: Entity,
    landing_source: LandingSource,
    ingestion_time: datetime,
    prior_tracking_df: DataFrame | None = None,
) -> DataFrame:
    """Ingest a source's new extracts into bronze, with audit logging."""
    with AuditLog(lake).run(f"ingest_{entity.name}", entity.name):
        return LandingIngest(lake, entity, prior_tracking_df).run(
            landing_source, ingestion_time
        )


def run_nightly(
    lake: Lake,
    landing_sources: Mapping[Entity, LandingSource],
    sources: Mapping[Entity, Location],
    ingestion_time: datetime,
    prior_tracking_df: DataFrame | None = None,
) -> DataFrame:
    """Ingest, load, refresh gold and publish the dashboards; return the load report.

    A failed step aborts the pipeline and leaves previously published output unchanged.
    """
    for entity, landing_source in landing_sources.items():
        run_ingest(lake, entity, landing_source, ingestion_time, prior_tracking_df)
    report_df = run_all(lake, sources)
    with AuditLog(lake).run("publish_dashboards", "reporting"):
        publish_dashboards(lake)
    return report_df
