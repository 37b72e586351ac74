"""Scheduled incremental runs: load one source into silver, or load all and refresh gold."""

from collections.abc import Collection, Mapping
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import ENTITIES, SALES, Entity
from tillhouse.lake import Lake
from tillhouse.plans.bronze.unstamped import missing_timestamp_table
from tillhouse.plans.gold.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.gold.fact import build_fact
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.plans.runs.control import ControlTable
from tillhouse.plans.silver.load import LoadResult, SilverLoad
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.frames import from_records
from tillhouse.sources.inputs import Location

REPORT_SCHEMA = {
    "source_name": "string",
    "old_watermark": "timestamp_ntz",
    "read_rows": "bigint",
    "total_rows": "bigint",
    "accepted_rows": "bigint",
    "rejected_rows": "bigint",
    "inserted_rows": "bigint",
    "updated_rows": "bigint",
    "silver_rows": "bigint",
    "gold_rows": "bigint",
    "new_watermark": "timestamp_ntz",
}


def run_source(
    lake: Lake,
    entity: Entity,
    bronze: Location,
    lookback: timedelta = timedelta(0),
    until: datetime | None = None,
    control: ControlTable | None = None,
    run_id: str | None = None,
) -> LoadResult:
    """Load the rows ingested after the source's stored watermark, with audit logging.

    The watermark is committed last, so after a failure at any step the next run rereads the same
    rows. This is safe because the load is idempotent.
    """
    control = control or ControlTable(lake)
    job_name = f"load_{entity.name}"
    with AuditLog(lake).run(job_name, entity.name, run_id):
        watermark = control.watermark(entity.name)
        bronze_df = read_bronze(lake.spark, bronze, entity, since=watermark - lookback)
        load = SilverLoad.into(
            lake, entity, unstamped=missing_timestamp_table(lake, entity)
        )
        result = load.run(bronze_df, watermark, until, lookback)
        control.store(entity.name, job_name, result.new_watermark)
    return result


def refresh_gold(
    lake: Lake, source_names: Collection[str] = tuple(ENTITIES)
) -> dict[str, int]:
    """Refresh the sources' dimensions, then the fact, with their snapshots; return row counts.

    If a source has no silver table, the run fails before modifying any snapshot.
    """
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.entity.name in source_names
    ]

    def refresh_dimension(dimension: Dimension) -> tuple[str, int]:
        return dimension.entity.name, dimension.refresh(lake).count()

    with AuditLog(lake).run("refresh_gold", "gold"):
        for entity in [SALES] * (SALES.name in source_names) + [
            d.entity for d in dimensions
        ]:
            lake.silver(entity).require()
        counts = dict(
            run_concurrently(
                lake.spark, *[partial(refresh_dimension, d) for d in dimensions]
            )
        )
        if SALES.name in source_names:
            counts[SALES.name] = build_fact(lake).count()
    return counts


def load_all(
    lake: Lake, sources: Mapping[Entity, Location], lookback: timedelta = timedelta(0)
) -> list[LoadResult]:
    """Load the sources concurrently. If one fails, the others finish before its error is raised."""
    tasks = [partial(run_source, lake, *source, lookback) for source in sources.items()]
    return run_concurrently(lake.spark, *tasks)


def run_all(
    lake: Lake, sources: Mapping[Entity, Location], lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Load the sources, refresh gold if all succeed, and return one report row per source."""

    def count_silver_rows() -> list[int]:
        # count() reads no columns. Loads never delete, so the increase equals the rows inserted.
        return run_concurrently(
            lake.spark, *[lake.silver(e).read_or_empty().count for e in sources]
        )

    counts_before = count_silver_rows()
    results = load_all(lake, sources, lookback)
    counts_after, gold_counts = run_concurrently(
        lake.spark,
        count_silver_rows,
        lambda: refresh_gold(lake, [entity.name for entity in sources]),
    )
    reports = [
        asdict(result)
        | {
            "inserted_rows": new_count - old_count,
            "updated_rows": result.accepted_rows - (new_count - old_count),
            "silver_rows": new_count,
            "gold_rows": gold_counts.get(result.source_name),
        }
        for result, old_count, new_count in zip(results, counts_before, counts_after)
    ]
    return from_records(lake.spark, REPORT_SCHEMA, *reports)
