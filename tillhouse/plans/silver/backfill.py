"""Backfill a silver table from the full bronze history in one job."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.lake import Lake
from tillhouse.operators.skew import apply_per_key
from tillhouse.operators.validation import (
    REJECT_REASON,
    accepted,
    validate_rows,
    rejected,
)
from tillhouse.operators.versions import RAW_VERSION, latest_versions, raw_version
from tillhouse.operators.watermarks import DEFAULT_WATERMARK, filter_by_watermark
from tillhouse.plans.silver.load import SilverLoad
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import spooled

LOAD_HISTORY_SCHEMA = {"first_loaded_on": "date", "load_days": "bigint"}


def simulate_daily_runs(daily_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that daily runs would produce, with each key's first load date and load count.

    A daily run sees only that day's latest version of a key, and the most recent accepted version
    is kept. Two shuffles can therefore replace years of daily runs.
    """
    latest_record = F.max_by(
        F.struct(*entity.attributes, INGESTION_TIME_COL), INGESTION_TIME_COL
    )

    def aggregate_history(df: DataFrame) -> DataFrame:
        return df.groupBy(*entity.keys).agg(
            latest_record.alias("last"),
            F.to_date(F.min(INGESTION_TIME_COL)).alias("first_loaded_on"),
            F.count("*").alias("load_days"),
        )

    return (
        apply_per_key(accepted(daily_df), entity.keys, aggregate_history)
        .select(*entity.keys, "last.*", *LOAD_HISTORY_SCHEMA)
        .select(*entity.schema, *LOAD_HISTORY_SCHEMA)
    )


def backfilled_table(lake: Lake, entity: Entity) -> KeyedTable:
    """Return the silver table with load history columns, which are null in rows from later runs."""
    return replace(lake.silver(entity), schema=entity.schema | LOAD_HISTORY_SCHEMA)


def backfill_by_day(lake: Lake, entity: Entity, bronze_df: DataFrame) -> datetime:
    """Overwrite silver, quarantine each day's rejected rows, and return the next watermark."""
    versions_df = latest_versions(
        filter_by_watermark(bronze_df), entity, F.to_date(INGESTION_TIME_COL)
    )
    validated_df = validate_rows(
        versions_df.withColumn(RAW_VERSION, raw_version(entity)), entity
    )
    with spooled(
        validated_df.withColumn(
            RAW_VERSION, F.when(F.isnotnull(REJECT_REASON), F.col(RAW_VERSION))
        )
    ) as daily_df:
        SilverLoad.into(lake, entity).set_aside(rejected(daily_df), DEFAULT_WATERMARK)
        backfilled_table(lake, entity).replace(simulate_daily_runs(daily_df, entity))
        return daily_df.agg(F.max(INGESTION_TIME_COL)).first()[0] or DEFAULT_WATERMARK
