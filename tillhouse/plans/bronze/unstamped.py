"""Quarantine bronze rows with no ingestion time, which watermark filters would silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.lake import Lake
from tillhouse.operators.skew import lookup
from tillhouse.operators.validation import REJECT_REASON
from tillhouse.operators.versions import COPIES, reported_key
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import BatchLog


def missing_timestamp_table(lake: Lake, entity: Entity) -> BatchLog:
    """Return the quarantine table of rows with no ingestion time. ``copies`` counts duplicates."""
    schema = entity.raw_schema | {COPIES: "bigint", REJECT_REASON: "string"}
    return lake.log("silver", f"{entity.name}_unstamped_quarantine", schema)


def quarantine_unstamped(lake: Lake, entity: Entity, bronze: DataFrame) -> None:
    """Quarantine all bronze rows with no ingestion time. Scheduled runs check only files they read."""
    missing_timestamp_df = bronze.filter(F.isnull(INGESTION_TIME_COL)).select(
        *entity.raw_schema, F.lit(1).alias(COPIES)
    )
    store_missing_timestamp_rows(
        missing_timestamp_table(lake, entity), missing_timestamp_df
    )


def store_missing_timestamp_rows(table: BatchLog, counted_df: DataFrame) -> None:
    """Append the counted raw rows, or additional duplicates, that are not yet in the table."""
    raw_columns = counted_df.drop(COPIES).columns
    existing_df = table.read().select(*raw_columns, (-F.col(COPIES)).alias(COPIES))
    new_df = (
        counted_df.unionByName(existing_df)
        .groupBy(*raw_columns)
        .agg(
            F.sum(COPIES).alias(COPIES), F.lit(INGESTION_TIME_COL).alias(REJECT_REASON)
        )
        .filter(F.col(COPIES) > 0)
    )
    table.append(new_df)


def unstamped_keys(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys that have rows with no ingestion time.

    A key whose ``has_stamped_row`` is false never reaches silver.
    """
    # Wrap the key in a struct so that the join is null-safe on its fields.
    keyed_df = bronze.select(
        F.struct(*reported_key(entity)).alias("key"), INGESTION_TIME_COL
    )
    affected_keys_df = materialize(
        keyed_df.filter(F.isnull(INGESTION_TIME_COL)).select("key").distinct()
    )
    return (
        lookup(keyed_df, affected_keys_df, "key", how="left_semi")
        .groupBy("key.record_key", "key.store_key")
        .agg(
            F.count_if(F.isnull(INGESTION_TIME_COL)).alias("unstamped_rows"),
            F.bool_or(F.isnotnull(INGESTION_TIME_COL)).alias("has_stamped_row"),
        )
    )
