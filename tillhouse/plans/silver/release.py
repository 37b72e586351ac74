"""Reprocess quarantined rows into silver after the cleaning rules have been fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.lake import Lake
from tillhouse.operators.skew import lookup
from tillhouse.operators.validation import REJECT_REASON, accepted, validate_rows
from tillhouse.operators.versions import RAW_VERSION
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import BATCH


def reprocess_quarantined(lake: Lake, entity: Entity) -> DataFrame:
    """Revalidate each quarantined version from its raw values and upsert those that now pass.

    Logs and returns an ``outcome`` per version: ``rejected`` if it is still invalid,
    ``superseded`` if a later valid version exists, otherwise ``updated`` or ``inserted`` in silver.
    The quarantine table and the watermark are not modified, and the upsert is idempotent.
    """
    keys = list(entity.keys)
    silver_table = lake.silver(entity)
    schema = (
        {"run_no": "int"}
        | entity.schema
        | {"outcome": "string", REJECT_REASON: "string"}
    )
    release_log = lake.log("silver", f"{entity.name}_releases", schema)
    raw_df = (
        lake.quarantine(entity)
        .read()
        .select(F.col(BATCH).alias("run_no"), RAW_VERSION, f"{RAW_VERSION}.*")
    )
    with spooled(validate_rows(raw_df, entity)) as validated_df:
        latest_valid_df = (
            accepted(validated_df)
            .groupBy(*keys)
            .agg(F.max(RAW_VERSION).alias("newest"))
        )
        existing_df = silver_table.read().join(latest_valid_df, keys, "left_semi")
        latest_versions_df = latest_valid_df.join(
            existing_df.select(*keys, F.col(INGESTION_TIME_COL).alias("held_since")),
            keys,
            "left",
        )
        is_superseded = (F.col(RAW_VERSION) < F.col("newest")) | (
            F.col(INGESTION_TIME_COL) < F.col("held_since")
        )
        outcome = (
            F.when(F.isnotnull(REJECT_REASON), "rejected")
            .when(is_superseded, "superseded")
            .when(F.isnotnull("held_since"), "updated")
            .otherwise("inserted")
        )
        batch_id = release_log.append(
            lookup(validated_df, latest_versions_df, *keys).withColumn(
                "outcome", outcome
            )
        )
    outcomes_df = release_log.read([batch_id]).drop(BATCH)
    silver_table.upsert_stored(
        outcomes_df.filter(F.col("outcome").isin("updated", "inserted"))
    )
    return outcomes_df
