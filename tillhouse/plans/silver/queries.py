"""End-to-end silver jobs that read a data directory and write to an isolated scratch lake."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.entities import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    INGESTION_TIME_COL,
    STORES,
    Entity,
    make_lenient_sales_entity,
)
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.plans.silver import backfill, inspection
from tillhouse.plans.silver.load import SilverLoad
from tillhouse.plans.silver.release import reprocess_quarantined
from tillhouse.plans.silver.replay import LoadReplay
from tillhouse.sources.scratch import materialize


def customers_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial customers load, standardising names, locations, dates and flags."""
    return _run_initial_load(spark, data_dir, CUSTOMERS)


def products_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial products load, parsing prices and flags from strings."""
    return _run_initial_load(spark, data_dir, PRODUCTS)


def stores_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial stores load."""
    return _run_initial_load(spark, data_dir, STORES)


def inventory_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial inventory load, keeping one row per product and store."""
    return _run_initial_load(spark, data_dir, INVENTORY)


def sales_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial sales load, parsing amounts and mixed-format timestamps from strings."""
    return _run_initial_load(spark, data_dir, SALES)


def customers_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after merging the records ingested after the watermark."""
    return _run_initial_and_incremental_loads(spark, data_dir, CUSTOMERS).silver.read()


def products_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver products after merging the records ingested after the watermark."""
    return _run_initial_and_incremental_loads(spark, data_dir, PRODUCTS).silver.read()


def stores_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver stores after merging the records ingested after the watermark."""
    return _run_initial_and_incremental_loads(spark, data_dir, STORES).silver.read()


def inventory_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver inventory after merging the records ingested after the watermark."""
    return _run_initial_and_incremental_loads(spark, data_dir, INVENTORY).silver.read()


def sales_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales after merging new and corrected orders ingested after the watermark."""
    return _run_initial_and_incremental_loads(spark, data_dir, SALES).silver.read()


def customers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers rejected by the initial and incremental loads, with reasons."""
    return _run_initial_and_incremental_loads(spark, data_dir, CUSTOMERS).rejects()


def products_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products rejected by the initial and incremental loads, with reasons."""
    return _run_initial_and_incremental_loads(spark, data_dir, PRODUCTS).rejects()


def stores_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores rejected by the initial and incremental loads, with reasons."""
    return _run_initial_and_incremental_loads(spark, data_dir, STORES).rejects()


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory rows rejected by the initial and incremental loads, with reasons."""
    return _run_initial_and_incremental_loads(spark, data_dir, INVENTORY).rejects()


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders rejected by the initial and incremental loads, with reasons."""
    return _run_initial_and_incremental_loads(spark, data_dir, SALES).rejects()


def sales_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    amount_prefixes: Sequence[str] = ("$", "CAD "),
    timestamp_formats: Sequence[str] = ("dd/MM/yyyy HH:mm",),
) -> DataFrame:
    """Reprocess quarantined orders with extra amount and timestamp formats; return the outcomes."""
    lake = Lake.scratch(spark)
    replay = LoadReplay(Dataset(spark, data_dir), lake, SALES)
    replay.up_to_watermark()
    replay.past_watermark()
    return reprocess_quarantined(
        lake, make_lenient_sales_entity(amount_prefixes, timestamp_formats)
    ).select(
        "run_no",
        "order_id",
        "order_amount",
        "order_timestamp",
        INGESTION_TIME_COL,
        "outcome",
        "reject_reason",
    )


def products_merge_all_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all cleaned products, including invalid ones, with the active flag check disabled."""
    lenient_entity = PRODUCTS.with_check("is_active_flag", None)
    return _run_initial_and_incremental_loads(
        spark, data_dir, lenient_entity, merge_rejected=True
    ).silver.read()


def sales_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the incremental load: inserted, updated and unchanged orders."""
    replay = LoadReplay(Dataset(spark, data_dir), Lake.scratch(spark), SALES)
    replay.up_to_watermark()
    change_feeds = []

    def capture_changes(batch_df: DataFrame) -> None:
        existing_df = replay.load.silver.replaced_by(batch_df)
        change_feeds.append(
            materialize(inspection.classify_changes(existing_df, batch_df, SALES))
        )

    replace(replay.load, before_merge=capture_changes).run(
        replay.waiting(), replay.watermark
    )
    return change_feeds[0].select(
        "order_id",
        "change_type",
        "changed_columns",
        F.col("old.order_amount").alias("old_amount"),
        F.col("new.order_amount").alias("new_amount"),
        f"new.{INGESTION_TIME_COL}",
    )


def sales_lookback_reload(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(days=7),
    delay: timedelta = timedelta(days=3),
) -> DataFrame:
    """Reload silver sales with a lookback window and flag the late-arriving orders it recovers.

    Simulates late data by having the first run skip rows whose ingestion time falls within
    ``delay`` before the watermark.
    """
    dataset = Dataset(spark, data_dir)
    load = SilverLoad.into(Lake.scratch(spark), SALES)
    bronze_df = dataset.bronze(SALES)
    watermark = dataset.watermark(SALES)
    load.run(bronze_df, datetime.min, until=watermark - delay)
    load.run(bronze_df, watermark, lookback=lookback)
    is_late = (F.col(INGESTION_TIME_COL) > timestamp_literal(watermark - delay)) & (
        F.col(INGESTION_TIME_COL) <= timestamp_literal(watermark)
    )
    return load.silver.read().withColumn("recovered", is_late)


def sales_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver sales in a single job, producing the same result as daily loads."""
    lake = Lake.scratch(spark)
    backfill.backfill_by_day(lake, SALES, Dataset(spark, data_dir).bronze(SALES))
    return backfill.backfilled_table(lake, SALES).read()


def inventory_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 100 latest inventory rows after the watermark, with their validation status."""
    dataset = Dataset(spark, data_dir)
    return inspection.preview(
        dataset.bronze(INVENTORY), INVENTORY, dataset.watermark(INVENTORY)
    )


def customers_rejected_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a valid email and registration date but a missing ID or name."""
    return inspection.find_rejected_contactable_customers(
        Dataset(spark, data_dir).bronze(CUSTOMERS)
    )


def _run_initial_load(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    load = SilverLoad.into(Lake.scratch(spark), entity)
    load.run(Dataset(spark, data_dir).bronze(entity))
    return load.silver.read()


def _run_initial_and_incremental_loads(
    spark: SparkSession, data_dir: str, entity: Entity, **options
) -> SilverLoad:
    replay = LoadReplay(
        Dataset(spark, data_dir), Lake.scratch(spark), entity, **options
    )
    replay.up_to_watermark()
    replay.past_watermark()
    return replay.load
