"""Live stock levels from the stream of raw stock counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INVENTORY, INGESTION_TIME_COL
from tillhouse.lake import Lake
from tillhouse.operators.ranking import top_n
from tillhouse.operators.validation import accepted, validate_rows
from tillhouse.operators.versions import (
    cleaned_key_columns,
    raw_version,
    raw_version_type,
)
from tillhouse.operators.watermarks import filter_by_watermark
from tillhouse.sources.partitions import Partitioning
from tillhouse.streaming.job import StreamJob

INVENTORY_KEYS = list(INVENTORY.keys)


class StreamingStockLevels(StreamJob):
    """Tracks the two latest valid stock counts per product and store, and flags new stockouts.

    Older counts can never affect the result, so those two are the only state kept. The state is
    hash-partitioned by store, so a batch reads and writes only the partitions for its stores.
    """

    name = "live_stock"
    entities = (INVENTORY,)
    levels = {
        "product_id": "string",
        "store_id": "string",
        "available_quantity": "int",
        "counted_at": "timestamp_ntz",
        "previous_quantity": "int",
        "ran_out": "boolean",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        counts_type = (
            f"array<struct<raw: {raw_version_type(INVENTORY)}, quantity: int>>"
        )
        schema = self.levels | {"last_counts": counts_type}
        partitioning = Partitioning.by_hash(lake.spark, "store_id")
        self.table = lake.keyed("gold", self.name, schema, INVENTORY_KEYS, partitioning)

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        return filter_by_watermark(bronze_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = accepted(
            validate_rows(batch_df.withColumn("raw", raw_version(INVENTORY)), INVENTORY)
        )
        count_struct = F.struct("raw", F.col("available_quantity").alias("quantity"))
        keys_df = batch_df.select(*cleaned_key_columns(INVENTORY)).distinct()
        existing_df = self.table.replaced_by(keys_df)
        existing_counts_df = existing_df.select(
            *INVENTORY_KEYS, F.explode("last_counts").alias("count")
        )
        self.table.upsert(
            _compute_stock_levels(
                valid_df.select(
                    *INVENTORY_KEYS, count_struct.alias("count")
                ).unionByName(existing_counts_df)
            )
        )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().select(*self.levels)


def _compute_stock_levels(counts_df: DataFrame) -> DataFrame:
    deduplicated_df = counts_df.groupBy(
        *INVENTORY_KEYS,
        F.col(f"count.raw.{INGESTION_TIME_COL}").alias(INGESTION_TIME_COL),
    ).agg(F.max("count").alias("count"))
    latest = F.get("last_counts", 0)
    previous = F.get("last_counts", 1)
    is_new_stockout = (latest["quantity"] == 0) & (previous["quantity"] > 0)
    return (
        top_n(deduplicated_df, 2, F.desc(INGESTION_TIME_COL), per=INVENTORY_KEYS)
        .groupBy(*INVENTORY_KEYS)
        .agg(F.sort_array(F.collect_list("count"), asc=False).alias("last_counts"))
        .withColumns(
            {
                "available_quantity": latest["quantity"],
                "counted_at": latest["raw"][INGESTION_TIME_COL],
                "previous_quantity": previous["quantity"],
                "ran_out": is_new_stockout.eqNullSafe(True),
            }
        )
    )
