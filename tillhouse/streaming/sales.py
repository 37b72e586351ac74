"""Streaming jobs that consume raw orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import SALES, INGESTION_TIME_COL
from tillhouse.functions.times import to_epoch_micros
from tillhouse.lake import Lake
from tillhouse.operators.merge import drop_stale_rows, exclude_matching_keys
from tillhouse.operators.ranking import top_n
from tillhouse.operators.skew import lookup
from tillhouse.operators.validation import accepted, validate_rows, rejected
from tillhouse.operators.versions import (
    RAW_VERSION,
    cleaned_key_columns,
    raw_version,
    raw_version_type,
)
from tillhouse.operators.watermarks import filter_by_watermark
from tillhouse.plans.gold.summary import CHANGE_NO, DailySummary
from tillhouse.sources.partitions import Partitioning
from tillhouse.sources.scratch import materialize_all, spooled
from tillhouse.streaming.job import StreamJob

# Ingestion time in epoch microseconds, which lets Parquet readers skip files and row groups.
EVENT_TIME_MICROS_COL = "stamp_micros"


class _LatestOrderUpserter(StreamJob):
    """Keeps each order's latest valid version; invalid versions never replace or mask it.

    The table stores the raw row alongside the cleaned one as a tiebreaker across batches.
    """

    entities = (SALES,)
    kept_columns = tuple(SALES.schema)

    def __init__(self, lake: Lake, partitioning: Partitioning):
        super().__init__(lake)
        schema = {name: SALES.schema[name] for name in self.kept_columns}
        schema |= {
            RAW_VERSION: raw_version_type(SALES),
            EVENT_TIME_MICROS_COL: "bigint",
        }
        self.orders = lake.keyed("silver", self.name, schema, SALES.keys, partitioning)

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        return _with_event_time_micros(bronze_df)

    def news(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return each order's latest valid version in the batch, unless a stored one is newer.

        Versions equal to the stored one are included, so a retry completes an interrupted upsert.
        """
        # Clean the selected rows again afterwards to avoid shuffling both raw and cleaned columns.
        valid_df = accepted(_judged(batch_df)).select(*SALES.keys, RAW_VERSION)
        latest_df = top_n(valid_df, 1, F.desc(RAW_VERSION), per=SALES.keys)
        updates_df = drop_stale_rows(
            existing_df, latest_df, SALES.keys, by=RAW_VERSION
        ).select(f"{RAW_VERSION}.*")
        return _judged(_with_event_time_micros(updates_df)).select(*self.orders.schema)


class StreamingSalesSilver(_LatestOrderUpserter):
    """Upserts streamed orders into a silver table and quarantines invalid rows."""

    name = "live_sales"

    def __init__(self, lake: Lake):
        super().__init__(
            lake, Partitioning.by_period(INGESTION_TIME_COL, SALES.partition_months)
        )
        self.quarantine = lake.quarantine(SALES, f"{self.name}_quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = _filter_stored_since_batch_start(
            self.orders.read_or_empty(), batch_df
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.orders.upsert(self.news(batch_df, existing_df)),
            lambda: self.quarantine.append(rejected(_judged(batch_df)), batch_id),
        )

    def read(self) -> DataFrame:
        return self.orders.read_or_empty().select(*self.kept_columns)


class StreamingDailyRevenue(_LatestOrderUpserter):
    """Revenue per day and channel, where a correction replaces the order's earlier contribution.

    Orders are hash-partitioned by key, so a batch reads only the buckets that hold its orders.
    """

    name = "live_revenue"
    kept_columns = ("order_id", "order_amount", "sales_channel", "order_timestamp")

    def __init__(self, lake: Lake):
        super().__init__(lake, Partitioning.by_hash(lake.spark, *SALES.keys))
        self._summary = DailySummary(lake, self.name, self.orders, by="sales_channel")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.orders.replaced_by(
            batch_df.select(*cleaned_key_columns(SALES)).distinct()
        )
        with spooled(
            self.news(batch_df, _filter_stored_since_batch_start(existing_df, batch_df))
        ) as updates_df:
            self._summary.note(updates_df)
            self.orders.upsert_stored(updates_df)
        self._summary.refresh()

    def read(self) -> DataFrame:
        return self._summary.read().drop(CHANGE_NO)


class EnrichedSalesFeed(StreamJob):
    """An append-only feed of valid order versions with customer, product and store attributes.

    Each row carries a SHA-256 fingerprint of its raw form, so the feed itself serves as the
    deduplication state. The dimensions are snapshotted when the job is created.
    """

    name = "sales_feed"
    entities = (SALES,)
    columns = {
        "order_id": "string",
        "order_timestamp": "timestamp_ntz",
        "order_amount": "double",
        INGESTION_TIME_COL: "timestamp_ntz",
        "customer_province": "string",
        "product_category": "string",
        "store_type": "string",
    }

    def __init__(
        self, lake: Lake, customers: DataFrame, products: DataFrame, stores: DataFrame
    ):
        super().__init__(lake)
        dedup_columns = {"fingerprint": "binary", EVENT_TIME_MICROS_COL: "bigint"}
        self.feed = lake.log("gold", self.name, self.columns | dedup_columns)
        self._dimensions = materialize_all(
            customers.select(
                "customer_id", F.col("province").alias("customer_province")
            ),
            products.select("product_id", "product_category"),
            stores.select("store_id", "store_type"),
        )

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        return _with_event_time_micros(bronze_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = accepted(
            validate_rows(batch_df.withColumn("fingerprint", _raw_row_hash()), SALES)
        )
        new_df = exclude_matching_keys(
            valid_df.distinct(),
            _filter_stored_since_batch_start(self.feed.read(), batch_df),
            ["fingerprint"],
        )
        for dimension_df in self._dimensions:
            join_key = dimension_df.columns[0]
            new_df = lookup(
                new_df,
                dimension_df,
                join_key,
                keys_from=batch_df.select(SALES.cleaned[join_key]),
            )
        self.feed.append(new_df, batch_id)

    def read(self) -> DataFrame:
        return self.feed.read().select(*self.columns)


def _judged(batch_df: DataFrame) -> DataFrame:
    return validate_rows(batch_df.withColumn(RAW_VERSION, raw_version(SALES)), SALES)


def _with_event_time_micros(bronze_df: DataFrame) -> DataFrame:
    return filter_by_watermark(bronze_df).withColumn(
        EVENT_TIME_MICROS_COL, to_epoch_micros(F.col(INGESTION_TIME_COL))
    )


def _filter_stored_since_batch_start(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return stored rows recent enough to duplicate or supersede a batch row, skipping older files."""
    min_micros = batch_df.agg(F.min(EVENT_TIME_MICROS_COL)).first()[0]
    return existing_df.filter(F.col(EVENT_TIME_MICROS_COL) >= min_micros)


def _raw_row_hash() -> Column:
    # Cast to string first, because JSON serialization would drop the timestamp's microseconds.
    raw_row = F.struct(
        *[F.col(name).cast("string").alias(name) for name in SALES.raw_schema]
    )
    return F.unhex(F.sha2(F.to_json(raw_row), 256))
