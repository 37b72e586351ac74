"""The incremental bronze-to-silver load shared by all sources."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.functions.times import EPOCH, to_epoch_micros
from tillhouse.lake import Lake
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.validation import (
    REJECT_REASON,
    accepted,
    validate_rows,
    rejected,
)
from tillhouse.operators.versions import (
    COPIES,
    RAW_VERSION,
    counted_latest_versions,
    raw_version,
)
from tillhouse.operators.watermarks import (
    DEFAULT_WATERMARK,
    in_watermark_range,
    filter_by_watermark,
)
from tillhouse.plans.bronze.unstamped import store_missing_timestamp_rows
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import BATCH, BatchLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one run. ``read_rows`` counts raw rows; other counts are after deduplication."""

    source_name: str
    old_watermark: datetime
    read_rows: int
    total_rows: int
    accepted_rows: int
    rejected_rows: int
    new_watermark: datetime

    def __str__(self) -> str:
        return (
            f"{self.source_name}: {self.total_rows} rows, {self.accepted_rows} accepted, "
            f"{self.rejected_rows} rejected; watermark {self.old_watermark} to {self.new_watermark}"
        )


@dataclass(frozen=True)
class SilverLoad:
    """Loads one source into a silver table and a quarantine table in a single scan of bronze.

    With ``merge_rejected``, invalid rows are written to silver as well as to quarantine. A row with
    a null key never matches in the merge, so a rerun inserts it again. Rows with no ingestion time
    go to the ``unstamped`` table, if configured. ``before_merge`` is called with the incoming rows
    while silver still holds the rows they replace, giving both the before and after images of a
    change feed.
    """

    entity: Entity
    silver: KeyedTable
    quarantine: BatchLog
    merge_rejected: bool = False
    unstamped: BatchLog | None = None
    before_merge: Callable[[DataFrame], object] | None = None

    @classmethod
    def into(cls, lake: Lake, entity: Entity, **options) -> "SilverLoad":
        return cls(entity, lake.silver(entity), lake.quarantine(entity), **options)

    def run(
        self,
        bronze_df: DataFrame,
        watermark: datetime = DEFAULT_WATERMARK,
        until: datetime | None = None,
        lookback: timedelta = timedelta(0),
    ) -> LoadResult:
        """Load rows ingested after the watermark, and return the metrics and next watermark.

        ``until`` caps the ingestion time, so a backlog can be processed in steps. ``lookback``
        starts that long before the watermark to pick up late-arriving rows. Reprocessing a row
        is idempotent, so a run can be repeated or restarted at any point.
        """
        if lookback < timedelta(0):
            raise ValueError("a negative lookback would skip rows")
        if until and until < watermark:
            raise ValueError(
                "stopping before the watermark would bring back older versions"
            )
        start = watermark - lookback
        observation = Observation()
        in_range = in_watermark_range(start, until)
        validated_df = self._judged(
            bronze_df.filter(
                in_range | F.isnull(INGESTION_TIME_COL) if self.unstamped else in_range
            )
        )
        with spooled(
            validated_df.observe(observation, *_load_metrics())
        ) as materialized_df:
            batch_df = materialized_df.filter(F.isnotnull(INGESTION_TIME_COL))
            metrics = observation.get
            run_concurrently(
                bronze_df.sparkSession,
                lambda: self._merge(
                    batch_df if self.merge_rejected else accepted(batch_df)
                ),
                lambda: self.set_aside(rejected(batch_df), start),
            )
            if metrics["unstamped"]:
                missing_timestamp_df = materialized_df.filter(
                    F.isnull(INGESTION_TIME_COL)
                ).select(f"{RAW_VERSION}.*", COPIES)
                store_missing_timestamp_rows(self.unstamped, missing_timestamp_df)
        max_ingestion_time = metrics["total"] and EPOCH + timedelta(
            microseconds=metrics["newest"]
        )
        result = LoadResult(
            source_name=self.entity.name,
            old_watermark=watermark,
            read_rows=metrics["read"] or 0,
            total_rows=metrics["total"],
            accepted_rows=metrics["total"] - metrics["rejected"],
            rejected_rows=metrics["rejected"],
            new_watermark=max(watermark, max_ingestion_time or watermark),
        )
        log.info("%s", result)
        return result

    def set_aside(self, rejected_df: DataFrame, ingested_after: datetime) -> None:
        """Quarantine rejected rows, skipping any already stored by a restarted or overlapping run."""
        if self.quarantine.batches():
            existing_df = filter_by_watermark(self.quarantine.read(), ingested_after)
            required_cols = [
                field.name for field in self.entity.fields if not field.optional
            ]
            rejected_df = find_new_rows(
                rejected_df, existing_df, [*required_cols, INGESTION_TIME_COL]
            )
        self.quarantine.append(rejected_df)

    def rejects(self) -> DataFrame:
        """Return the cleaned rows in quarantine, each with the number of the run that added it."""
        run_no = F.col(BATCH).alias("run_no")
        return self.quarantine.read().select(run_no, *self.entity.schema, REJECT_REASON)

    def _judged(self, df: DataFrame) -> DataFrame:
        """Deduplicate, clean and validate. Rejected or untimestamped rows also keep raw values."""
        latest_df = counted_latest_versions(df, self.entity)
        validated_df = validate_rows(
            latest_df.withColumn(RAW_VERSION, raw_version(self.entity)), self.entity
        )
        return validated_df.withColumn(
            RAW_VERSION,
            F.when(
                F.isnotnull(REJECT_REASON) | F.isnull(INGESTION_TIME_COL),
                F.col(RAW_VERSION),
            ),
        )

    def _merge(self, df: DataFrame) -> None:
        if self.before_merge:
            self.before_merge(df.select(*self.entity.schema))
        if self.silver.exists():
            self.silver.upsert_stored(df)
        else:
            self.silver.replace(df)


def _load_metrics() -> list[Column]:
    has_timestamp = F.isnotnull(INGESTION_TIME_COL)
    return [
        F.sum(F.when(has_timestamp, F.col(COPIES))).alias("read"),
        F.count(INGESTION_TIME_COL).alias("total"),
        F.count(F.when(has_timestamp, F.col(REJECT_REASON))).alias("rejected"),
        F.count(F.when(~has_timestamp, 1)).alias("unstamped"),
        F.max(to_epoch_micros(F.col(INGESTION_TIME_COL))).alias("newest"),
    ]
