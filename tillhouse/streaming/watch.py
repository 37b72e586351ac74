"""Streaming jobs that monitor the lake itself: ingestion data quality and overdue runs."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INVENTORY, SALES, INGESTION_TIME_COL
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.monitoring.runs import earliest_start_event
from tillhouse.operators.skew import lookup
from tillhouse.operators.validation import REJECT_REASON, validate_rows
from tillhouse.operators.watermarks import filter_by_watermark
from tillhouse.plans.runs.audit import FAILED, STARTED, SUCCESS
from tillhouse.sources.inputs import AUDIT_SCHEMA
from tillhouse.sources.partitions import Partitioning
from tillhouse.sources.scratch import spooled
from tillhouse.streaming.job import StreamJob


class IngestionQualityMonitor(StreamJob):
    """Count total and invalid rows per source over a sliding window.

    The state is one small row per source and window. It grows with time rather than data volume,
    so two state store partitions suffice on any cluster; rows are aggregated before the shuffle.
    """

    name = "ingestion_quality"
    entities = (SALES, INVENTORY)
    output_mode = "update"
    query_settings = {"spark.sql.shuffle.partitions": "2"}

    def __init__(
        self, lake: Lake, window_duration: str = "24 hours", slide: str = "6 hours"
    ):
        super().__init__(lake)
        self._length, self._slide = window_duration, slide
        schema = {
            "source_name": "string",
            "window_start": "timestamp_ntz",
            "row_count": "bigint",
            "invalid_rows": "bigint",
            "invalid_share": "double",
        }
        keys = ["source_name", "window_start"]
        by_year = Partitioning.by_period("window_start", 12)
        self.table = lake.keyed("monitoring", self.name, schema, keys, by_year)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        validated_streams = [
            validate_rows(filter_by_watermark(stream_df), entity)
            .select(INGESTION_TIME_COL, REJECT_REASON)
            .withColumn("source_name", F.lit(entity.name))
            for entity, stream_df in zip(self.entities, streams, strict=True)
        ]
        return (
            reduce(DataFrame.unionByName, validated_streams)
            .groupBy(
                "source_name", F.window(INGESTION_TIME_COL, self._length, self._slide)
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count(REJECT_REASON).alias("invalid_rows"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("invalid_share", F.col("invalid_rows") / F.col("row_count"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()


class OverdueRunMonitor(StreamJob):
    """Alert on runs that ended after their timeout or are still open past it.

    A late-arriving start event can change which end event applies, so events are retained and
    every run in a batch is re-evaluated. Runs that ended on time are deleted from the watch list,
    which clears their alert. The maximum ``logged_at`` seen is used as the current time.

    The event log and watch list are bucketed by run ID, so a batch reads only its runs' buckets.
    """

    name = "overdue_runs"

    def __init__(self, lake: Lake, timeout: timedelta = timedelta(hours=12)):
        super().__init__(lake)
        timeout_interval = F.make_dt_interval(secs=F.lit(timeout.total_seconds()))
        self._deadline = F.col("started_at") + timeout_interval
        schema = {
            "run_id": "string",
            "source_name": "string",
            "started_at": "timestamp_ntz",
            "ended_at": "timestamp_ntz",
        }
        self.watch_list = lake.keyed(
            "monitoring", "late_or_open_runs", schema, ["run_id"]
        )
        self._bucket = self.watch_list.partitioning.column
        event_schema = AUDIT_SCHEMA | {self._bucket: "int"}
        self._events = lake.log("monitoring", "run_events", event_schema, self._bucket)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(self.watch_list.placed(batch_df), batch_id)
        new_events_df = self._events.read([batch_id]).filter("run_id != ''")
        bucket_filter = F.col(self._bucket).isin(
            self.watch_list.partitions_of(new_events_df)
        )
        bucket_events_df = (
            self._events.read().filter(bucket_filter).drop("error_message")
        )
        run_ids_df = new_events_df.select("run_id").distinct()
        with spooled(
            lookup(bucket_events_df, run_ids_df, "run_id", how="left_semi")
        ) as events_df:
            self.watch_list.upsert(self._judged(events_df), delete_where="in_time")

    def read(self) -> DataFrame:
        now = self._events.read().agg(F.max("logged_at")).first()[0]
        return self.watch_list.read_or_empty().filter(
            self._deadline < timestamp_literal(now)
        )

    def _judged(self, events_df: DataFrame) -> DataFrame:
        status = F.col("status")
        starts_df = (
            events_df.filter(status == STARTED)
            .groupBy("run_id")
            .agg(earliest_start_event().alias("start"))
            .select("run_id", "start.source_name", "start.started_at")
        )
        is_end_event = status.isin(SUCCESS, FAILED) & (
            F.col("logged_at") >= F.col("started_at")
        )
        return (
            lookup(
                events_df.select("run_id", status, "logged_at"),
                starts_df,
                "run_id",
                how="inner",
            )
            .groupBy(*starts_df.columns)
            .agg(F.min(F.when(is_end_event, F.col("logged_at"))).alias("ended_at"))
            .withColumn("in_time", F.col("ended_at") <= self._deadline)
        )
