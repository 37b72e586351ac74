"""Tests for streaming jobs with out-of-order data, crashes and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import sample_data
from tests.comparing import assert_matches_sql, run_sql, values
from tests.faults import SimulatedFailure, failing
from tests.sample_data import ONE_MICROSECOND, day, make_order, write_file
from tillhouse.datasets import SCHEMAS, Dataset
from tillhouse.entities import CUSTOMERS, PRODUCTS, STORES
from tillhouse.plans.silver.sql import with_sources
from tillhouse.sources.inputs import Location
from tillhouse.streaming import sql
from tillhouse.streaming.job import read_stream
from tillhouse.streaming.replay import replay_stream
from tillhouse.streaming.sales import (
    EnrichedSalesFeed,
    StreamingDailyRevenue,
    StreamingSalesSilver,
)
from tillhouse.streaming.stock import StreamingStockLevels
from tillhouse.streaming.watch import IngestionQualityMonitor, OverdueRunMonitor

EXPECTED_SQL = {
    StreamingSalesSilver: sql.STREAM_SALES_SILVER,
    StreamingDailyRevenue: sql.STREAM_DAILY_REVENUE,
    EnrichedSalesFeed: sql.STREAM_SALES_ENRICHMENT,
    StreamingStockLevels: sql.STREAM_STOCK_LEVELS,
    IngestionQualityMonitor: sql.STREAM_INGESTION_QUALITY,
    OverdueRunMonitor: sql.STREAM_OVERDUE_RUNS,
}


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, root, table):
        self._folder = root / table
        self._schema = SCHEMAS[table]
        self._folder.mkdir()
        location = Location(str(self._folder), options={"maxFilesPerTrigger": "1"})
        self.stream = read_stream(spark, location, self._schema)

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        write_file(
            self._folder / f"{file_index}.parquet",
            self._schema,
            rows,
            written=day(file_index),
        )


@pytest.mark.parametrize("kind", EXPECTED_SQL, ids=lambda job_cls: job_cls.name)
def test_output_is_unaffected_by_out_of_order_data_and_crash(
    spark, lake, tmp_path, awkward_data, kind
):
    def create_job():
        if kind is not EnrichedSalesFeed:
            return kind(lake)
        return kind(
            lake,
            *map(Dataset(spark, awkward_data).silver, (CUSTOMERS, PRODUCTS, STORES)),
        )

    streams = []
    for table in [f"bronze_{entity.name}" for entity in kind.entities] or ["audit_log"]:
        source = FileStreamSource(spark, tmp_path, table)
        rows = sample_data.awkward()[table]
        random.Random(8).shuffle(rows)
        for batch_index in range(3):
            source.deliver(*rows[batch_index::3])
        streams.append(source.stream)

    crashing_job = create_job()

    def apply_then_crash(batch_df, batch_id):
        kind.apply(crashing_job, batch_df, batch_id)
        if batch_id == 1:
            raise SimulatedFailure("stopped after writing, before the checkpoint")

    crashing_job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="before the checkpoint"):
        crashing_job.catch_up(*streams)
    job = create_job()
    job.catch_up(*streams)

    assert_matches_sql(job.read(), EXPECTED_SQL[kind], awkward_data)
    if kind is StreamingSalesSilver:
        invalid_rows_sql = (
            f"{with_sources('sales')} FROM sales_read WHERE reject_reason IS NOT NULL"
        )
        assert (
            job.quarantine.read().count()
            == run_sql(invalid_rows_sql, awkward_data).num_rows
        )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_reads_new_rows_on_each_restart(spark, lake, tmp_path, files):
    rows = [make_order(str(n), day(n), amount="0") for n in range(6)]
    for file_index in range(files):
        path = tmp_path / "bronze_sales.parquet" / f"{file_index}.parquet"
        write_file(path, SCHEMAS["bronze_sales"], rows[file_index::files])
    job = StreamingSalesSilver(lake)
    quarantine_counts = []

    def catch_up_and_count(stream):
        StreamingSalesSilver.catch_up(job, stream)
        quarantine_counts.append(job.quarantine.read().count())

    job.catch_up = catch_up_and_count
    assert replay_stream(job, Dataset(spark, str(tmp_path)), "bronze_sales").isEmpty()
    assert quarantine_counts == [2, 4, 6]


def test_ingestion_time_tie_across_batches_keeps_greater_raw_row(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "bronze_sales")
    job = StreamingSalesSilver(lake)
    source.deliver(
        make_order("a", day(2), "9"),
        make_order("b", day(2), "10"),
        make_order("c", day(2), "1"),
    )
    source.deliver(
        make_order("a", day(2), "10"),
        make_order("b", day(2), "9"),
        make_order("c", day(3), "junk"),
    )
    job.catch_up(source.stream)
    assert values(job.read(), "order_id", "order_amount") == [
        ("a", 9),
        ("b", 9),
        ("c", 1),
    ]


def test_crash_does_not_duplicate_order_that_changes_partition(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "bronze_sales")
    job = StreamingSalesSilver(lake)
    source.deliver(make_order("a", day(1), "1"))
    source.deliver(make_order("a", day(200), "2"))
    with pytest.raises(StreamingQueryException), failing("period=202501"):
        job.catch_up(source.stream)
    job.catch_up(source.stream)
    assert values(job.read(), "order_amount") == [2]


def test_overdue_alert_is_retracted_when_late_event_shows_on_time_completion(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "audit_log")
    job = OverdueRunMonitor(lake, timedelta(days=1))

    def get_alerts_after(*events):
        source.deliver(
            *[
                (run_id, None, "sales", None, status, None, ts)
                for run_id, status, ts in events
            ]
        )
        job.catch_up(source.stream)
        return values(job.read(), "run_id", "ended_at")

    assert get_alerts_after(
        ("a", "Started", day(2)), ("", "Failed", day(3) + ONE_MICROSECOND)
    ) == [("a", None)]
    assert get_alerts_after(("a", "Success", day(3))) == []
    assert get_alerts_after(("a", "Started", day(1))) == [("a", day(3))]
