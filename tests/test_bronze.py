"""Tests for landing file ingestion and missing-timestamp quarantine. Malformed lines are synthetic."""

import pytest

from tests.comparing import values
from tests.faults import SimulatedFailure, failing
from tests.sample_data import SALES_HEADER, bronze, day, make_df, make_order
from tillhouse.entities import SALES
from tillhouse.plans.bronze.landing import LandingIngest
from tillhouse.plans.bronze.unstamped import (
    quarantine_unstamped,
    missing_timestamp_table,
)
from tillhouse.sources.inputs import LANDING_SCHEMA, TRACKING_SCHEMA
from tillhouse.sources.landing import LandingTable


def landing(spark, **files: list[str]):
    rows = [
        (name, day(1), "\r\n".join([SALES_HEADER, *lines]))
        for name, lines in files.items()
    ]
    return LandingTable(make_df(spark, LANDING_SCHEMA, rows))


def line(order_id: str) -> str:
    return f'{order_id},1,1,1,"1,200.50",,2025-01-01'


def test_each_file_is_loaded_once(spark, lake):
    attempts = [
        ("done", "Loaded"),
        ("again", "Failed"),
        ("again", "Failed"),
        ("gone", "Failed"),
    ]
    tracking_df = make_df(
        spark, TRACKING_SCHEMA, [(f, "sales", status, None) for f, status in attempts]
    )
    files = landing(
        spark,
        done=[line("1")],
        again=[line("2"), "", line("2"), "TOTAL,2"],
        bare=[],
    )
    ingest = LandingIngest(lake, SALES, tracking_df)
    assert values(ingest.run(files, day(2))) == [
        ("again", "retried", 1, 2, 1),
        ("bare", "new", 0, 0, 0),
        ("done", "already_loaded", 1, None, None),
        ("gone", "lost", 1, None, None),
    ]
    assert values(ingest.run(files, day(3)), "outcome") == ["already_loaded"] * 3 + [
        "lost"
    ]
    expected_row = (
        "2",
        "1",
        "1",
        "1",
        "1,200.50",
        None,
        "2025-01-01",
        day(2),
        "again",
        1,
    )
    assert values(ingest.bronze.read().drop("ingestion_date")) == [
        expected_row,
        expected_row,
    ]
    assert values(ingest.malformed.read()) == [("again", 5, "TOTAL,2", 1)]
    assert values(ingest.tracking.read(), "file_name") == ["again", "bare"]


@pytest.mark.parametrize(
    "table", ["bronze/sales/", "sales_line_quarantine", "sales_file_tracking"]
)
def test_next_run_recovers_from_partial_failure(spark, lake, table):
    initial_files = {"a": [line("1"), "cut,short"]}
    with pytest.raises(SimulatedFailure), failing(table):
        LandingIngest(lake, SALES).run(landing(spark, **initial_files), day(2))
    ingest = LandingIngest(lake, SALES)
    assert ingest.attempts().isEmpty()
    ingest.run(landing(spark, **initial_files, b=[line("2")]), day(3))
    ingestion_times = values(ingest.bronze.read(), "order_id", "ingestion_time")
    assert ingestion_times == [("1", day(2)), ("2", day(3))]
    assert values(ingest.malformed.read(), "line") == ["cut,short"]
    assert values(ingest.attempts(), "file_name") == ["a", "b"]


def test_missing_timestamp_quarantine_is_idempotent_and_counts_duplicates(spark, lake):
    rows = [
        make_order(" 1", None),
        make_order(" 1", None),
        make_order(None, None),
        make_order("2", day(1)),
    ]
    for batch in (rows, rows, [*rows, make_order(" 1", None)]):
        quarantine_unstamped(lake, SALES, bronze(spark, SALES, *batch))
    quarantined_df = missing_timestamp_table(lake, SALES).read()
    assert values(quarantined_df, "order_id", "copies") == [
        (" 1", 1),
        (" 1", 2),
        (None, 1),
    ]
    assert set(values(quarantined_df, "reject_reason")) == {"ingestion_time"}
