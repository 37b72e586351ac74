"""End-to-end tests for pipeline runs: watermarks, audit events, restarts and warehouse exports."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import values
from tests.sample_data import bronze, customer, day, make_order, store, write_file
from tillhouse.entities import CUSTOMERS, SALES, STORES
from tillhouse.lake import ControlStore, Lake
from tillhouse.monitoring.runs import run_status
from tillhouse.operators.validation import build_silver_rows
from tillhouse.plans.bronze.landing import import_bronze
from tillhouse.plans.bronze.unstamped import missing_timestamp_table
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.plans.runs.erasure import erase_lapsed_customers
from tillhouse.plans.runs.incremental import refresh_gold, run_all, run_source
from tillhouse.plans.silver.load import SilverLoad
from tillhouse.sources.inputs import CONTROL_SCHEMA, Location
from tillhouse.sources.keyed import MissingTableError


@pytest.fixture
def deliver(tmp_path):
    def write_batch(entity, *rows) -> Location:
        bronze_dir = tmp_path / "bronze" / entity.name
        batch_number = len(list(bronze_dir.glob("*")))
        write_file(
            bronze_dir / f"delivery={batch_number}" / "rows.parquet",
            entity.raw_schema,
            rows,
        )
        return Location(str(bronze_dir))

    return write_batch


def read_run_statuses(lake, *columns):
    return values(run_status(AuditLog(lake).read()), *columns)


def test_run_reads_bronze_once_and_saves_rows_missing_ingestion_time(
    lake, deliver, monkeypatch
):
    bronze_location = deliver(
        STORES, store("1", day(1)), store("1", day(2)), *[store(" 2", None)] * 2
    )
    original_set_aside = SilverLoad.set_aside

    def corrupt_bronze_then_set_aside(*args):
        # Deliberately corrupt bronze right after the load's scan, so that a second read would fail.
        next(Path(bronze_location.path).glob("*/*.parquet")).write_text("not Parquet")
        original_set_aside(*args)

    monkeypatch.setattr(SilverLoad, "set_aside", corrupt_bronze_then_set_aside)
    count_cols = (
        "read_rows",
        "total_rows",
        "inserted_rows",
        "silver_rows",
        "gold_rows",
    )
    assert values(run_all(lake, {STORES: bronze_location}), *count_cols) == [
        (2, 1, 1, 1, 1)
    ]
    assert values(
        missing_timestamp_table(lake, STORES).read(), "store_id", "copies"
    ) == [(" 2", 2)]
    assert not any(path.is_dir() for path in Path(AuditLog(lake).folder.path).iterdir())


def test_missing_silver_table_fails_run_and_preserves_published_data(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path / "mistyped"),
        layers={"reporting": str(tmp_path / "shared")},
    )
    published_table = lake.snapshot("reporting", "fact_sales")
    published_table.overwrite(spark.range(3))
    with pytest.raises(MissingTableError, match="silver/sales"):
        refresh_gold(lake)
    assert published_table.read().count() == 3 and read_run_statuses(
        lake, "status"
    ) == ["Failed"]


def test_run_reads_and_updates_control_store(spark, deliver, tmp_path):
    initial_watermarks = [("stores", "legacy", day(1)), ("returns", "legacy", day(9))]
    write_file(tmp_path / "marks" / "rows.parquet", CONTROL_SCHEMA, initial_watermarks)
    watermark_location = Location(str(tmp_path / "marks"))
    audit_location = Location(str(tmp_path / "events"))
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        control_store=ControlStore(watermark_location, True, audit_location),
    )
    run_source(lake, STORES, deliver(STORES, store("1", day(1)), store("2", day(2))))
    assert values(lake.silver(STORES).read(), "store_id") == ["2"]
    stored_watermarks = values(spark.read.parquet(watermark_location.path))
    assert stored_watermarks == sorted(
        [*initial_watermarks, ("stores", "load_stores", day(2))]
    )
    assert values(spark.read.parquet(audit_location.path), "status") == [
        "Started",
        "Success",
    ]


def test_erasure_removes_customer_data_from_all_files(spark, lake):
    rows = [
        customer(1, day(-900), "Gone"),
        customer(1, None, "Gone"),
        customer(2, day(-800), None),
    ]
    rows += [
        customer(n, day(day_number), email="b@example.com")
        for n, day_number in [(3, -900), (4, 1)]
    ]
    rows += [
        customer(5, day(-900), email="c@example.com"),
        customer(None, day(-900), email=None),
    ]
    bronze_table = import_bronze(lake, CUSTOMERS, bronze(spark, CUSTOMERS, *rows))
    run_all(lake, {CUSTOMERS: Location(bronze_table.folder.path)})
    sales_df = build_silver_rows(
        bronze(spark, SALES, ("a", "5", *make_order("a", day(1))[2:])), SALES
    )
    assert values(erase_lapsed_customers(lake, sales_df, date(2024, 1, 1))) == [
        ("1",),
        ("2",),
    ]
    assert values(bronze_table.read(), "customer_id") == [3, 4, 5, None]
    files = Path(lake.root).rglob("*.parquet")
    file_contents = [pq.ParquetFile(file).read().to_pylist() for file in files]
    assert "b@example.com" in str(file_contents) and "ann@example.com" not in str(
        file_contents
    )
