"""Tests for upstream source readers and the shared scratch directory."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import values
from tests.sample_data import day, make_order, product, make_inventory_row, write_file
from tillhouse import settings
from tillhouse.entities import INVENTORY, PRODUCTS, SALES
from tillhouse.operators.validation import build_silver_rows
from tillhouse.plans.bronze.tree import summarize_by_folder
from tillhouse.sources import inputs, scratch
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.inputs import Location
from tillhouse.sources.landing import LandingFolder


def write_raw_parquet(path: Path, entity, row: tuple, **overrides) -> None:
    pq.write_table(
        pa.Table.from_pylist([dict(zip(entity.raw_schema, row)) | overrides]), path
    )


def test_reads_nested_directories_of_mixed_depth(spark, tmp_path):
    root = tmp_path / "raw sales+"
    for name, ingestion_time in [
        ("", day(1)),
        ("year=2025/01", day(2)),
        ("a b/100%/c+d", None),
    ]:
        write_file(
            root / name / "part.parquet",
            SALES.raw_schema,
            [make_order("1", ingestion_time)] * 2,
        )
    assert values(summarize_by_folder(spark, Location(f"{root}/"), SALES)) == [
        ("", 2, day(1), day(1), 8),
        ("a b/100%/c+d", 2, None, None, 8),
        ("year=2025/01", 2, day(2), day(2), 8),
    ]


def test_partitions_before_watermark_are_pruned(spark, tmp_path):
    folders = [
        "ingestion_date=2025-01-02",
        "ingestion_date=2025-01-03/[a] 100%",
        "undated",
    ]
    for order_id, folder in enumerate(folders):
        write_file(
            tmp_path / folder / "rows.parquet",
            SALES.raw_schema,
            [make_order(str(order_id), None)],
        )
    # Deliberately corrupted for the test: the read fails if it opens the oldest file.
    (tmp_path / folders[0] / "rows.parquet").write_text("not Parquet")
    recent_df = read_bronze(spark, Location(str(tmp_path)), SALES, since=day(3.5))
    assert values(recent_df, "order_id") == ["1", "2"]


def test_loads_flag_column_with_mixed_types_across_files(spark, tmp_path):
    for n, flag in enumerate(["1.0", 0, 1.0, False, True, "true", 2.5]):
        write_raw_parquet(
            tmp_path / f"{n}.parquet", PRODUCTS, product(n, day(1), flag=flag)
        )
    silver_df = build_silver_rows(
        read_bronze(spark, Location(str(tmp_path)), PRODUCTS), PRODUCTS
    )
    expected = [("0", True), ("1", False), ("2", True), ("3", False), ("4", True)]
    assert values(silver_df, "product_id", "is_active_flag") == expected


def test_typed_numbers_are_preserved_and_break_ties_numerically(spark, tmp_path):
    for n, price in enumerate([9.0, 1e7, None]):
        write_raw_parquet(
            tmp_path / f"{n}.parquet", PRODUCTS, product("1", day(1), price=price)
        )
    silver_df = build_silver_rows(
        read_bronze(spark, Location(str(tmp_path)), PRODUCTS), PRODUCTS
    )
    assert values(silver_df, "unit_price") == [1e7]


def test_typed_dates_and_timestamps_are_preserved(strained, tmp_path):
    midnight = datetime(2024, 5, 2)
    restock_dates = [
        date(2024, 5, 2),
        midnight,
        midnight.replace(tzinfo=UTC),
        1714608000000,
    ]
    for n, restock_date in enumerate(restock_dates):
        row = make_inventory_row(n, day(1).replace(tzinfo=UTC), quantity=5)
        write_raw_parquet(
            tmp_path / f"{n}.parquet", INVENTORY, row, last_restock_date=restock_date
        )
    silver_df = build_silver_rows(
        read_bronze(strained, Location(str(tmp_path)), INVENTORY), INVENTORY
    )
    assert (
        values(silver_df, "last_restock_date", "ingestion_time")
        == [(midnight, day(1))] * 4
    )


def test_error_lists_missing_columns_without_leaking_credentials(spark, tmp_path):
    write_file(tmp_path / "control.parquet", {"source_name": "string"}, [])
    # Dummy password, used only in this test.
    location = Location(str(tmp_path), options={"password": "made-up"})
    with pytest.raises(
        ValueError, match="pipeline_name, last_watermark_value"
    ) as exc_info:
        inputs.read_table(spark, location, inputs.CONTROL_SCHEMA)
    assert "made-up" not in str(exc_info.value)


def test_reads_only_selected_landing_files_and_splits_large_ones(strained, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "día 1.csv").write_bytes(
        b"\r\n".join(b"%d" % n for n in range(1, 900))
    )
    (tmp_path / "latin.csv").write_bytes(b"caf\xe9\rau lait\n")
    # Deliberately corrupted for the test: opening this file fails.
    (tmp_path / "loaded.csv.gz").write_text("not compressed")
    folder = LandingFolder(strained, Location(str(tmp_path)))
    selected_files_df = folder.names().filter("file_name != 'loaded.csv.gz'")
    small_splits = settings.overridden(
        strained, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    with small_splits, folder.lines(selected_files_df) as lines_df:
        assert values(lines_df) == [
            ("latin.csv", 1, "caf\ufffd\rau lait"),
            *[("north/día 1.csv", n, str(n)) for n in range(1, 900)],
        ]
    with folder.lines(selected_files_df.limit(0)) as lines_df:
        assert lines_df.isEmpty()


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.spooled(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert df.count() == 3 and all(
            file.is_relative_to(checkpoint_dir) for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
