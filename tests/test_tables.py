"""Tests for table upserts, appends and overwrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import values
from tests.faults import SimulatedFailure, failing
from tests.sample_data import make_df
from tillhouse import settings
from tillhouse.lake import Lake
from tillhouse.operators.merge import DuplicateKeyError
from tillhouse.sources.keyed import MissingTableError
from tillhouse.sources.partitions import Partitioning

SIZE_PARTITIONING = Partitioning("tens", "int(coalesce(size div 10, 0))", ["size"])
SCHEMA = {"id": "string", "name": "string", "size": "int"}


@pytest.fixture
def table(lake):
    return lake.keyed("silver", "things", SCHEMA, ["id"], SIZE_PARTITIONING)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


def test_read_raises_until_table_is_created(table):
    with pytest.raises(MissingTableError, match="silver/things"):
        table.read()
    table.create_if_missing()
    assert table.read().dtypes == list(SCHEMA.items()) and table.read().isEmpty()


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(table, rows):
    table.upsert(rows(("a", "old", 1), ("b", "old", 2)))
    for _ in range(2):
        table.upsert(rows(("b", None, 3), ("c", "new", 4)))
        assert values(table.read()) == [
            ("a", "old", 1),
            ("b", None, 3),
            ("c", "new", 4),
        ]


def test_upsert_is_visible_to_parquet_readers_and_skips_unaffected_partitions(
    table, rows
):
    table.upsert(
        rows(
            ("moves", "x", 11), ("stays", "x", 21), ("changes", "x", 31), ("b", "x", 32)
        )
    )
    unaffected_files = sorted(Path(table.folder.path, "tens=2").iterdir())
    table.upsert(rows(("moves", "y", 41), ("changes", "y", 33)))
    parquet_df = table.folder.spark.read.parquet(table.folder.path)
    assert values(parquet_df, "id", "size") == [
        ("b", 32),
        ("changes", 33),
        ("moves", 41),
        ("stays", 21),
    ]
    assert sorted(Path(table.folder.path, "tens=2").iterdir()) == unaffected_files


def test_composite_key_matches_only_when_all_columns_are_equal_and_non_null(lake, rows):
    table = lake.keyed("silver", "pairs", SCHEMA, ["id", "name"])
    table.upsert(rows(("a", "x", 1), ("a", "y", 1), ("a", None, 1)))
    table.upsert(rows(("a", "x", 2), ("a", None, 2)))
    table.upsert(rows(("a", None, 3), ("a", None, 4)))
    null_key_rows = [(None, size) for size in (1, 2, 3, 4)]
    assert values(table.read(), "name", "size") == [("x", 2), ("y", 1), *null_key_rows]


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(
        rows(("a", "x", 1), ("b", "x", 1), ("c", "x", 0)), delete_where="size = 0"
    )
    table.upsert(rows(("a", "x", 0), ("b", "x", None)), delete_where="size = 0")
    assert values(table.read()) == [("b", "x", None)]
    table.upsert(rows(("a", "again", 5)))
    assert values(table.read(), "id") == ["a", "b"]


def test_upsert_columns_preserves_other_columns(table, rows):
    table.upsert(rows(("a", "old", 1), ("b", "same", 2)))
    source_df = rows(("a", None, 7), ("b", "same", 8), ("c", "new", 9))
    table.upsert_columns(source_df, update=["name"], insert=["size"])
    assert values(table.read()) == [("a", None, 1), ("b", "same", 2), ("c", None, 9)]
    with pytest.raises(ValueError, match="no column colour"):
        table.upsert_columns(source_df, update=["colour"], insert=[])


def test_upsert_rejects_duplicate_source_keys(table, rows):
    table.upsert(rows(("a", "old", 1)))
    source_df = rows(("a", "x", 1), ("b", "x", 1), ("b", "y", 2))
    with pytest.raises(DuplicateKeyError, match='"id":"b"'):
        table.upsert(source_df)
    with pytest.raises(DuplicateKeyError):
        table.upsert_columns(source_df, update=["name"], insert=["name"])
    assert values(table.read()) == [("a", "old", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.upsert(rows(("a", "old", 1)))
    failing_df = spark.range(30).selectExpr(
        "string(id) id", "assert_true(id < 29) name", "id size"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read()) == [("a", "old", 1)]


def test_new_column_is_added_to_all_files_and_survives_old_schema_upserts(
    lake, table, rows
):
    evolved_table = lake.keyed(
        "silver", "things", SCHEMA | {"colour": "string"}, ["id"], SIZE_PARTITIONING
    )
    table.upsert(rows(("a", "x", 1)))
    evolved_table.upsert(rows(("b", "x", 22)).withColumn("colour", F.lit("red")))
    table.upsert(rows(("c", "x", 23)))
    parquet_df = lake.spark.read.parquet(table.folder.path)
    assert values(parquet_df, "id", "colour") == [
        ("a", None),
        ("b", "red"),
        ("c", None),
    ]


def test_upsert_reads_only_buckets_containing_batch_keys(lake, rows):
    table = lake.keyed("gold", "things", SCHEMA, ["id"])
    table.upsert(rows(*[(str(i), "old", 1) for i in range(40)]))
    batch_df = rows(("7", "new", 2))
    (target_bucket,) = table.partitions_of(table.placed(batch_df))
    # Deliberately corrupt other buckets so that the upsert fails if it reads their rows.
    for file in Path(table.folder.path).glob(f"*=[!0{target_bucket}]/*.parquet"):
        file.write_text("not Parquet")
    assert values(table.replaced_by(batch_df), "name") == ["old"]
    table.upsert(batch_df)
    assert values(table.replaced_by(batch_df), "name") == ["new"]
    with settings.overridden(lake.spark, {settings.KEY_BUCKETS: "5"}):
        with pytest.raises(ValueError, match="not folders bucket_of_5=N"):
            lake.keyed("gold", "things", SCHEMA, ["id"]).upsert(batch_df)


def test_key_with_different_type_maps_to_same_bucket(lake):
    table = lake.keyed("gold", "things", {"id": "bigint"}, ["id"])
    table.upsert(lake.spark.range(40))
    table.upsert(lake.spark.range(2).selectExpr("int(id) AS id"))
    assert values(table.read(), "id") == list(range(40))


def test_append_is_idempotent_per_batch_id(lake, rows):
    log = lake.log("silver", "events", SCHEMA)
    log.append(rows(("a", "x", 1)), batch=4)
    log.append(rows(("a", "again", 1)), batch=4)
    log.append(rows(("b", "x", 1)))
    assert values(log.read()) == [("a", "x", 1, 4), ("b", "x", 1, 5)]


def test_failed_append_writes_no_rows(lake, spark):
    log = lake.log("silver", "events", {"id": "bigint"})
    with pytest.raises(PySparkException):
        log.append(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert log.read().isEmpty()


def test_snapshot_overwrite_replaces_data_and_schema(lake, rows):
    snapshot = lake.snapshot("reporting", "things")
    snapshot.overwrite(rows(("a", "x", 1)))
    snapshot.overwrite(rows(("b", "y", 2)).drop("name"))
    assert values(snapshot.read()) == [("b", 2)]


def test_failed_overwrite_preserves_previous_snapshot(lake, spark):
    snapshot = lake.snapshot("reporting", "things")
    snapshot.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        snapshot.overwrite(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    with pytest.raises(SimulatedFailure), failing("_swapping-things"):
        snapshot.overwrite(spark.range(3))
    assert values(snapshot.read(), "id") == [0, 1]


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "*"])
def test_rejects_table_names_that_escape_table_directory(lake, name):
    with pytest.raises(ValueError, match="not a table name"):
        lake.snapshot("reporting", name)


def test_layer_path_can_be_overridden(spark):
    lake = Lake(spark, "/lake", layers={"gold": "/elsewhere/"})
    assert lake.folder("gold", "fact").path == "/elsewhere/fact"
    assert lake.folder("silver", "sales").path == "/lake/silver/sales"
