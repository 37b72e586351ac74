"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.folders import Folder

# Compression codec for lake tables and their staged batches.
COMPRESSION = "zstd"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that all executors share. It lasts until the application ends."""
    return Folder(spark, _get_shared_root(spark)).new_temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning
    downstream, and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession) / "rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so long-running jobs do not leak files."""
    spark = rows.sparkSession
    with Folder(spark, _get_shared_root(spark)).workspace() as folder:
        yield _write_and_read_back(rows, folder / "rows", COMPRESSION)


def _write_and_read_back(
    rows: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
