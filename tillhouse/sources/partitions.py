"""Partitioning for Parquet tables, so that a change rewrites only the affected partitions."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse import settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.frames import is_large
from tillhouse.sources.scratch import COMPRESSION

# With this many open file writers, a task need not sort its rows by partition before writing.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Partitioning:
    """An integer partition ``column``, computed by a SQL ``expression`` from ``inputs``."""

    column: str
    expression: str
    inputs: Sequence[str]

    @classmethod
    def by_period(cls, time_col: str, months: int) -> "Partitioning":
        """Partition each year into periods of ``months``, labeled by first month (e.g. 202504)."""
        first_month = f"(month({time_col}) - 1) div {months} * {months} + 1"
        return cls(
            "period",
            f"int(coalesce(year({time_col}) * 100 + {first_month}, 0))",
            [time_col],
        )

    @classmethod
    def by_hash(cls, spark: SparkSession, *columns: str) -> "Partitioning":
        """Partition into hash buckets.

        The column name includes the bucket count, so a table cannot be used with a different one.
        """
        num_buckets = settings.get_key_buckets(spark)
        bucket_expr = f"int(pmod(xxhash64({', '.join(columns)}), {num_buckets}))"
        return cls(f"bucket_of_{num_buckets}", bucket_expr, columns)


@contextmanager
def partitioned_writer(
    rows: DataFrame, columns: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a writer partitioned by ``columns``, for use within the ``with`` block.

    Small inputs are rebalanced by partition to avoid many small files. Large inputs are written
    as they are, without a shuffle or sort.
    """
    if columns and not is_large(rows):
        rows = rows.hint("rebalance", *columns)
    with use_concurrent_writers(rows.sparkSession):
        yield rows.write.partitionBy(*columns).option("compression", COMPRESSION)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers to avoid the sort before a partitioned write.

    When writes overlap, the last one to finish restores the setting.
    """
    return settings.overridden_jointly(spark, _CONCURRENT_WRITER_CONFIG)


def overwrite_partitions(
    table_folder: Folder,
    rows: DataFrame,
    columns: Sequence[str],
    replaced_partitions: Iterable[Folder],
) -> None:
    """Overwrite the partitions present in ``rows``, and clear any other ``replaced_partitions``.

    Spark stages the new files and swaps the folders only once all are written, so ``rows`` may be
    read from the table itself, and a failure before the swap changes nothing. Dynamic partition
    overwrite skips partitions that receive no rows, so those are overwritten with an empty file.
    """
    files_before = {
        partition: set(partition.names()) for partition in replaced_partitions
    }
    with partitioned_writer(rows, columns) as writer:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_folder.path, mode="overwrite"
        )
    for partition, files in files_before.items():
        if files and set(partition.names()) == files:
            empty_df = rows.sparkSession.createDataFrame(
                [], rows.drop(*columns).schema
            ).limit(0)
            empty_df.write.parquet(partition.path, mode="overwrite")
