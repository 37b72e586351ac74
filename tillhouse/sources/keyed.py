"""Upserts on plain, partitioned Parquet, which Spark's ``MERGE INTO`` does not support."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import Schema
from tillhouse.operators import merge
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.sources.folders import Folder
from tillhouse.sources.frames import (
    conform_to_schema,
    to_ddl,
    is_large,
    create_empty_df,
)
from tillhouse.sources.partitions import Partitioning, overwrite_partitions
from tillhouse.sources.scratch import spooled


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist, to avoid publishing empty results."""


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, whose current state is readable by any Parquet reader.

    An upsert is an anti join and a union over the affected partitions only. Null keys never
    match. Concurrent writers are not supported. Writes replace files, so consume or materialize
    any DataFrame read from the table before the next write.
    """

    folder: Folder
    schema: Schema
    keys: Sequence[str]
    partitioning: Partitioning

    def partitions(self) -> list[int]:
        prefix = f"{self.partitioning.column}="
        names = [name for name in self.folder.names() if name[0] not in "._"]
        if unexpected := [name for name in names if not name.startswith(prefix)]:
            raise ValueError(
                f"{self.folder.path} holds {unexpected[0]}, not folders {prefix}N"
            )
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def exists(self) -> bool:
        return bool(self.partitions())

    def as_stored(self) -> "KeyedTable":
        """Return this table with its schema extended by any columns that other jobs have added."""
        return self._widened(self._stored_schema())

    def require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.folder.path}")

    def read(self) -> DataFrame:
        self.require()
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        return self.read_partitions().drop(self.partitioning.column)

    def read_partitions(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column."""
        spark = self.folder.spark
        partition_col = self.partitioning.column
        if not self.folder.exists():
            return create_empty_df(spark, self.schema | {partition_col: "int"})
        df = spark.read.schema(to_ddl(self.schema | {partition_col: "int"})).parquet(
            self.folder.path
        )
        return (
            df
            if partition_ids is None
            else df.filter(F.col(partition_col).isin(*partition_ids))
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column to the DataFrame."""
        # Hashes depend on the input type, so cast to the table's column types first.
        casts = {
            name: F.col(name).cast(self.schema[name])
            for name in self.partitioning.inputs
        }
        partition_expr = F.expr(self.partitioning.expression)
        return df.withColumns(casts).withColumn(
            self.partitioning.column, partition_expr
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        return [
            row[0] for row in df.select(self.partitioning.column).distinct().collect()
        ]

    def replaced_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the existing rows that match the batch's keys, including the partition column."""
        partition_ids = (
            self.partitions_of(self.placed(batch_df))
            if self._keys_tell_partition()
            else None
        )
        existing_df = self.read_partitions(partition_ids)
        keys_df = batch_df.select(*self.keys)
        if is_large(batch_df):
            # Equal keys only hash equally in the Bloom filter if their types match.
            if keys_df.dtypes == existing_df.select(*self.keys).dtypes:
                existing_df, _ = split_by_bloom_filter(existing_df, keys_df, *self.keys)
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
            keys_df = keys_df.hint("merge")
        return existing_df.join(keys_df, [*self.keys], "left_semi")

    def create_if_missing(self) -> None:
        """Create an empty table with this schema if none exists."""
        if not self.exists():
            create_empty_df(self.folder.spark, self.schema).write.parquet(
                self._partition(0).path
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. The input is assumed to have unique keys."""
        self._overwrite(
            self.placed(conform_to_schema(df, self.schema)), self.partitions()
        )

    def upsert(self, df: DataFrame, delete_where: str = "false") -> None:
        """Replace whole rows by key and insert new ones, creating the table if needed.

        Source rows that match the SQL condition ``delete_where`` delete their key instead.
        Duplicate source keys raise ``DuplicateKeyError`` and leave the table unchanged.
        """
        with spooled(df) as batch_df:
            self.upsert_stored(batch_df, delete_where)

    def upsert_stored(self, batch_df: DataFrame, delete_where: str = "false") -> None:
        """Upsert a batch that is already materialized, and therefore cheap to scan repeatedly.

        If the batch or the table is large, a key-only join first finds the rows to be replaced.
        """
        if is_large(batch_df) or is_large(self.read_partitions()):
            matched_df = self.replaced_by(batch_df).select(
                *self.keys, self.partitioning.column
            )
            with spooled(matched_df) as matched_keys_df:
                self._rewrite(batch_df, delete_where, matched_keys_df)
        else:
            self._rewrite(batch_df, delete_where, None)

    def upsert_columns(
        self, df: DataFrame, update: Sequence[str], insert: Sequence[str]
    ) -> None:
        """Upsert the listed columns only. Others keep their value, and are null in new rows."""
        table = self.as_stored()
        with merge.refusing_repeated_keys(df, self.keys) as source_df:
            target_df = table.read_or_empty()
            table.upsert(
                merge.compute_upsert_changes(
                    target_df, source_df, self.keys, update, insert
                )
            )

    def delete(self, keys_df: DataFrame) -> None:
        """Physically delete the rows with the given keys. ``keys_df`` must be materialized."""
        if affected_partitions := self.partitions_of(self.replaced_by(keys_df)):
            existing_df = self.as_stored().read_partitions(affected_partitions)
            self._overwrite(
                merge.exclude_matching_keys(existing_df, keys_df, self.keys),
                affected_partitions,
            )

    def _rewrite(
        self, batch_df: DataFrame, delete_where: str, matched_keys_df: DataFrame | None
    ) -> None:
        find_affected = partial(self._touched, batch_df, matched_keys_df)
        stored_schema, affected_partitions = run_concurrently(
            self.folder.spark, self._stored_schema, find_affected
        )
        # Adding a column rewrites every partition, since readers infer the schema from one file.
        if not self.schema.keys() <= stored_schema.keys():
            affected_partitions = self.partitions()
        retained_df = self._staying(
            self._widened(stored_schema).read_partitions(affected_partitions),
            batch_df,
            matched_keys_df,
        )
        upserts_df = self.placed(
            conform_to_schema(
                batch_df.filter(f"({delete_where}) IS NOT TRUE"), self.schema
            )
        )
        self._overwrite(
            retained_df.unionByName(upserts_df, allowMissingColumns=True),
            affected_partitions,
        )

    def _staying(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        matched_keys_df: DataFrame | None,
    ) -> DataFrame:
        """Return the existing rows whose keys are not in the batch.

        If ``matched_keys_df`` is given, a Bloom filter limits the shuffle to candidate matches.
        """
        if matched_keys_df is None:
            return merge.exclude_matching_keys(existing_df, batch_df, self.keys)
        candidates_df, unmatched_df = split_by_bloom_filter(
            existing_df, matched_keys_df, *self.keys
        )
        return unmatched_df.unionByName(
            merge.exclude_matching_keys(
                candidates_df, matched_keys_df.hint("merge"), self.keys
            )
        )

    def _touched(
        self, batch_df: DataFrame, matched_keys_df: DataFrame | None
    ) -> list[int]:
        partition_col = self.partitioning.column
        with merge.refusing_repeated_keys(
            self.placed(batch_df), self.keys
        ) as source_df:
            partitions_df = source_df.select(partition_col)
            if not self._keys_tell_partition():
                matched_df = (
                    self.replaced_by(batch_df)
                    if matched_keys_df is None
                    else matched_keys_df
                )
                partitions_df = partitions_df.union(matched_df.select(partition_col))
            return self.partitions_of(partitions_df)

    def _keys_tell_partition(self) -> bool:
        return set(self.partitioning.inputs) <= set(self.keys)

    def _stored_schema(self) -> Schema:
        sample_paths = [
            self._partition(partition_id).path for partition_id in self.partitions()[:1]
        ]
        return (
            dict(self.folder.spark.read.parquet(*sample_paths).dtypes)
            if sample_paths
            else {}
        )

    def _widened(self, stored_schema: Schema) -> "KeyedTable":
        extra_columns = {
            name: dtype
            for name, dtype in stored_schema.items()
            if name not in self.schema
        }
        return replace(self, schema=self.schema | extra_columns)

    def _partition(self, partition_id: int) -> Folder:
        return self.folder / f"{self.partitioning.column}={partition_id:d}"

    def _overwrite(self, df: DataFrame, partition_ids: Iterable[int]) -> None:
        folders = map(self._partition, partition_ids)
        overwrite_partitions(self.folder, df, [self.partitioning.column], folders)
        self.create_if_missing()
