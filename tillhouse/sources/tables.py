"""Plain Parquet tables: an append-only batch log and a fully overwritten snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.entities import Schema
from tillhouse.operators.skew import lookup
from tillhouse.sources.folders import Folder
from tillhouse.sources.frames import conform_to_schema, to_ddl, create_empty_df
from tillhouse.sources.partitions import overwrite_partitions, partitioned_writer
from tillhouse.sources.scratch import COMPRESSION

BATCH = "batch"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``batch=N`` partition per write and optional subpartitions.

    Appends are atomic: a batch is written to a hidden staging folder and then renamed, so readers
    never see a partial batch and a failed job leaves the table unchanged.
    """

    folder: Folder
    schema: Schema
    partition_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in self.folder.names(f"{BATCH}=")
        )

    def last_batch(self) -> int:
        return max(self.batches(), default=0)

    def batch_folder(self, batch: int) -> Folder:
        return self.folder / f"{BATCH}={batch}"

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in a ``batch`` column."""
        schema = self.schema | {BATCH: "int"}
        if not (self.folder.exists() if batch_ids is None else batch_ids):
            return create_empty_df(self.folder.spark, schema)
        folders = (
            [self.folder] if batch_ids is None else map(self.batch_folder, batch_ids)
        )
        reader = self.folder.spark.read.schema(to_ddl(schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[folder.path for folder in folders])

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write the next batch, or the given one unless it already exists, and return its ID.

        Passing a batch ID makes the append idempotent, e.g. when a micro-batch is replayed.
        """
        batch = self.last_batch() + 1 if batch is None else batch
        if not self.batch_folder(batch).exists():
            df = conform_to_schema(df, self.schema)
            with self.folder.workspace() as staging_folder:
                with partitioned_writer(df, self.partition_by) as writer:
                    writer.parquet(staging_folder.path)
                staging_folder.rename_to(self.batch_folder(batch))
        return batch

    def delete(self, keys_df: DataFrame) -> None:
        """Rewrite the affected partitions without the given keys, e.g. for legal erasure requests.

        ``keys_df`` must be materialized.
        """
        partition_cols = [BATCH, *self.partition_by]
        matched_df = lookup(self.read(), keys_df, *keys_df.columns, how="left_semi")
        if (
            affected_partitions := matched_df.select(*partition_cols)
            .distinct()
            .collect()
        ):
            reader = self.folder.spark.read.options(
                basePath=self.folder.path, mergeSchema=True
            )
            folders = [
                reduce(
                    lambda folder, name: folder / f"{name}={row[name]}",
                    partition_cols,
                    self.folder,
                )
                for row in affected_partitions
            ]
            existing_df = reader.parquet(*[folder.path for folder in folders])
            retained_df = lookup(
                existing_df, keys_df, *keys_df.columns, how="left_anti"
            ).select(*existing_df.columns)
            overwrite_partitions(self.folder, retained_df, partition_cols, folders)


@dataclass(frozen=True)
class Snapshot:
    """An unpartitioned Parquet table, readable by any tool and overwritten along with its schema.

    Each rebuild is written to a standby folder, which is then swapped with the published one. A
    failed rebuild therefore keeps the last good snapshot, and a bad one can be rolled back.
    """

    folder: Folder

    @property
    def standby(self) -> Folder:
        return self.folder.sibling("_standby-")

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace the snapshot and return a DataFrame that reads the new files."""
        self._end_swap()
        df.write.parquet(self.standby.path, mode="overwrite", compression=COMPRESSION)
        try:
            if self.folder.exists():
                self.folder.rename_to(self._swapping)
            self.standby.rename_to(self.folder)
        finally:
            self._end_swap()
        return self.folder.spark.read.schema(df.schema).parquet(self.folder.path)

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    @property
    def _swapping(self) -> Folder:
        return self.folder.sibling("_swapping-")

    def _end_swap(self) -> None:
        """Move the previous snapshot to standby, or restore it if no new one was published."""
        if self._swapping.exists():
            self._swapping.rename_to(
                self.standby if self.folder.exists() else self.folder
            )
