"""Materialize intermediate results in the shared checkpoint folder so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Workspace:
    folder: Folder

    def new_folder(self) -> Folder:
        return self.folder / uuid.uuid4().hex

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating lineage and exposing size statistics."""
        spark = df.sparkSession
        path = self.new_folder().path
        with eager_shuffle_cleanup(spark):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace for one operator's intermediate results, deleted on exit."""
    with create_scratch_folder(spark).workspace() as folder:
        yield Workspace(folder)


def materialize_for_session(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a result depends on, keeping it until the application ends."""
    return Workspace(create_scratch_folder(df.sparkSession)).store(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return settings.overridden(spark, cleanup_conf)
