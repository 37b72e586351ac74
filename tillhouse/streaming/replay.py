"""Replay static tables through a streaming job."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.concurrency import run_concurrently
from tillhouse.datasets import SCHEMAS, Dataset
from tillhouse.entities import INGESTION_TIME_COL
from tillhouse.functions.times import to_epoch_micros
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import Location
from tillhouse.sources.partitions import use_concurrent_writers
from tillhouse.sources.scratch import COMPRESSION, create_scratch_folder
from tillhouse.streaming.job import StreamJob, read_stream

_MIN_ROWS_PER_FILE = 20_000


class ReplayBatches:
    """A copy of a table, split into time-ordered batches that feed a stream one at a time."""

    def __init__(self, dataset: Dataset, table: str, time: str, count: int):
        scratch_folder = create_scratch_folder(dataset.spark)
        self._waiting = scratch_folder / "waiting"
        self._inbox = scratch_folder / "inbox"
        _write_partitioned_batches(dataset.table(table), time, count, self._waiting)
        self._inbox.create()
        self.stream = read_stream(
            dataset.spark, Location(self._inbox.path), SCHEMAS[table]
        )

    def deliver(self, batch_index: int) -> None:
        batch_folder = self._waiting / f"part={batch_index}"
        if batch_folder.exists():
            batch_folder.rename_to(self._inbox / str(batch_index))


def replay_stream(
    job: StreamJob,
    dataset: Dataset,
    *tables: str,
    time: str = INGESTION_TIME_COL,
    num_batches: int = 3,
) -> DataFrame:
    """Stream whole tables through a job and return its output.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    source_factories = [
        partial(ReplayBatches, dataset, table, time, num_batches) for table in tables
    ]
    sources = run_concurrently(dataset.spark, *source_factories)
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index)
        job.catch_up(*[source.stream for source in sources])
    return job.read()


def _write_partitioned_batches(
    df: DataFrame, time: str, count: int, folder: Folder
) -> None:
    """Write time-ordered batches of similar size, each with enough files for parallel reads."""
    micros = F.coalesce(to_epoch_micros(F.col(time)), F.lit(0))
    quantiles = [i / count for i in range(1, count + 1)]
    row_count, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(micros, quantiles, 100)
    ).first()
    batch_index = sum(
        ((micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]), F.lit(0)
    )
    rows_per_file = math.ceil(
        row_count / count / settings.get_shuffle_partitions(df.sparkSession)
    )
    writer = df.withColumn("part", batch_index).write.partitionBy("part")
    writer.option("maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE))
    with use_concurrent_writers(df.sparkSession):
        writer.parquet(folder.path, compression=COMPRESSION)
