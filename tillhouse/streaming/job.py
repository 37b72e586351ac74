"""Shared streaming infrastructure: file stream sources, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import settings
from tillhouse.entities import Entity, Schema
from tillhouse.lake import Lake
from tillhouse.sources.frames import to_ddl
from tillhouse.sources.inputs import Location


def read_stream(spark: SparkSession, location: Location, schema: Schema) -> DataFrame:
    """Stream the files under a folder. Options such as ``maxBytesPerTrigger`` limit the rate."""
    return (
        spark.readStream.format(location.format)
        .schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .options(**location.options)
        .load(location.path)
    )


class StreamJob(ABC):
    """A streaming query that keeps lake tables up to date and checkpoints to the same lake.

    ``entities`` lists the sources whose bronze streams the job consumes, in argument order.
    """

    name: str
    entities: Sequence[Entity] = ()
    output_mode = "append"
    query_settings: Mapping[str, str] = {}

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark replays it after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.lake.folder("checkpoints", self.name).path
            )
            .foreachBatch(self.apply)
        )
        with settings.overridden(self.lake.spark, self.query_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
