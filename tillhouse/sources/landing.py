"""Sources that list landing zone text files and read them as numbered lines."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_lines
from tillhouse.operators.skew import lookup
from tillhouse.sources.inputs import Location, exact_path, relative_file_path
from tillhouse.sources.scratch import spooled


class LandingSource(Protocol):
    def names(self) -> DataFrame:
        """List the ``file_name`` of every file without reading its contents."""

    def lines(self, selected_files_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Read the selected files: the input columns plus each ``line`` and 1-based ``line_no``."""


@dataclass(frozen=True)
class LandingTable:
    """Files that an upstream system has loaded into a table as ``file_name`` and ``content``."""

    files: DataFrame

    def names(self) -> DataFrame:
        return self.files.select("file_name")

    def lines(self, selected_files_df: DataFrame) -> AbstractContextManager[DataFrame]:
        numbered_lines = F.posexplode(split_lines(F.col("content"))).alias(
            "line_no", "line"
        )
        lines_df = self.files.join(selected_files_df, "file_name").select(
            *selected_files_df.columns, numbered_lines
        )
        # Rebalance before parsing so that one huge file does not cause a straggler task.
        return nullcontext(
            lines_df.withColumn("line_no", F.col("line_no") + 1).hint("rebalance")
        )


@dataclass(frozen=True)
class LandingFolder:
    """Files under a folder. Only selected files are read, and large ones are split across tasks."""

    spark: SparkSession
    location: Location

    def names(self) -> DataFrame:
        return self._listing().select("file_name")

    @contextmanager
    def lines(self, selected_files_df: DataFrame) -> Iterator[DataFrame]:
        # Collecting is safe because Spark already holds the file listing on the driver.
        uri_rows = (
            self._listing()
            .join(selected_files_df, "file_name", "left_semi")
            .select("uri")
            .collect()
        )
        reader = self.spark.read.options(
            recursiveFileLookup=True, **self.location.options
        )
        raw_df = reader.text(
            [exact_path(row.uri) for row in uri_rows], lineSep="\n"
        ).select(
            relative_file_path(self.spark, self.location.path).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"),
        )
        with spooled(raw_df) as lines_df:
            # IDs are consecutive within a split; line counts of earlier splits give its offset.
            splits_df = lines_df.groupBy("file_name", "split").agg(
                F.count("*").alias("lines"), F.max("serial").alias("last_serial")
            )
            cumulative_lines = F.sum("lines").over(
                Window.partitionBy("file_name").orderBy("split")
            )
            offsets_df = splits_df.withColumn(
                "shift", cumulative_lines - F.col("last_serial")
            )
            joined_df = lookup(
                lines_df,
                offsets_df.join(selected_files_df, "file_name"),
                "file_name",
                "split",
            )
            line_no = (F.col("serial") + F.col("shift")).alias("line_no")
            yield joined_df.select(*selected_files_df.columns, line_no, "line")

    def _listing(self) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, **self.location.options
        )
        return reader.load(self.location.path, "binaryFile").select(
            relative_file_path(self.spark, self.location.path).alias("file_name"),
            F.col("_metadata.file_path").alias("uri"),
        )
