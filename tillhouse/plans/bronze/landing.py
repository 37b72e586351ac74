"""Ingest CSV extracts from the landing zone into bronze, loading each file exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.functions import csv_text
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.operators.merge import exclude_matching_keys
from tillhouse.sources.bronze import INGESTION_DATE
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.inputs import TRACKING_SCHEMA
from tillhouse.sources.landing import LandingSource
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import BatchLog

LOADED = "Loaded"

_FILE_SCHEMA = {"file_name": "string"}
_LINE_COUNTS_SCHEMA = {"good_lines": "bigint", "malformed_lines": "bigint"}


def bronze_table(lake: Lake, entity: Entity) -> BatchLog:
    """Return the lake's own bronze table, partitioned by date so later loads can prune it."""
    schema = entity.raw_schema | _FILE_SCHEMA | {INGESTION_DATE: "date"}
    return lake.log("bronze", entity.name, schema, INGESTION_DATE)


def import_bronze(lake: Lake, entity: Entity, history_df: DataFrame) -> BatchLog:
    """Backfill external raw rows into bronze once, as the batch preceding all extracts."""
    table = bronze_table(lake, entity)
    latest_date = history_df.agg(F.to_date(F.max(INGESTION_TIME_COL))).scalar()
    table.append(
        history_df.withColumns({"file_name": F.lit(None), INGESTION_DATE: latest_date}),
        batch=0,
    )
    return table


class LandingIngest:
    """Load a source's new files into bronze, quarantine malformed lines and track the files.

    A run first records the files it claims. It then writes bronze, quarantine and finally
    tracking under the same batch number. This lets the next run detect an interrupted batch and
    complete it with the same files instead of loading them twice.

    ``legacy_tracking_df`` holds the load attempts recorded by a previous ingestion system.
    """

    def __init__(
        self, lake: Lake, entity: Entity, legacy_tracking_df: DataFrame | None = None
    ):
        name = entity.name
        self._entity = entity
        self._earlier = legacy_tracking_df or create_empty_df(
            lake.spark, TRACKING_SCHEMA
        )
        self._claims = lake.log(
            "control",
            f"{name}_file_claims",
            _FILE_SCHEMA | {INGESTION_TIME_COL: "timestamp_ntz"},
        )
        self.tracking = lake.log(
            "control", f"{name}_file_tracking", TRACKING_SCHEMA | _LINE_COUNTS_SCHEMA
        )
        self.bronze = bronze_table(lake, entity)
        self.malformed = lake.log(
            "bronze",
            f"{name}_line_quarantine",
            _FILE_SCHEMA | {"line_no": "int", "line": "string"},
        )

    def attempts(self) -> DataFrame:
        """Return all tracked file load attempts."""
        return self._earlier.unionByName(self.tracking.read().select(*TRACKING_SCHEMA))

    def run(self, landing: LandingSource, ingestion_time: datetime) -> DataFrame:
        """Load the files not yet tracked as loaded, and return the outcome of every known file."""
        prior_attempts_df = self.attempts()
        first_batch = batch = self.tracking.last_batch() + 1
        if batch in self._claims.batches():
            self._load_claimed(landing, batch)
            batch += 1
        loaded_df = (
            self.attempts()
            .filter(F.col("status") == LOADED)
            .select("file_name")
            .distinct()
        )
        new_files_df = exclude_matching_keys(landing.names(), loaded_df, ["file_name"])
        self._claims.append(
            new_files_df.withColumn(
                INGESTION_TIME_COL, timestamp_literal(ingestion_time)
            ),
            batch,
        )
        self._load_claimed(landing, batch)
        newly_loaded_df = self.tracking.read(range(first_batch, batch + 1))
        return _compute_file_outcomes(prior_attempts_df, newly_loaded_df)

    def _load_claimed(self, landing: LandingSource, batch: int) -> None:
        claimed_df = self._claims.read([batch]).select("file_name", INGESTION_TIME_COL)
        fields = self._entity.fields
        with landing.lines(claimed_df) as raw_df, spooled(
            _validate_lines(raw_df, len(fields))
        ) as lines_df:
            field_columns = {
                f.name: F.col("values")[i].try_cast(f.raw_type)
                for i, f in enumerate(fields)
            }
            parsed_df = (
                lines_df.filter("sound")
                .select(
                    csv_text.parse_fields(F.col("line")).alias("values"),
                    INGESTION_TIME_COL,
                    "file_name",
                )
                .withColumns(
                    field_columns | {INGESTION_DATE: F.to_date(INGESTION_TIME_COL)}
                )
            )
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.bronze.append(parsed_df, batch),
                lambda: self.malformed.append(lines_df.filter("NOT sound"), batch),
            )
            self.tracking.append(self._tracking_rows(lines_df), batch)

    def _tracking_rows(self, lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.groupBy(
                "file_name", F.col(INGESTION_TIME_COL).alias("processed_at")
            )
            .agg(
                F.count_if("sound").alias("good_lines"),
                F.count_if(~F.col("sound")).alias("malformed_lines"),
            )
            .withColumns(
                {"source_name": F.lit(self._entity.name), "status": F.lit(LOADED)}
            )
        )


def _validate_lines(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Flag well-formed lines in the ``sound`` column, which is null for headers and empty lines."""
    is_data_line = (F.col("line_no") > 1) & (F.col("line") != "")
    is_well_formed = csv_text.has_field_count(F.col("line"), field_count)
    return lines_df.withColumn("sound", F.when(is_data_line, is_well_formed))


def _compute_file_outcomes(
    prior_attempts_df: DataFrame, newly_loaded_df: DataFrame
) -> DataFrame:
    history_df = (
        prior_attempts_df.distinct()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status") == LOADED).alias("loaded"),
        )
    )
    outcome = (
        F.when(F.col("loaded"), "already_loaded")
        .when(F.isnull("good_lines"), "lost")
        .when(F.isnotnull("attempts"), "retried")
        .otherwise("new")
    )
    return history_df.join(newly_loaded_df, "file_name", "full").select(
        "file_name",
        outcome.alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("earlier_attempts"),
        *_LINE_COUNTS_SCHEMA,
    )
