"""Monitoring views over the audit log and the control table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.functions.times import to_epoch_micros, micros_between
from tillhouse.operators.ordered import preceding_sum, with_running_aggregates
from tillhouse.operators.skew import lookup
from tillhouse.operators.watermarks import watermark_or_default
from tillhouse.plans.runs.audit import FAILED, STARTED, SUCCESS
from tillhouse.sources.scratch import materialize


def earliest_start_event() -> Column:
    """Return an aggregate that selects a run's earliest start event.

    Ties are broken by the greatest source name, then the greatest pipeline name.
    """
    start_event = F.struct(
        F.col("logged_at").alias("started_at"), "source_name", "pipeline_name"
    )
    negated_micros = -to_epoch_micros(F.col("logged_at"))
    sort_key = F.struct(
        negated_micros.alias("earliness"), "source_name", "pipeline_name"
    )
    return F.max_by(start_event, F.when(F.col("status") == STARTED, sort_key))


def run_status(events_df: DataFrame) -> DataFrame:
    """Return one row per run with its start time, latest status and failure count.

    Events may be duplicated, share a timestamp or arrive out of order. Events without a run ID
    are dropped.
    """
    status = F.col("status")
    status_priority = (
        F.when(status == FAILED, 2).when(status == SUCCESS, 1).otherwise(0)
    )
    last_event = F.max(
        F.struct(
            "logged_at", status_priority.alias("gravity"), "status", "error_message"
        )
    )
    ended_at = F.when(F.col("last.gravity") > 0, F.col("last.logged_at"))
    return (
        events_df.filter(F.col("run_id") != "")
        .distinct()
        .groupBy("run_id")
        .agg(
            earliest_start_event().alias("start"),
            last_event.alias("last"),
            F.count_if(status == FAILED).alias("failures"),
        )
        .select(
            "run_id",
            "start.source_name",
            "start.pipeline_name",
            "last.status",
            "start.started_at",
            ended_at.alias("ended_at"),
            (micros_between(F.col("start.started_at"), ended_at) / 1e6).alias(
                "duration_seconds"
            ),
            "failures",
            "last.error_message",
        )
    )


def source_health(events_df: DataFrame) -> DataFrame:
    """Return each source's run counts, latest status, last success and longest failure streak."""
    runs_df = materialize(
        run_status(events_df).filter(F.isnotnull("started_at")).drop("failures")
    )
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    # Gaps and islands: consecutive failures have the same number of preceding non-failed runs.
    streak_id = preceding_sum((~failed).cast("int"))
    streaks_df = (
        with_running_aggregates(
            runs_df, ["source_name"], ["started_at", "run_id"], streak=streak_id
        )
        .groupBy("source_name", "streak")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(succeeded).alias("succeeded"),
            F.count_if(failed).alias("failed"),
            F.max(F.struct("started_at", "run_id", "status")).alias("latest"),
            F.max(F.when(succeeded, F.col("ended_at"))).alias("last_success_at"),
            F.sum(F.when(succeeded, F.col("duration_seconds"))).alias(
                "success_seconds"
            ),
        )
    )
    return streaks_df.groupBy("source_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("failed").alias("failed"),
        F.sum(F.col("runs") - F.col("succeeded") - F.col("failed")).alias("unfinished"),
        F.max("latest")["status"].alias("latest_status"),
        F.max("last_success_at").alias("last_success_at"),
        F.try_divide(F.sum("success_seconds"), F.sum("succeeded")).alias(
            "mean_success_seconds"
        ),
        F.max("failed").alias("longest_failure_streak"),
    )


def backlog_by_job(
    control_df: DataFrame, bronze_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return each job's watermark, staleness flag and pending row count.

    A job is stale if another job for the same source has a later watermark. Bronze is
    pre-aggregated to a count per ingestion time before the join with the small jobs table.
    ``pending_rows`` is null for a source without a bronze table.
    """
    stored_watermark = F.max("last_watermark_value")
    max_source_watermark = F.max("watermark").over(Window.partitionBy("source_name"))
    jobs_df = (
        control_df.groupBy("source_name", "pipeline_name")
        .agg(
            watermark_or_default(stored_watermark).alias("watermark"),
            stored_watermark.isNull().alias("is_default"),
        )
        .withColumn("is_stale", F.col("watermark") < max_source_watermark)
    )
    timestamp_dfs = [
        df.select(F.lit(e.name).alias("source_name"), INGESTION_TIME_COL)
        for e, df in bronze_tables.items()
    ]
    deliveries_df = (
        reduce(DataFrame.unionByName, timestamp_dfs)
        .groupBy("source_name", INGESTION_TIME_COL)
        .count()
    )
    pending_df = lookup(deliveries_df, jobs_df, "source_name", how="inner").filter(
        f"{INGESTION_TIME_COL} > watermark"
    )
    has_table = F.col("source_name").isin([entity.name for entity in bronze_tables])
    return (
        jobs_df.unionByName(pending_df, allowMissingColumns=True)
        .groupBy(*jobs_df.columns)
        .agg(
            F.when(has_table, F.coalesce(F.sum("count"), F.lit(0))).alias(
                "pending_rows"
            )
        )
    )
