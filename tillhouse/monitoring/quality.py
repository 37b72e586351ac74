"""Data quality metrics for bronze rows: rejections, recoveries, key conflicts and arrival lag."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import SALES, INGESTION_TIME_COL, Entity
from tillhouse.functions.text import identifier
from tillhouse.functions.times import (
    timestamp_literal,
    micros_between,
    truncate_to_month,
)
from tillhouse.operators.ranking import FREQUENCY, build_histogram, values_at_ranks
from tillhouse.operators.skew import lookup, apply_per_key
from tillhouse.operators.validation import (
    REJECT_REASON,
    accepted,
    validate_rows,
    validate_latest_versions,
)
from tillhouse.operators.versions import cleaned_key_columns, raw_version, reported_key
from tillhouse.operators.watermarks import DEFAULT_WATERMARK, filter_by_watermark
from tillhouse.sources.frames import limit_task_size, estimate_task_count
from tillhouse.sources.scratch import materialize

MICROS_PER_HOUR = 3_600_000_000

# Keys, timestamps and reject reasons are compact on disk and grow by about this factor in a shuffle.
_VALIDATION_GROWTH_FACTOR = 3


def reject_reason_trend(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count accepted rows, and rejected rows by reason, for each ingestion month."""
    month_window = Window.partitionBy("ingestion_month")
    return (
        validate_rows(filter_by_watermark(bronze), entity)
        .groupBy(
            truncate_to_month(INGESTION_TIME_COL).alias("ingestion_month"),
            F.coalesce(REJECT_REASON, F.lit("accepted")).alias("outcome"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "row_share", F.col("row_count") / F.sum("row_count").over(month_window)
        )
    )


def reconciliation(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return one row of counts reconciling bronze with silver for a full load, in a single scan."""
    is_read = (
        (F.col(INGESTION_TIME_COL) > timestamp_literal(DEFAULT_WATERMARK))
        .eqNullSafe(True)
        .alias("is_read")
    )
    key_stats_df = (
        bronze.groupBy(*entity.raw_schema)
        .count()
        .groupBy(*cleaned_key_columns(entity), is_read)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("versions"),
            F.max(raw_version(entity)).alias("latest"),
        )
        .select("is_read", "rows", "versions", "latest.*")
    )
    was_read = F.col("is_read")
    row_count = F.col("rows")
    version_count = F.col("versions")
    metrics = {
        "bronze_rows": row_count,
        "unread_rows": F.when(~was_read, row_count),
        "repeated_rows": F.when(was_read, row_count - version_count),
        "superseded_rows": F.when(was_read, version_count - 1),
        "rejected_rows": F.when(was_read & F.isnotnull(REJECT_REASON), 1),
        "silver_rows": F.when(was_read & F.isnull(REJECT_REASON), 1),
    }
    return validate_rows(key_stats_df, entity).agg(
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in metrics.items()
        ]
    )


def key_conflicts(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find keys with multiple raw spellings, or distinct rows tied at the latest ingestion time."""
    keyed_df = filter_by_watermark(bronze).dropna(subset=entity.keys)
    # Padded keys are rare, so collect their spellings separately and only flag the trimmed form.
    is_trimmed = reduce(
        and_, [F.col(k).cast("string") == identifier(F.col(k)) for k in entity.keys]
    )
    padded_keys_df = (
        keyed_df.filter(~is_trimmed)
        .select(*entity.keys)
        .distinct()
        .select(*reported_key(entity))
    )
    key_cols = padded_keys_df.columns
    # Omit unused key columns: they are constants, which prevent Spark from reusing a shuffle.
    partition_cols = key_cols[: len(entity.keys)]

    def count_latest_ties(versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.distinct()
            .groupBy(*key_cols, INGESTION_TIME_COL)
            .agg(
                F.count("*").alias("rows"), F.max(is_trimmed.cast("int")).alias("plain")
            )
            .groupBy(*key_cols)
            .agg(
                F.max("plain").alias("spellings"),
                F.max(INGESTION_TIME_COL).alias("latest_time"),
                F.max_by("rows", INGESTION_TIME_COL).alias("tied_rows"),
            )
        )

    return (
        apply_per_key(
            keyed_df.select(*reported_key(entity), "*"),
            partition_cols,
            count_latest_ties,
        )
        .unionByName(
            padded_keys_df.withColumn("spellings", F.lit(1)), allowMissingColumns=True
        )
        .repartition(estimate_task_count(keyed_df), *partition_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum("spellings").alias("spellings"),
            F.max("latest_time").alias("latest_time"),
            F.max("tied_rows").alias("tied_rows"),
        )
        .filter("spellings > 1 OR tied_rows > 1")
    )


def compute_quarantine_recovery(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return each key that ever failed validation and when a later version repaired it, if any."""
    versions_df = materialize(
        validate_latest_versions(
            filter_by_watermark(bronze).dropna(subset=entity.keys),
            entity,
            INGESTION_TIME_COL,
        ).select(*entity.keys, INGESTION_TIME_COL, REJECT_REASON)
    )
    with limit_task_size(versions_df, _VALIDATION_GROWTH_FACTOR):
        return materialize(_find_recoveries(versions_df, entity))


def _find_recoveries(versions_df: DataFrame, entity: Entity) -> DataFrame:
    ingestion_time = F.col(INGESTION_TIME_COL)
    rejections_df = materialize(
        versions_df.filter(F.isnotnull(REJECT_REASON))
        .groupBy(*entity.keys)
        .agg(
            F.count("*").alias("invalid_versions"),
            F.min(ingestion_time).alias("first_rejected_at"),
            F.max(ingestion_time).alias("last_rejected_at"),
            F.max_by(REJECT_REASON, ingestion_time).alias("last_reason"),
        )
    )
    return (
        lookup(versions_df, rejections_df, *entity.keys, how="inner")
        .groupBy(*rejections_df.columns)
        .agg(
            F.count("*").alias("versions"),
            F.min(
                F.when(ingestion_time > F.col("last_rejected_at"), ingestion_time)
            ).alias("repaired_at"),
        )
        .select(
            *entity.keys,
            "versions",
            "invalid_versions",
            "first_rejected_at",
            "last_rejected_at",
            "repaired_at",
            "last_reason",
        )
    )


def compute_arrival_lag(
    bronze_sales_df: DataFrame, late_after_hours: float = 24
) -> DataFrame:
    """Summarize the lag between order placement and first ingestion, by arrival month."""
    orders_df = (
        filter_by_watermark(bronze_sales_df)
        .groupBy(*cleaned_key_columns(SALES))
        .agg(
            F.min(INGESTION_TIME_COL).alias("arrived_at"),
            F.max(raw_version(SALES)).alias("latest"),
        )
        .select("arrived_at", "latest.*")
    )
    lag_hours = (
        micros_between(F.col("order_timestamp"), F.col("arrived_at")) / MICROS_PER_HOUR
    )
    lags_df = accepted(validate_rows(orders_df, SALES)).select(
        truncate_to_month("arrived_at").alias("arrival_month"), lag_hours.alias("lag")
    )
    histogram_df = build_histogram(lags_df, ["arrival_month"], "lag")
    median_bounds_df = values_at_ranks(
        histogram_df,
        ["arrival_month"],
        "lag",
        lower=lambda size: F.ceil(size / 2),
        upper=lambda size: F.floor(size / 2) + 1,
    )
    lag, frequency = F.col("lag"), F.col(FREQUENCY)
    totals_df = histogram_df.groupBy("arrival_month").agg(
        F.sum(frequency).alias("order_count"),
        F.sum(F.when(lag > late_after_hours, frequency).otherwise(0)).alias(
            "late_orders"
        ),
        F.sum(F.when(lag < 0, frequency).otherwise(0)).alias("future_orders"),
        F.max(lag).alias("max_lag_hours"),
    )
    return totals_df.join(median_bounds_df, "arrival_month").select(
        "arrival_month",
        "order_count",
        "late_orders",
        "future_orders",
        ((F.col("lower") + F.col("upper")) / 2).alias("median_lag_hours"),
        "max_lag_hours",
    )
