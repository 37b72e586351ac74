"""Detect ingestion volume anomalies, since a run still succeeds when a source sends too few rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL
from tillhouse.operators.watermarks import filter_by_watermark


def check_daily_volumes(
    bronze: DataFrame, weeks: int = 8, factor: float = 3
) -> DataFrame:
    """Compare each ingestion date's row count with that weekday's median over the previous weeks.

    ``verdict`` is ``missing`` if rows were expected but none arrived, ``low`` or ``high`` if the
    count deviates from the median by more than ``factor``, and ``usual`` otherwise. Dates up to the
    latest delivery are included if their count or median is nonzero. If the median is zero, any
    count is ``usual``.
    """
    daily_counts = (
        filter_by_watermark(bronze)
        .groupBy(F.to_date(INGESTION_TIME_COL).alias("day"))
        .count()
    )
    # Replicate each day's count to the same weekday of the following weeks to build their baselines.
    lagged_counts = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    )
    lag_weeks, count = F.col("age"), F.col("count")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    middle_values = [
        F.coalesce(F.get("earlier", n // 2), F.lit(0)) for n in (weeks - 1, weeks)
    ]
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when((baseline > 0) & (row_count > baseline * factor), "high")
        .otherwise("usual")
    )
    return (
        lagged_counts.groupBy(F.date_add("day", lag_weeks * 7).alias("delivery_date"))
        .agg(
            F.sum(F.when(lag_weeks == 0, count).otherwise(0)).alias("row_count"),
            F.sort_array(F.collect_list(F.when(lag_weeks > 0, count)), asc=False).alias(
                "earlier"
            ),
        )
        .select(
            "delivery_date", row_count, (sum(middle_values) / 2).alias("usual_rows")
        )
        .filter(
            (row_count + baseline > 0)
            & (F.col("delivery_date") <= daily_counts.agg(F.max("day")).scalar())
        )
        .withColumn("verdict", status)
    )
