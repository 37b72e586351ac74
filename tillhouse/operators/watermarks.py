"""High-water marks: rows ingested at or before a source's watermark are considered loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL
from tillhouse.functions.times import timestamp_literal

WATERMARK = "last_watermark_value"

# Watermark for a source that has never been loaded.
DEFAULT_WATERMARK = datetime(1900, 1, 1)


def in_watermark_range(
    after: datetime = DEFAULT_WATERMARK, until: datetime | None = None
) -> Column:
    """Return whether the ingestion time is in ``(after, until]``, or null if it is missing."""
    is_new = F.col(INGESTION_TIME_COL) > timestamp_literal(after)
    return (
        is_new & (F.col(INGESTION_TIME_COL) <= timestamp_literal(until))
        if until
        else is_new
    )


def filter_by_watermark(
    df: DataFrame, after: datetime = DEFAULT_WATERMARK, until: datetime | None = None
) -> DataFrame:
    return df.filter(in_watermark_range(after, until))


def watermark_or_default(watermark: Column) -> Column:
    return F.coalesce(watermark, timestamp_literal(DEFAULT_WATERMARK))


def read_watermark(control_df: DataFrame, **filters: str) -> datetime:
    """Return the latest watermark for a ``source_name`` and/or ``pipeline_name``, or the default.

    Names must match exactly, and the filter is pushed down to the file scan or database.
    """
    for column, value in filters.items():
        control_df = control_df.filter(F.col(column) == value)
    latest_row = (
        control_df.select(WATERMARK).dropna().orderBy(F.desc(WATERMARK)).first()
    )
    return latest_row[WATERMARK] if latest_row else DEFAULT_WATERMARK
