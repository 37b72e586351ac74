"""Read-only helpers for previewing a load and inspecting its results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, INGESTION_TIME_COL, Entity
from tillhouse.functions.text import is_email
from tillhouse.operators.ranking import top_n
from tillhouse.operators.validation import (
    REJECT_REASON,
    accepted,
    validate_latest_versions,
)
from tillhouse.operators.watermarks import filter_by_watermark


def preview(
    bronze_df: DataFrame, entity: Entity, watermark: datetime, n: int = 100
) -> DataFrame:
    """Return the ``n`` latest cleaned rows the next run would process, with an ``accepted`` flag."""
    validated_df = validate_latest_versions(
        filter_by_watermark(bronze_df, watermark), entity
    )
    flagged_df = validated_df.select(
        *entity.schema, F.isnull(REJECT_REASON).alias("accepted")
    )
    return top_n(
        flagged_df, n, F.desc(INGESTION_TIME_COL), *map(F.asc_nulls_last, entity.keys)
    )


def classify_changes(
    before_df: DataFrame, written_df: DataFrame, entity: Entity
) -> DataFrame:
    """Classify each written row as ``insert``, ``update`` or ``unchanged``; list changed columns.

    ``old`` and ``new`` hold the full rows. A newer ingestion time alone does not count as a change.
    """
    old_df = before_df.select(*entity.keys, F.struct(*entity.schema).alias("old"))
    new_df = written_df.select(*entity.keys, F.struct(*entity.schema).alias("new"))
    diff_exprs = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in entity.attributes
    ]
    changed_columns = F.when(
        F.isnotnull("old"), F.nullif(F.concat_ws(",", *diff_exprs), F.lit(""))
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnotnull("changed_columns"), "update")
        .otherwise("unchanged")
    )
    return (
        new_df.join(old_df, list(entity.keys), "left")
        .withColumn("changed_columns", changed_columns)
        .select(
            *entity.keys,
            change_type.alias("change_type"),
            "changed_columns",
            "old",
            "new"
        )
    )


def find_rejected_contactable_customers(bronze_customers_df: DataFrame) -> DataFrame:
    """Return customers who were rejected despite a valid email address and registration date.

    This uses a set difference over full rows, so it cross-checks the accepted/rejected split
    without relying on the reject reasons reported by the load.
    """
    validated_df = validate_latest_versions(
        filter_by_watermark(bronze_customers_df), CUSTOMERS
    )
    candidates_df = validated_df.filter(
        is_email(F.col("email_address")) & F.isnotnull("registration_date")
    )
    return candidates_df.drop(REJECT_REASON).subtract(accepted(validated_df))
