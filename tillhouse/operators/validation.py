"""Clean and validate raw rows, and split them into accepted and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.operators.versions import latest_versions
from tillhouse.operators.watermarks import filter_by_watermark

REJECT_REASON = "reject_reason"


def validate_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Clean raw rows and add ``reject_reason`` (null if valid). Extra columns are preserved."""
    return _judged(df, entity, list(entity.cleaned))


def validate_latest_versions(
    df: DataFrame, entity: Entity, *partition_by: Column | str
) -> DataFrame:
    """Validate the latest version of each key. It supersedes older versions even if invalid."""
    return _judged(
        latest_versions(df, entity, *partition_by), entity, entity.attributes
    )


def accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.isnull(REJECT_REASON)).drop(REJECT_REASON)


def rejected(judged: DataFrame) -> DataFrame:
    """Return the exact complement of ``accepted``, including the reject reasons."""
    return judged.filter(F.isnotnull(REJECT_REASON))


def build_silver_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the silver rows produced by a full load of the bronze table."""
    return accepted(validate_latest_versions(filter_by_watermark(bronze_df), entity))


def get_valid_versions(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return a source's valid history, with at most one cleaned row per key and ingestion time."""
    return accepted(
        validate_latest_versions(
            filter_by_watermark(bronze_df), entity, INGESTION_TIME_COL
        )
    )


def _judged(df: DataFrame, entity: Entity, raw_columns: Sequence[str]) -> DataFrame:
    typed_columns = {
        f.name: f.typed_column for f in entity.fields if f.typed_column in df.columns
    }

    def clean_column(name: str) -> Column:
        if name not in typed_columns:
            return entity.cleaned[name]
        typed_value = F.when(
            F.isnotnull(typed_columns[name]), F.col(typed_columns[name])["value"]
        )
        return typed_value.otherwise(entity.cleaned[name]).alias(name)

    # Predicate pushdown inlines a projected expression into every filter that uses it, reparsing
    # each amount and timestamp. Filters are not pushed past a generator, so explode prevents that.
    cleaned_struct = F.struct(*map(clean_column, raw_columns))
    select_exprs = [
        f"_clean.`{name}`" if name in raw_columns else f"`{name}`"
        for name in df.columns
    ]
    cleaned_df = df.withColumn("_clean", F.explode(F.array(cleaned_struct))).selectExpr(
        *select_exprs
    )
    return cleaned_df.drop(*typed_columns.values()).withColumn(
        REJECT_REASON, entity.first_failure
    )
