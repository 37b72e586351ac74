"""Deduplicate records to the latest version of each business key.

Versions are ordered by ingestion time. Ties go to the greatest raw row, compared column by column
with nulls lowest, so the result never depends on row order, partitioning or retries.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.operators.skew import apply_per_key

RAW_VERSION = "raw_version"
COPIES = "copies"


def version_order_columns(entity: Entity, columns: Collection[str] = ()) -> list[str]:
    """Return the raw columns used to order versions, most significant first.

    Typed columns present in ``columns`` precede their string form, so that 10 ranks above 9.
    """
    order_columns = [INGESTION_TIME_COL]
    for field in entity.fields:
        order_columns += (
            [field.typed_column, field.name]
            if field.typed_column in columns
            else [field.name]
        )
    return order_columns


def raw_version(entity: Entity) -> Column:
    """Return the raw row as a struct that sorts in version order."""
    return F.struct(*version_order_columns(entity))


def raw_version_type(entity: Entity) -> str:
    fields = ", ".join(
        f"`{name}`: {entity.raw_schema[name]}" for name in version_order_columns(entity)
    )
    return f"struct<{fields}>"


def cleaned_key_columns(entity: Entity) -> list[Column]:
    return [entity.cleaned[key] for key in entity.keys]


def reported_key(entity: Entity) -> list[Column]:
    """Return the cleaned key as the two columns shared by cross-source reports."""
    record_key, *other_keys = cleaned_key_columns(entity)
    (store_key,) = other_keys or [F.lit(None).cast("string")]
    return [record_key.alias("record_key"), store_key.alias("store_key")]


def latest_versions(rows: DataFrame, entity: Entity, *per: Column | str) -> DataFrame:
    """Return the latest row for each key, or for each key and ``per`` value, such as a date.

    Keys are cleaned before comparison and returned cleaned; other columns stay raw. Null keys
    form one group. For hot keys the rank filter is also applied before the shuffle, so even a
    key with most of the rows shuffles only one row per task.
    """
    key_aliases = {key: f"_clean_{key}" for key in entity.keys}
    partition_columns = {
        alias: entity.cleaned[key] for key, alias in key_aliases.items()
    }
    partition_columns |= {
        f"_per_{i}": F.col(col) if isinstance(col, str) else col
        for i, col in enumerate(per)
    }
    version_window = Window.partitionBy(*partition_columns).orderBy(
        *[
            F.desc_nulls_last(name)
            for name in version_order_columns(entity, rows.columns)
        ]
    )

    def keep_latest(versions_df: DataFrame) -> DataFrame:
        return versions_df.withColumn(
            "_rank", F.row_number().over(version_window)
        ).filter("_rank = 1")

    latest_df = apply_per_key(
        rows.withColumns(partition_columns), list(partition_columns), keep_latest
    )
    return latest_df.selectExpr(
        *[f"`{key_aliases.get(name, name)}` AS `{name}`" for name in rows.columns]
    )


def counted_latest_versions(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest raw row for each key, with its group's row count in ``copies``.

    A row with no ingestion time is grouped only with its exact duplicates. As with the rank
    filter, hot keys are partially aggregated before the shuffle.
    """
    version = F.struct(*version_order_columns(entity, rows.columns))
    key_columns = {f"_clean_{key}": entity.cleaned[key] for key in entity.keys}

    def aggregate_latest(versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy(
                *key_columns,
                F.when(F.isnull(INGESTION_TIME_COL), version).alias("_unstamped"),
            )
            .agg(F.max(version).alias("_latest"), F.count("*").alias(COPIES))
            .select("_latest.*", COPIES)
        )

    return apply_per_key(
        rows.withColumns(key_columns), list(key_columns), aggregate_latest
    )
