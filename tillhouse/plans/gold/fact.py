"""The sales fact table and its referential integrity checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES
from tillhouse.functions.numbers import finite_sum
from tillhouse.lake import Lake
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.operators.skew import fits_broadcast, lookup
from tillhouse.operators.validation import REJECT_REASON, validate_latest_versions
from tillhouse.operators.watermarks import filter_by_watermark
from tillhouse.plans.gold.dimensions import DIMENSIONS, Dimension
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import Snapshot

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "order_timestamp",
    "order_amount",
)
# Included in the fact table when present in the silver table.
OPTIONAL_COLUMNS = ("channel_type",)


def fact_table(lake: Lake) -> Snapshot:
    return lake.snapshot("gold", "fact_sales")


def build_fact(lake: Lake) -> DataFrame:
    """Rebuild the gold fact table from silver orders, then overwrite and return its snapshot.

    Every order is kept. The gold table's ``has_customer``, ``has_product`` and ``has_store`` flags
    show whether each dimension contains the order's key. Fails if the silver table is missing.
    """
    orders_df = lake.silver(SALES).as_stored().read()
    columns = [
        *FACT_COLUMNS,
        *(name for name in OPTIONAL_COLUMNS if name in orders_df.columns),
    ]
    orders_df = orders_df.select(*columns)
    dimension_dfs = {
        dimension: _read_dimension_keys(lake, dimension) for dimension in DIMENSIONS
    }
    broadcast_dims = {
        dimension: df for dimension, df in dimension_dfs.items() if fits_broadcast(df)
    }
    large_dims = [
        dimension for dimension in DIMENSIONS if dimension not in broadcast_dims
    ]
    with spooled(find_unmatched_ids(lake, orders_df, large_dims)) as unmatched_df:
        fact_df = fact_table(lake).overwrite(
            with_match_flags(orders_df, unmatched_df, broadcast_dims)
        )
    return lake.snapshot("reporting", "fact_sales").overwrite(fact_df.select(*columns))


def _read_dimension_keys(lake: Lake, dimension: Dimension) -> DataFrame:
    table = dimension.table(lake)
    table.create_if_missing()
    return table.read()


def find_unmatched_ids(
    lake: Lake, orders_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each referenced ``id`` missing from its ``dimension``, shuffling only distinct IDs."""
    if not dimensions:
        return create_empty_df(lake.spark, {"dimension": "string", "id": "string"})
    key_dfs = [
        _read_dimension_keys(lake, d).select(F.lit(d.name), d.key) for d in dimensions
    ]
    foreign_keys = [
        F.col(dimension.key).alias(dimension.name) for dimension in dimensions
    ]
    referenced_df = orders_df.unpivot([], foreign_keys, "dimension", "id").distinct()
    return referenced_df.join(
        reduce(DataFrame.union, key_dfs).toDF(*referenced_df.columns),
        referenced_df.columns,
        "left_anti",
    )


def with_match_flags(
    orders_df: DataFrame,
    unmatched_df: DataFrame,
    broadcast_dims: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Add a flag per dimension indicating whether it contains the order's key.

    For large dimensions, orders are joined to the unmatched IDs, which usually fit in a broadcast.
    If they do not, only orders that may reference one are shuffled. The ``broadcast_dims`` are
    joined directly, since even a small dimension can be missing any number of IDs.
    """
    broadcast_dims = broadcast_dims or {}
    unmatched_by_dim = {
        dimension: unmatched_df.filter(F.col("dimension") == dimension.name).toDF(
            "missed", dimension.key
        )
        for dimension in DIMENSIONS
        if dimension not in broadcast_dims
    }
    if not unmatched_by_dim or fits_broadcast(unmatched_df):
        fact_df = _join_match_flags(orders_df, unmatched_by_dim, orders_df)
    else:
        candidate_dfs, matched_df = [], orders_df
        for dimension, ids_df in unmatched_by_dim.items():
            candidate_df, matched_df = split_by_bloom_filter(
                matched_df, ids_df, dimension.key
            )
            candidate_dfs.append(candidate_df)
        fact_df = _join_match_flags(
            reduce(DataFrame.unionByName, candidate_dfs), unmatched_by_dim, orders_df
        )
        fact_df = fact_df.unionByName(
            matched_df.withColumns(
                {_flag_column_name(d): F.lit(True) for d in unmatched_by_dim}
            )
        )
    for dimension, dimension_df in broadcast_dims.items():
        ids_df = dimension_df.select(
            dimension.key, F.lit(True).alias("found")
        ).distinct()
        flag = (F.isnotnull("found") | F.isnull(dimension.key)).alias(
            _flag_column_name(dimension)
        )
        fact_df = fact_df.join(F.broadcast(ids_df), dimension.key, "left").select(
            *fact_df.columns, flag
        )
    return fact_df.select(*orders_df.columns, *map(_flag_column_name, DIMENSIONS))


def _join_match_flags(
    orders_df: DataFrame,
    unmatched_by_dim: Mapping[Dimension, DataFrame],
    keys_from: DataFrame,
) -> DataFrame:
    for dimension, ids_df in unmatched_by_dim.items():
        joined_df = lookup(orders_df, ids_df, dimension.key, keys_from=keys_from)
        orders_df = joined_df.select(
            *orders_df.columns, F.isnull("missed").alias(_flag_column_name(dimension))
        )
    return orders_df


def _flag_column_name(dimension: Dimension) -> str:
    return f"has_{dimension.name}"


def find_orphan_keys(
    sales_df: DataFrame, bronze_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the foreign keys missing from a dimension, with cause ``rejected`` or ``unknown``.

    Orders are aggregated to one row per ID, for all dimensions in one pass, before any join.
    """
    references_df = sales_df.unpivot(
        ["order_amount", "order_timestamp"],
        [F.col(dimension.key).alias(dimension.name) for dimension in bronze_dfs],
        "dimension",
        "missing_id",
    )
    order_stats_df = references_df.groupBy("dimension", "missing_id").agg(
        F.count("*").alias("order_count"),
        finite_sum(F.col("order_amount")).alias("revenue"),
        F.min("order_timestamp").alias("first_order_at"),
    )
    status_dfs = [
        validate_latest_versions(
            filter_by_watermark(bronze_df), dimension.entity
        ).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("missing_id"),
            F.when(F.isnull(REJECT_REASON), "present")
            .otherwise("rejected")
            .alias("cause"),
        )
        for dimension, bronze_df in bronze_dfs.items()
    ]
    return (
        order_stats_df.join(
            reduce(DataFrame.unionByName, status_dfs),
            ["dimension", "missing_id"],
            "left",
        )
        .fillna({"cause": "unknown"})
        .filter(F.col("cause") != "present")
        .select(
            "dimension",
            "missing_id",
            "cause",
            "order_count",
            "revenue",
            "first_order_at",
        )
    )
