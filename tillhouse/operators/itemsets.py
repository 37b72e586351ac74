"""Exact frequent itemset mining for itemsets of bounded size.

Small baskets have a bounded number of subsets, which are enumerated and counted in a single
aggregation. Large baskets are never collected into one row. They are mined level by level
(Apriori) with self-joins that extend only frequent itemsets and are tiled to spread the work
across the cluster. Candidates are counted as they are generated, and only frequent ones are
materialized.

A frequent itemset occurs in at least ``min_support_count`` baskets, so it is still found when up to
``min_support_count - 1`` baskets are excluded from candidate generation. The largest baskets, such
as a catch-all account's, are excluded this way. Each item instead carries a bitmask of the excluded
baskets that contain it, and the bitwise AND over an itemset's items gives those containing the set.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.operators.ranking import RANK, top_n
from tillhouse.operators.skew import lookup
from tillhouse.sources.frames import limit_task_size, is_large
from tillhouse.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 16
# Approximate number of a basket's itemsets on each side of one self-join tile.
TILE_SIZE = 128

_MAX_BITMASK_BASKETS = 63


def frequent_sets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support_count: int,
    max_size: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` as sorted ``items`` with a ``baskets`` count.

    The result includes the empty itemset, whose count is the total number of baskets. Input
    columns must not contain nulls.
    """
    basket_items_df = materialize(
        df.select(*basket_cols, F.col(item_col).alias("item"))
    )
    basket_sizes_df = basket_items_df.groupBy(*basket_cols).agg(
        F.count("*").alias("size")
    )
    with limit_task_size(basket_items_df):
        basket_count, max_basket_size, growth_factor = _compute_basket_stats(
            basket_sizes_df, max_size, max_small_basket_size
        )
    is_frequent = F.col("baskets") >= min_support_count
    with limit_task_size(basket_items_df, growth_factor):
        if max_basket_size <= max_small_basket_size:
            return materialize(
                _count_subsets(basket_items_df, basket_cols, max_size).filter(
                    is_frequent
                )
            )
        large_baskets_df = materialize(
            basket_sizes_df.filter(F.col("size") > max_small_basket_size)
        )
        frequent_dfs = _mine_itemsets_by_level(
            basket_items_df, large_baskets_df, basket_cols, min_support_count, max_size
        )
    empty_itemset_df = df.sparkSession.range(1).select(
        F.array().alias("items"), F.lit(basket_count).cast("bigint").alias("baskets")
    )
    return reduce(
        DataFrame.unionByName, frequent_dfs, empty_itemset_df.filter(is_frequent)
    )


def _compute_basket_stats(
    basket_sizes_df: DataFrame, max_size: int, max_small_basket_size: int
) -> tuple[int, int, int]:
    """Return the basket count, the largest basket size and the itemsets generated per input row."""
    size = F.col("size")
    subset_count = F.lit(1)
    combinations = F.lit(1)
    for k in range(max_size):
        combinations = combinations * (size - k) / (k + 1)
        subset_count += combinations
    itemset_count = F.when(size <= max_small_basket_size, subset_count).otherwise(size)
    stats_df = basket_sizes_df.agg(
        F.count("*"), F.max(size), F.sum(itemset_count) / F.sum(size)
    )
    basket_count, max_basket_size, growth_factor = stats_df.first()
    return basket_count, max_basket_size or 0, math.ceil(growth_factor or 1)


def _mine_itemsets_by_level(
    basket_items_df: DataFrame,
    large_baskets_df: DataFrame,
    basket_cols: Sequence[str],
    min_support_count: int,
    max_size: int,
) -> list[DataFrame]:
    """Return the materialized frequent itemsets of each size from 1, for input with large baskets."""
    small_items_df = lookup(
        basket_items_df, large_baskets_df, *basket_cols, how="left_anti"
    )
    small_counts_df = materialize(_count_subsets(small_items_df, basket_cols, max_size))
    large_items_df = lookup(
        basket_items_df, large_baskets_df, *basket_cols, how="inner"
    )
    bitmask_baskets_df = top_n(
        large_baskets_df,
        min(min_support_count - 1, _MAX_BITMASK_BASKETS),
        F.desc("size"),
        *basket_cols,
    )
    ranked_df = large_items_df.join(
        F.broadcast(bitmask_baskets_df.select(*basket_cols, RANK)),
        list(basket_cols),
        "left",
    )
    ranked_df = materialize(
        ranked_df.select(
            F.struct(*basket_cols).alias("basket"), "item", RANK
        ).distinct()
    )
    basket_bit = F.expr(f"shiftleft(1L, {RANK} - 1)")
    bitmasks_df = materialize(
        ranked_df.dropna().groupBy("item").agg(F.bit_or(basket_bit).alias("bits"))
    )

    # One row per large, non-bitmask basket and each candidate of the current size that it contains.
    candidates_df = ranked_df.filter(F.isnull(RANK)).select(
        "basket", F.array("item").alias("items")
    )
    frequent_dfs = []
    for size in range(1, max_size + 1):
        if size > 1:
            candidates_df = generate_candidates(
                materialize(
                    lookup(candidates_df, frequent_dfs[-1], "items", how="left_semi")
                ),
                size,
            )
        support_df = _sum_support_counts(
            small_counts_df.filter(F.size("items") == size),
            candidates_df,
            bitmasks_df,
            size,
        )
        frequent_dfs.append(
            materialize(support_df.filter(F.col("baskets") >= min_support_count))
        )
    return frequent_dfs


def generate_candidates(frequent_df: DataFrame, size: int) -> DataFrame:
    """Generate candidates per basket by merging frequent itemsets that differ only in the last item."""
    split_df = frequent_df.select(
        "basket",
        F.slice("items", 1, size - 2).alias("stem"),
        F.element_at("items", -1).alias("last"),
    )
    block_counts_df = split_df.groupBy("basket", "stem").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("blocks")
    )
    tiled_df = lookup(split_df, block_counts_df, "basket", "stem").select(
        *split_df.columns,
        F.pmod(F.xxhash64("last"), "blocks").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column"),
    )
    transposed_df = tiled_df.toDF("basket", "stem", "added", "column", "row")
    # An explicit partition count stops AQE from coalescing partitions based on their small input.
    num_partitions = settings.get_shuffle_partitions(frequent_df.sparkSession)
    tile_keys = ["basket", "stem", "row", "column"]
    return (
        tiled_df.repartition(num_partitions, *tile_keys)
        .join(transposed_df, tile_keys)
        .filter("last < added")
        .select("basket", F.concat("stem", F.array("last", "added")).alias("items"))
    )


def _count_subsets(
    basket_items_df: DataFrame, basket_cols: Sequence[str], max_size: int
) -> DataFrame:
    """Count the subsets of baskets that are known to be small."""
    # Each step selects an item after the previous one, or the null sentinel to end the subset.
    items_with_sentinel = F.array_append(
        F.sort_array(F.collect_set("item")), F.lit(None)
    )
    # By default, Spark would size these partitions by the input baskets, not the exploded subsets.
    partition_args = (
        [settings.get_shuffle_partitions(basket_items_df.sparkSession)]
        if is_large(basket_items_df)
        else []
    )
    grouped_baskets = basket_items_df.repartition(
        *partition_args, *basket_cols
    ).groupBy(*basket_cols)
    subsets_df = grouped_baskets.agg(items_with_sentinel.alias("rest")).select("rest")
    item_cols = [f"item_{i}" for i in range(max_size)]
    remaining_items = F.slice(
        "rest", F.least(F.col("position") + 2, F.size("rest")), F.size("rest")
    )
    for item_col in item_cols:
        exploded_df = subsets_df.select(
            "*", F.posexplode("rest").alias("position", item_col)
        )
        subsets_df = exploded_df.withColumn("rest", remaining_items).drop("position")
    return (
        subsets_df.groupBy(*item_cols)
        .agg(F.count("*").alias("baskets"))
        .select(F.array_compact(F.array(*item_cols)).alias("items"), "baskets")
    )


def _sum_support_counts(
    small_counts_df: DataFrame,
    candidates_df: DataFrame,
    bitmasks_df: DataFrame,
    size: int,
) -> DataFrame:
    """Sum each itemset's support across small, large and bitmask-encoded baskets."""
    item_cols = [f"item_{i}" for i in range(size)]
    partial_counts_df = small_counts_df.unionByName(
        candidates_df.select("items", F.lit(1).alias("baskets"))
    )
    flattened_df = partial_counts_df.withColumns(
        {name: F.col("items")[i] for i, name in enumerate(item_cols)}
    )
    itemsets_df = totals_df = flattened_df.groupBy(*item_cols).agg(
        F.sum("baskets").alias("baskets")
    )
    for item_col in item_cols:
        itemsets_df = lookup(
            itemsets_df,
            bitmasks_df.toDF(item_col, f"{item_col}_bits"),
            item_col,
            keys_from=totals_df,
        )
    common_bits = F.expr(" & ".join(f"{item_col}_bits" for item_col in item_cols))
    support_count = F.col("baskets") + F.coalesce(F.bit_count(common_bits), F.lit(0))
    return itemsets_df.select(
        F.array(*item_cols).alias("items"), support_count.alias("baskets")
    )
