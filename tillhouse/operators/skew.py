"""Skew-aware joins for data in which one key, such as the walk-in account, has most of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.operators.merge import null_safe_equal
from tillhouse.sources.frames import (
    estimate_plan_bytes,
    is_large,
    create_local_df,
    estimate_task_count,
)
from tillhouse.sources.scratch import materialize

SALT_BUCKETS = "_pieces"

# Salt buckets per evenly sized shuffle partition. A key larger than one bucket is hot.
_SALT_BUCKETS_PER_PARTITION = 4
# Approximate number of rows to sample from the smallest key that could be hot.
_TARGET_SAMPLE_ROWS = 200


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too large for one task, with the number of salt buckets for each."""

    keys: Sequence[str]
    table: DataFrame
    total_pieces: int

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count as ``_pieces``, which is null for keys that are not hot."""
        hot_keys_df = F.broadcast(self.table).alias("hot")
        marked_df = df.alias("row").join(
            hot_keys_df, null_safe_equal(self.keys, "row", "hot"), "left"
        )
        return marked_df.select("row.*", SALT_BUCKETS)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns in one pass. Return None if there are none.

    The estimate only affects how work is partitioned; every row is processed either way. At most
    four keys per shuffle partition can be hot regardless of data size, so they are safe to
    collect and broadcast.
    """
    spark = df.sparkSession
    max_buckets = _SALT_BUCKETS_PER_PARTITION * settings.get_shuffle_partitions(spark)
    min_hot_rows = settings.get_hot_key_rows(spark)
    min_sample_rows = min(min_hot_rows, _TARGET_SAMPLE_ROWS)
    counts_df = (
        df.select(*keys)
        .sample(min_sample_rows / min_hot_rows, seed=0)
        .groupBy(*keys)
        .count()
    )
    bucket_size = F.greatest(
        counts_df.agg(F.sum("count")).scalar() / max_buckets, F.lit(min_sample_rows)
    )
    buckets_df = counts_df.select(
        *keys, F.ceil(F.col("count") / bucket_size).alias(SALT_BUCKETS)
    )
    hot_keys = buckets_df.filter(F.col(SALT_BUCKETS) > 1).collect()
    if not hot_keys:
        return None
    return HotKeys(
        keys,
        create_local_df(spark, buckets_df.schema, hot_keys),
        sum(row[SALT_BUCKETS] for row in hot_keys),
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    growth_factor: int = 1,
) -> DataFrame:
    """Apply a per-key aggregation or ranking to data in which most keys have few rows.

    Spark's map-side reduction would buffer each task's whole input split while removing few rows.
    A large input is therefore repartitioned first, with a task count based on its size. Only hot
    keys, detected in a pass over the key columns, are still reduced map-side.
    """
    if not is_large(df):
        return transform(df)
    num_tasks = estimate_task_count(df, growth_factor)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return transform(df.repartition(num_tasks, *keys))
    marked_df = hot_keys.mark(df)
    is_hot = F.isnotnull(SALT_BUCKETS)
    non_hot_df = (
        marked_df.filter(~is_hot).drop(SALT_BUCKETS).repartition(num_tasks, *keys)
    )
    return transform(non_hot_df).unionByName(
        transform(marked_df.filter(is_hot).drop(SALT_BUCKETS))
    )


def salt(num_buckets: Column) -> Column:
    """Return a row's salt bucket, derived from its input partition ID.

    Unlike a row hash, this spreads exact duplicates across buckets. Unlike a random salt, it is
    deterministic when a task is retried, regardless of row order.
    """
    return F.pmod(F.spark_partition_id(), num_buckets)


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_plan_bytes(table) <= settings.get_broadcast_threshold(
        table.sparkSession
    )


def stored_for_lookups(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if a lookup would have to scan it for hot keys."""
    return df if all(map(fits_broadcast, tables)) else materialize(df)


def lookup(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per join key.

    The table is broadcast if it is within Spark's broadcast threshold. Otherwise both sides are
    shuffled, with hot keys salted and their table rows replicated for every salt. When chaining
    lookups, pass the DataFrame from before any join as ``keys_from``, so keys are cheap to count.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return unmatched copies of the table's rows"
        )
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, keys)
    if hot_keys is None:
        return df.join(table, list(keys), how)
    num_buckets = F.coalesce(SALT_BUCKETS, F.lit(1))
    salted_df = hot_keys.mark(df).withColumn("_salt", salt(num_buckets))
    replicated_df = hot_keys.mark(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop(SALT_BUCKETS)
        .join(replicated_df.drop(SALT_BUCKETS), [*keys, "_salt"], how)
        .drop("_salt")
    )
