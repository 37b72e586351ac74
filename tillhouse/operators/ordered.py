"""Skew-aware running aggregates that avoid sorting a hot key in a single task.

A non-skewed key uses one window partition. A hot key is range-partitioned into slices by its sort
order. Each slice is a separate window partition, and a small window over one summary row per
slice carries the running values across slices.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.merge import null_safe_equal
from tillhouse.operators.skew import SALT_BUCKETS, find_hot_keys
from tillhouse.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed per slice of a partition and then combined."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _earlier(window)
        ),
        summarise=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> RunningAggregate:
    """Return an aggregate for the next row's value. ``value`` must not be null."""
    return RunningAggregate(
        value,
        over=lambda value, window: F.lead(value).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


def preceding_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding rows, which is zero for the first row."""
    return RunningAggregate(
        value,
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_earlier(window)), F.lit(0)
        ),
        summarise=lambda value, sort_key: F.sum(value),
        combine=operator.add,
    )


def total_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarise=lambda value, sort_key: F.sum(value),
        combine=lambda slice_total, key_total: key_total,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keys_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``keys`` and ordered by ``order_by``.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    ``keys_from`` is an optional materialized superset of ``df`` that is cheaper to scan for hot keys.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {
        name: agg.over(agg.value, key_window) for name, agg in aggregates.items()
    }
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, keys)
    if hot_keys is None:
        return df.withColumns(window_cols)

    marked_df = hot_keys.mark(df)
    non_skewed_df = marked_df.filter(F.isnull(SALT_BUCKETS)).drop(SALT_BUCKETS)
    # Spark resamples range boundaries on each evaluation, so materialize the slices for both reads.
    sliced_df = materialize(
        marked_df.filter(F.isnotnull(SALT_BUCKETS))
        .drop(SALT_BUCKETS)
        .repartitionByRange(hot_keys.total_pieces, *keys, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    return non_skewed_df.withColumns(window_cols).unionByName(
        _compute_across_slices(sliced_df, keys, order_by, aggregates)
    )


def _compute_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    summaries_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *[
            agg.summarise(agg.value, F.struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_values = F.struct(
        *[
            agg.over(F.col(name), cross_slice_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    carry_df = materialize(
        summaries_df.select(*keys, _SLICE, carry_values.alias("_carried"))
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    combined_cols = {
        name: agg.combine(agg.over(agg.value, slice_window), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        sliced_df.alias("row")
        .join(
            carry_df.alias("carry"),
            null_safe_equal([*keys, _SLICE], "row", "carry"),
            "left",
        )
        .select("row.*", "_carried")
        .withColumns(combined_cols)
        .drop(_SLICE, "_carried")
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
