"""Top-N ranking and exact order statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import (
    preceding_sum,
    total_sum,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize

RANK = "rank_no"
FREQUENCY = "frequency"


def top_n(
    df: DataFrame, n: int, *order_by: Column | str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with their rank in ``rank_no``.

    ``order_by`` must define a total order. Each task keeps only its local top ``n`` before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.select(rank.alias(RANK), "*").filter(F.col(RANK) <= n)


def build_histogram(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct values with their ``frequency``, materialized for reuse."""
    return materialize(
        df.groupBy(*group_cols, value).agg(F.count("*").alias(FREQUENCY))
    )


def values_at_ranks(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Compute exact order statistics from a histogram: one row per group, one column per named rank.

    Each rank is 1-based and given as a function of the group size. Unlike Spark's ``percentile``,
    this never holds all of a group's values in a single task's memory.
    """
    frequency = F.col(FREQUENCY)
    preceding_count = F.col("_below")
    cumulative_df = with_running_aggregates(
        histogram_df,
        group_cols,
        [value],
        _below=preceding_sum(frequency),
        _size=total_sum(frequency),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(preceding_count + 1, preceding_count + frequency),
                F.col(value),
            )
        )

    return cumulative_df.groupBy(*group_cols).agg(
        *[
            value_at_rank(rank_fn(F.col("_size"))).alias(name)
            for name, rank_fn in rank_fns.items()
        ]
    )
