"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.measures import order_year, filter_finite_amounts

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def buyer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per store and year, to be persisted for reuse."""
    # Sketches ignore empty strings, which are valid IDs, so hash the ID to count them too.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION)
    return sales_df.groupBy("store_id", order_year()).agg(
        F.count("*").alias("order_count"), buyer_sketch.alias("sketch")
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per store and year, store, year and overall."""
    grain = F.lit(["store_year", "store", "year", "all"])[F.grouping_id().cast("int")]
    return (
        sketches_df.cube("store_id", "order_year")
        .agg(
            grain.alias("grain"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", "store_id", "order_year", "order_count", "buyers")
    )


def estimate_amount_quantiles(
    sales_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate order amount percentiles per year and channel, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("order_amount", probabilities, QUANTILE_ACCURACY)
    return (
        filter_finite_amounts(sales_df)
        .groupBy(order_year(), "sales_channel")
        .agg(F.count("*").alias("order_count"), quantiles.alias("amounts"))
        .select("*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts")))
        .withColumnsRenamed({"key": "pct", "value": "amount"})
        .select("order_year", "sales_channel", "pct", "order_count", "amount")
    )
