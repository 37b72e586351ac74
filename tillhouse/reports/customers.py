"""Customer reports: profiles, RFM scores and cohort retention."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents
from tillhouse.functions.times import truncate_to_month, calendar_months_between
from tillhouse.operators.ranking import build_histogram, values_at_ranks
from tillhouse.operators.skew import lookup
from tillhouse.reports.measures import (
    most_frequent,
    order_totals,
    filter_orders_before,
    filter_finite_amounts,
    totals_by,
)
from tillhouse.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5


def build_customer_profiles(
    customers_df: DataFrame, sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build one wide row per known customer: spend, stores visited, top channel and category.

    Grouping sets pre-aggregate orders by customer and store, channel or category in one pass.
    This reduces even high-volume customers to a few rows before the per-customer aggregation.
    """
    orders_df = lookup(
        filter_finite_amounts(sales_df),
        products_df.select("product_id", "product_category"),
        "product_id",
    )
    dimensions = ["store_id", "sales_channel", "product_category"]
    subtotals_df = orders_df.groupingSets(
        [["customer_id", dimension] for dimension in dimensions],
        "customer_id",
        *dimensions,
    ).agg(
        *order_totals(),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )
    # Every order has a store, so the store grouping set counts each order exactly once.
    is_store_subtotal = F.isnotnull("store_id")
    order_count = F.col("order_count")
    customer_metrics_df = subtotals_df.groupBy("customer_id").agg(
        F.sum(F.when(is_store_subtotal, order_count)).alias("order_count"),
        F.sum(F.when(is_store_subtotal, F.col("revenue"))).alias("revenue"),
        F.count("store_id").alias("stores_visited"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        most_frequent(F.col("sales_channel"), order_count).alias("top_channel"),
        most_frequent(F.col("product_category"), order_count).alias("top_category"),
    )
    return (
        customers_df.select("customer_id", "full_name", "province", "is_loyalty_member")
        .join(customer_metrics_df, "customer_id", "left")
        .fillna({"order_count": 0, "revenue": 0.0, "stores_visited": 0})
    )


def compute_rfm_measures(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer from orders before ``as_of``."""
    recency = F.datediff(F.lit(as_of), F.to_date(F.max("order_timestamp")))
    return (
        filter_orders_before(filter_finite_amounts(sales_df), as_of)
        .groupBy("customer_id")
        .agg(recency.alias("recency_days"), *order_totals())
    )


def compute_rfm_scores(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value.

    A score is 1 plus the number of quintile boundaries the buyer strictly exceeds. This needs
    only four exact order statistics per measure and avoids a global sort of the buyers.
    """
    rfm_df = materialize(compute_rfm_measures(sales_df, as_of))
    measures = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("order_count").cast("double"),
        "monetary_score": round_to_cents("revenue"),
    }
    unpivoted_df = rfm_df.unpivot(
        [],
        [measure.alias(score_name) for score_name, measure in measures.items()],
        "score",
        "merit",
    )
    boundary_ranks = {
        f"step_{step}": partial(_quantile_boundary_rank, step)
        for step in range(1, NUM_SCORE_BUCKETS)
    }
    boundaries_df = values_at_ranks(
        build_histogram(unpivoted_df, ["score"], "merit"),
        ["score"],
        "merit",
        **boundary_ranks,
    )
    thresholds = {
        score_name: values for score_name, *values in boundaries_df.take(len(measures))
    }
    return rfm_df.withColumns(
        {
            score_name: sum(
                (
                    (measure > threshold).cast("int")
                    for threshold in thresholds.get(score_name, ())
                ),
                F.lit(1),
            )
            for score_name, measure in measures.items()
        }
    )


def cohort_retention(customers_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue per month for each registration cohort."""
    cohorts_df = customers_df.select(
        "customer_id", truncate_to_month("registration_date").alias("cohort_month")
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        totals_by(
            sales_df,
            "customer_id",
            truncate_to_month("order_timestamp").alias("order_month"),
        )
        .join(cohorts_df, "customer_id")
        .withColumn(
            "months_since",
            calendar_months_between(F.col("cohort_month"), F.col("order_month")),
        )
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .join(cohort_sizes_df, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def _quantile_boundary_rank(step: int, size: Column) -> Column:
    return F.ceil(size * step / NUM_SCORE_BUCKETS)
