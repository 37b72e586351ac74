"""Sales reports for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.merge import null_safe_equal
from tillhouse.operators.ranking import RANK, top_n
from tillhouse.operators.skew import fits_broadcast, lookup
from tillhouse.reports.measures import (
    Period,
    order_by_revenue_desc,
    order_totals,
    order_year,
    filter_finite_amounts,
    rollup_totals,
    totals_by,
)
from tillhouse.sources.frames import is_large, estimate_task_count
from tillhouse.sources.scratch import materialize

CUBE_ATTRIBUTES = ("order_year", "store_province", "product_category", "sales_channel")
# A narrow row expanded into all 16 grouping sets is about the size of this many full order rows.
_CUBE_EXPANSION_FACTOR = 6


def by_province(
    sales: DataFrame, dimension: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Aggregate sales by customer province, or by store province with ``key="store_id"``.

    Orders with a null province form their own group, so the revenue shares sum to one.
    """
    customer_totals = totals_by(sales, *dict.fromkeys(["customer_id", key]))
    dimension = dimension.select(key, "province")
    # After aggregation, customer_id is unique, but a store still has one row per buyer.
    by_customer = key == "customer_id"
    joined = (
        customer_totals.join(dimension, key, "left")
        if by_customer
        else lookup(customer_totals, dimension, key)
    )
    buyer_count = F.count("*") if by_customer else F.count_distinct("customer_id")
    province_totals = materialize(
        joined.groupBy("province").agg(*rollup_totals(), buyer_count.alias("buyers"))
    )
    revenue_share = F.col("revenue") / province_totals.agg(F.sum("revenue")).scalar()
    return province_totals.select(
        "province",
        "order_count",
        "buyers",
        "revenue",
        revenue_share.alias("revenue_share"),
    )


def top_customers(sales: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` customers by revenue, including IDs missing from the dimension."""
    dimension = customers.select(
        "customer_id", "full_name", "province", "is_loyalty_member"
    )
    return _top_n_by_revenue(sales, dimension, "customer_id", n)


def top_stores(sales: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stores by revenue, including IDs missing from the dimension."""
    dimension = stores.select("store_id", "store_name", "store_type", "province")
    return _top_n_by_revenue(sales, dimension, "store_id", n)


def by_year(sales: DataFrame) -> DataFrame:
    """Return yearly totals, with the revenue ratio to the prior calendar year if it has orders."""
    # An unpartitioned window is safe here: there is one row per year, and years end at 9999.
    prior_year_window = Window.orderBy("order_year").rangeBetween(-1, -1)
    revenue = F.col("revenue")
    return totals_by(sales, order_year()).withColumns(
        {
            "average_order": revenue / F.col("order_count"),
            "ratio_to_prior_year": revenue / F.sum(revenue).over(prior_year_window),
        }
    )


def top_products_by_category(
    sales: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products per year and category, with their share of category revenue."""
    group_keys = ["order_year", "product_category"]
    dimension = products.select("product_id", "product_name", "product_category")
    product_totals = materialize(
        totals_by(sales, order_year(), "product_id").join(
            dimension, "product_id", "left"
        )
    )
    category_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_n(
        product_totals, n, *order_by_revenue_desc("product_id"), per=group_keys
    )
    return (
        top_products.alias("best")
        .join(
            category_totals.alias("category"),
            null_safe_equal(group_keys, "best", "category"),
        )
        .select(
            *[f"best.{name}" for name in group_keys],
            RANK,
            "product_id",
            "product_name",
            "order_count",
            "revenue",
            (F.col("revenue") / F.col("category_revenue")).alias("category_share"),
        )
    )


def store_monthly_trend(
    sales: DataFrame, stores: DataFrame, period: Period
) -> DataFrame:
    """Return sales for every store and month in the period, with YTD and prior-year revenue."""
    months = F.explode(period.months_from(period.first_month())).alias("month_start")
    monthly_totals = totals_by(
        sales.filter(period.holds(F.col("order_timestamp"))),
        "store_id",
        truncate_to_month("order_timestamp").alias("month_start"),
    )
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    ytd_window = Window.partitionBy("store_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        stores.select("store_id", months)
        .join(monthly_totals, ["store_id", "month_start"], "left")
        .fillna({"order_count": 0, "revenue": 0.0})
        .withColumn("prior_year_revenue", F.lag("revenue", 12).over(store_window))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .select(*monthly_totals.columns, "year_to_date", "prior_year_revenue")
    )


def cube(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals and exact buyer counts for every grouping set of ``CUBE_ATTRIBUTES``.

    ``rolled_up`` is the grouping ID: one bit is set for each rolled-up attribute, and the first
    attribute is the most significant bit.

    ``DataFrame.cube`` with a distinct count would shuffle 16 copies of each buyer's rows. Instead,
    the finest-grain aggregates are partitioned by customer, then expanded and deduplicated within
    each partition, so only the totals are shuffled afterwards. Skew is bounded because no buyer
    has more cells than the cube itself, and the partition count scales with the input size so
    that the expanded rows need not spill.
    """
    orders = filter_finite_amounts(sales)
    provinces = stores.select("store_id", F.col("province").alias("store_province"))
    categories = products.select("product_id", "product_category")
    enriched = lookup(
        lookup(orders, provinces, "store_id"),
        categories,
        "product_id",
        keys_from=orders,
    )
    base_totals = enriched.groupBy(
        order_year(), *CUBE_ATTRIBUTES[1:], "customer_id"
    ).agg(*order_totals())

    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_ATTRIBUTES) - 1)))
    masked_attributes = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_ATTRIBUTES))
    }
    partition_args = (
        [estimate_task_count(orders, _CUBE_EXPANSION_FACTOR)]
        if is_large(orders)
        else []
    )
    return (
        base_totals.repartition(*partition_args, "customer_id")
        .withColumn("rolled_up", grouping_ids)
        .withColumns(masked_attributes)
        .groupBy("rolled_up", *CUBE_ATTRIBUTES, "customer_id")
        .agg(*rollup_totals())
        .groupBy("rolled_up", *CUBE_ATTRIBUTES)
        .agg(*rollup_totals(), F.count("*").alias("buyers"))
        .select("rolled_up", *CUBE_ATTRIBUTES, "order_count", "buyers", "revenue")
    )


def _top_n_by_revenue(
    sales: DataFrame, dimension: DataFrame, key: str, n: int
) -> DataFrame:
    ranked = top_n(totals_by(sales, key), n, *order_by_revenue_desc(key))
    if not fits_broadcast(dimension):
        # Semi-join to the top keys first to avoid shuffling the whole dimension.
        ranked = materialize(ranked)
        dimension = lookup(dimension, ranked, key, how="left_semi")
    enriched = ranked.join(dimension, key, "left")
    return enriched.select(RANK, *dimension.columns, "order_count", "revenue")
