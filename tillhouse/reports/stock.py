"""Stock reports. ``inventory`` is the silver table; ``history`` holds all its valid versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INVENTORY, INGESTION_TIME_COL
from tillhouse.functions.times import timestamp_literal, truncate_to_month
from tillhouse.operators.ordered import previous_non_null, with_running_aggregates
from tillhouse.operators.skew import lookup
from tillhouse.reports.measures import Period
from tillhouse.sources.scratch import materialize

INVENTORY_KEYS = list(INVENTORY.keys)
QUANTITY = "available_quantity"

# Default lookback window, in days, for a product's sales velocity.
RECENT_DAYS = 90


def value_by_store(
    inventory: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Value stock at list price per store and category, reporting unpriced units separately."""
    quantity = F.col(QUANTITY)
    price = F.col("unit_price")
    totals = (
        lookup(
            inventory,
            products.select("product_id", "product_category", price),
            "product_id",
        )
        .groupBy("store_id", "product_category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(quantity == 0).alias("out_of_stock"),
            F.sum(quantity).alias("units"),
            F.sum(F.when(price.isNull(), quantity).otherwise(0)).alias(
                "unpriced_units"
            ),
            F.coalesce(F.sum(quantity * price), F.lit(0.0)).alias("stock_value"),
        )
    )
    return totals.join(
        stores.select("store_id", "store_name"), "store_id", "left"
    ).select(*totals.columns[:2], "store_name", *totals.columns[2:])


def days_of_cover(
    inventory: DataFrame, sales: DataFrame, lookback: Period
) -> DataFrame:
    """Compute days of cover per product at its recent sales velocity, assuming one unit per order.

    ``uncovered_stores`` counts stores that sold the product in the lookback period and have none
    in stock now.
    """
    on_hand = inventory.select(
        *INVENTORY_KEYS, F.col(QUANTITY).alias("units"), F.lit(0).alias("orders")
    )
    recent_sales = sales.filter(lookback.holds(F.col("order_timestamp"))).select(
        *INVENTORY_KEYS, F.lit(0).alias("units"), F.lit(1).alias("orders")
    )
    total_units = F.sum("units")
    total_orders = F.sum("orders")
    return (
        on_hand.unionByName(recent_sales)
        .groupBy(*INVENTORY_KEYS)
        .agg(total_units.alias("units"), total_orders.alias("orders"))
        .groupBy("product_id")
        .agg(
            total_units.alias("units_on_hand"),
            total_orders.alias("recent_orders"),
            F.try_divide(total_units * lookback.days, total_orders).alias(
                "days_of_cover"
            ),
            F.count_if((F.col("orders") > 0) & (F.col("units") == 0)).alias(
                "uncovered_stores"
            ),
        )
    )


def stockout_periods(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Find stockout periods and count the orders placed during each.

    A period runs from a zero-quantity snapshot to the next positive one. Snapshots and orders are
    unioned into one timeline per product and store, which is split into segments at each positive
    snapshot. A segment contains at most one period, so no order is compared with multiple periods.
    """
    quantity = F.col(QUANTITY)
    event_time = F.col("at")
    snapshots = materialize(
        history.select(*INVENTORY_KEYS, F.col(INGESTION_TIME_COL).alias("at"), quantity)
    )
    stockout_keys = snapshots.filter(quantity == 0).select(*INVENTORY_KEYS).distinct()
    order_counts = (
        lookup(
            sales.select(*INVENTORY_KEYS, "order_timestamp"),
            stockout_keys,
            *INVENTORY_KEYS,
            how="left_semi"
        )
        .groupBy(*INVENTORY_KEYS, F.col("order_timestamp").alias("at"))
        .agg(F.count("*").alias("orders"))
    )
    timeline = snapshots.withColumn("orders", F.lit(0)).unionByName(
        materialize(order_counts), allowMissingColumns=True
    )
    # Snapshot rows have orders = 0, so they sort before order rows with the same timestamp.
    segments = with_running_aggregates(
        timeline,
        INVENTORY_KEYS,
        ["at", "orders"],
        last_stocked_at=previous_non_null(F.when(quantity > 0, event_time)),
        last_quantity=previous_non_null(quantity),
    )
    stockout_orders = F.when(F.col("last_quantity") == 0, F.col("orders")).otherwise(0)
    return (
        segments.filter((quantity == 0) | (F.col("last_quantity") == 0))
        .groupBy(*INVENTORY_KEYS, "last_stocked_at")
        .agg(
            F.min(event_time).alias("started_at"),
            F.min(F.when(quantity > 0, event_time)).alias("ended_at"),
            F.count_if(quantity == 0).alias("zero_counts"),
            F.sum(stockout_orders).alias("orders_during"),
        )
        .drop("last_stocked_at")
    )


def month_end_levels(history: DataFrame, period: Period) -> DataFrame:
    """Compute month-end stock per store, using each product's latest snapshot as of that month.

    To avoid exploding every product-store pair into every month, deltas are aggregated per store
    and month first, and only those sums are carried forward.
    """
    month = F.greatest(
        truncate_to_month(INGESTION_TIME_COL), period.first_month()
    ).alias("month")
    closing_levels = (
        history.filter(F.col(INGESTION_TIME_COL) < timestamp_literal(period.end))
        .groupBy(*INVENTORY_KEYS, month)
        .agg(F.max_by(QUANTITY, INGESTION_TIME_COL).alias("now"))
        .withColumn(
            "before",
            F.lag("now").over(Window.partitionBy(*INVENTORY_KEYS).orderBy("month")),
        )
    )
    current_quantity = F.col("now")
    previous_quantity = F.col("before")
    deltas = {
        "products": F.count_if(previous_quantity.isNull()),
        "out_of_stock": F.count_if(current_quantity == 0)
        - F.count_if(previous_quantity == 0),
        "units": F.sum(current_quantity - F.coalesce(previous_quantity, F.lit(0))),
    }
    return (
        closing_levels.groupBy("store_id", "month")
        .agg(*[delta.alias(name) for name, delta in deltas.items()])
        .withColumn("month_start", F.explode(period.months_from(F.col("month"))))
        .groupBy("store_id", "month_start")
        .agg(*[F.sum(name).alias(name) for name in deltas])
    )
