"""SCD Type 2 dimension history and point-in-time joins for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, PRODUCTS, INGESTION_TIME_COL, Entity
from tillhouse.lake import Lake
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.ordered import (
    previous_non_null,
    next_value,
    preceding_sum,
    with_running_aggregates,
)
from tillhouse.operators.skew import stored_for_lookups
from tillhouse.operators.validation import get_valid_versions
from tillhouse.plans.gold.dimensions import Dimension
from tillhouse.sources.scratch import materialize, materialize_all


def build_validity_periods(versions_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per period in which a key's attributes were unchanged (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current period.
    """
    state = F.struct(*entity.attributes)
    lagged_df = with_running_aggregates(
        versions_df,
        entity.keys,
        [INGESTION_TIME_COL],
        earlier_state=previous_non_null(state),
    )
    changes_df = lagged_df.filter(~state.eqNullSafe(F.col("earlier_state"))).drop(
        "earlier_state"
    )
    periods_df = with_running_aggregates(
        changes_df,
        entity.keys,
        [INGESTION_TIME_COL],
        keys_from=versions_df,
        earlier_periods=preceding_sum(F.lit(1)),
        valid_to=next_value(F.col(INGESTION_TIME_COL)),
    )
    return periods_df.select(
        *entity.cleaned,
        (F.col("earlier_periods") + 1).cast("int").alias("version_no"),
        F.col(INGESTION_TIME_COL).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def build_history(lake: Lake, dimension: Dimension, bronze_df: DataFrame) -> DataFrame:
    """Rebuild a dimension's history table from all valid versions, and return it."""
    versions_df = materialize(get_valid_versions(bronze_df, dimension.entity))
    table = lake.snapshot("gold", f"dim_{dimension.name}_history")
    return table.overwrite(build_validity_periods(versions_df, dimension.entity))


def point_in_time_sales(
    sales_df: DataFrame, bronze_customers_df: DataFrame, bronze_products_df: DataFrame
) -> DataFrame:
    """Enrich each order with the customer's province and the list price as of the order time."""
    provinces_df, prices_df = materialize_all(
        get_valid_versions(bronze_customers_df, CUSTOMERS).select(
            "customer_id",
            "province",
            F.col(INGESTION_TIME_COL).alias("customer_version_at"),
        ),
        get_valid_versions(bronze_products_df, PRODUCTS).select(
            "product_id",
            "unit_price",
            F.col(INGESTION_TIME_COL).alias("product_version_at"),
        ),
    )
    order_time_col = "order_timestamp"
    orders_df = sales_df.select(
        "order_id", "customer_id", "product_id", order_time_col, "order_amount"
    )
    orders_df = stored_for_lookups(orders_df, provinces_df, prices_df)
    with_province_df = as_of_join(
        orders_df, provinces_df, ["customer_id"], order_time_col, "customer_version_at"
    )
    return as_of_join(
        with_province_df,
        prices_df,
        ["product_id"],
        order_time_col,
        "product_version_at",
        orders_df,
    )
