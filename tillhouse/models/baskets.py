"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.skew import lookup
from tillhouse.sources.scratch import materialize

# Each order covers one product; orders from the same checkout share these key columns.
CHECKOUT_KEYS = ("customer_id", "store_id", "order_timestamp")


def find_frequent_itemsets(
    sales: DataFrame, min_checkouts: int = 5, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two or more products that occur in at least ``min_checkouts`` checkouts.

    ``lift`` is the ratio of an itemset's observed support to that expected under independence.
    """
    itemsets = materialize(
        frequent_sets(sales, CHECKOUT_KEYS, "product_id", min_checkouts, max_size)
    )
    set_size = F.size("items")
    total_checkouts = itemsets.filter(set_size == 0).agg(F.max("baskets")).scalar()
    item_counts = itemsets.filter(set_size == 1).select(
        F.get("items", 0).alias("member"), F.col("baskets").alias("member_checkouts")
    )
    exploded_itemsets = itemsets.filter(set_size > 1).withColumn(
        "member", F.explode("items")
    )
    return (
        lookup(exploded_itemsets, item_counts, "member")
        .withColumn("member_share", F.col("member_checkouts") / total_checkouts)
        .groupBy("items", "baskets")
        .agg(F.product("member_share").alias("expected_share"))
        .select(
            *[
                F.get("items", index).alias(f"product_{index + 1}")
                for index in range(max_size)
            ],
            set_size.alias("set_size"),
            F.col("baskets").alias("checkouts"),
            (F.col("baskets") / total_checkouts / F.col("expected_share")).alias(
                "lift"
            ),
        )
    )
