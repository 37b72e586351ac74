"""Product recommendations based on the purchases of similar customers.

Label propagation over the customer-product graph groups customers with similar purchases into
clusters (the ``taste`` column). Each cluster ranks products by the share of its members who bought
them, smoothed towards the global share. No step needs a customer-product cross join or a pairwise
product comparison.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.models.storage import ModelArtifact
from tillhouse.operators.ordered import preceding_sum, with_running_aggregates
from tillhouse.operators.ranking import RANK, top_n
from tillhouse.operators.skew import lookup, apply_per_key
from tillhouse.sources.scratch import materialize, materialize_all

PURCHASE_KEYS = ["customer_id", "product_id"]

# Smoothing strength: the global popularity prior counts as this many cluster members.
PRIOR_MEMBERS = 20

# Sentinel label for the global ranking. Ids are trimmed, so it cannot collide with a real cluster.
_GLOBAL_CLUSTER = " "
_PAGE_SIZE = 64
# Approximate number of candidate and purchase rows processed per stored purchase.
_CANDIDATE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class RecommendationHits(ModelArtifact):
    """Number of customers who bought a recommended product in the holdout period."""

    model_hits: int
    baseline_hits: int

    table = "recommendation_quality"
    schema = {"model_hits": "bigint", "baseline_hits": "bigint"}


def recommend(
    lake: Lake, sales: DataFrame, cutoff: date, n: int = 5, iterations: int = 1
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, based on orders before the cutoff.

    Later orders are only used to count hits. The count is saved along with that of a popularity
    baseline, which recommends the products with the most buyers.
    """
    before_cutoff = F.col("order_timestamp") < timestamp_literal(cutoff)
    purchases = materialize(
        sales.groupBy(*PURCHASE_KEYS).agg(
            F.count_if(before_cutoff).alias("orders"),
            F.bool_or(~before_cutoff).alias("later"),
        )
    )
    history = purchases.filter("orders > 0").drop("later")
    candidates = materialize(_generate_candidates(history, n, iterations))

    def select_top_n(score_col: str) -> DataFrame:
        return top_n(
            candidates,
            n,
            F.desc_nulls_last(score_col),
            "product_id",
            per=["customer_id"],
        )

    def count_hits(score_col: str) -> int:
        hits = select_top_n(score_col).join(
            purchases.filter("later"), PURCHASE_KEYS, "left_semi"
        )
        return hits.select("customer_id").distinct().count()

    hit_counts = run_concurrently(
        lake.spark, partial(count_hits, "score"), partial(count_hits, "popularity")
    )
    RecommendationHits(*hit_counts).save(lake)
    return select_top_n("score").select("customer_id", RANK, "product_id", "score")


def _generate_candidates(history: DataFrame, n: int, iterations: int) -> DataFrame:
    """Return unpurchased candidates covering each customer's top ``n`` by score and by popularity.

    For a customer who bought ``k`` products, the top ``k + n`` entries of a ranked list are enough
    to find ``n`` unpurchased ones.
    """
    product_stats = materialize(
        history.groupBy("product_id").agg(
            F.count("*").alias("buyers"), F.sum("orders").alias("sold")
        )
    )
    members = _assign_taste_clusters(history, product_stats, iterations)
    ranked_lists, cluster_sizes = materialize_all(
        _build_ranked_lists(history, product_stats, members),
        members.groupBy("taste").count(),
    )
    candidates = _join_ranked_lists(
        lookup(members, cluster_sizes, "taste"), ranked_lists, n
    ).select(
        *PURCHASE_KEYS,
        "support",
        "count",
        (F.col("taste") == _GLOBAL_CLUSTER).alias("overall")
    )
    purchased = history.select(*PURCHASE_KEYS, F.lit(True).alias("owned"))

    def score_unpurchased(df: DataFrame) -> DataFrame:
        scored = df.groupBy(*PURCHASE_KEYS).agg(
            F.max(F.col("support") / (F.col("count") + PRIOR_MEMBERS)).alias("score"),
            F.max(F.when(F.col("overall"), F.col("support"))).alias("popularity"),
            F.max("owned").alias("owned"),
        )
        return scored.filter(F.isnull("owned")).drop("owned")

    # Co-locate each customer's candidates so the later top-N step shuffles only the top rows.
    combined = candidates.unionByName(purchased, allowMissingColumns=True)
    return apply_per_key(
        combined, ["customer_id"], score_unpurchased, _CANDIDATE_GROWTH_FACTOR
    )


def _join_ranked_lists(
    members: DataFrame, ranked_lists: DataFrame, n: int
) -> DataFrame:
    """Join each member to the top ``bought + n`` products of their cluster's list and the global list.

    Lists are grouped into pages so that the join moves one row per page instead of one per entry.
    """
    depth = F.col("bought") + n
    member_clusters = members.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER)))
    )
    page_numbers = F.sequence(F.lit(0), F.floor((depth - 1) / _PAGE_SIZE))
    page_requests = materialize(
        member_clusters.withColumn("page", F.explode(page_numbers))
    )
    paged_entries = ranked_lists.withColumn(
        "page", F.floor(F.col("place") / _PAGE_SIZE)
    )
    page_keys = materialize(page_requests.select("taste", "page").distinct())
    pages = materialize(
        lookup(paged_entries, page_keys, "taste", "page", how="left_semi")
        .groupBy("taste", "page")
        .agg(
            F.collect_list(F.struct("place", "product_id", "support")).alias("entries")
        )
    )
    member_pages = lookup(page_requests, pages, "taste", "page", how="inner")
    top_entries = F.filter("entries", lambda entry: entry["place"] < depth)
    return member_pages.select(*members.columns, F.inline(top_entries))


def _assign_taste_clusters(
    history: DataFrame, product_stats: DataFrame, iterations: int
) -> DataFrame:
    """Return each customer's cluster label (``taste``) and distinct product count (``bought``).

    The initial label is the customer's most ordered product. In each iteration, a product takes
    the label whose share of its orders most exceeds the expected share, and a customer takes the
    label with the highest weighted vote from their products.
    """
    top_product = F.max(F.struct("orders", "buyers", "product_id"))["product_id"]
    count_exprs = [F.count("*").alias("bought"), F.sum("orders").alias("orders")]
    members = materialize(
        lookup(history, product_stats, "product_id")
        .groupBy("customer_id")
        .agg(top_product.alias("taste"), *count_exprs)
    )
    total_orders = product_stats.agg(F.sum("sold")).scalar()
    excess_share = (
        F.col("orders") / F.col("sold") - F.col("taste_orders") / total_orders
    )
    for _ in range(iterations):
        cluster_orders = members.groupBy("taste").agg(
            F.sum("orders").alias("taste_orders")
        )
        product_labels = (
            lookup(
                _aggregate_by_cluster(history, members, product_stats),
                materialize(cluster_orders),
                "taste",
            )
            .select(
                "product_id",
                F.struct(excess_share.alias("weight"), "taste").alias("leaning"),
            )
            .groupBy("product_id")
            .agg(F.max("leaning").alias("leaning"))
        )
        members = materialize(
            lookup(history, materialize(product_labels), "product_id")
            .groupBy("customer_id", "leaning.taste")
            .agg(
                F.sum(F.col("orders") * F.col("leaning.weight")).alias("backing"),
                *count_exprs
            )
            .groupBy("customer_id")
            .agg(
                F.max(F.struct(F.round("backing", 9), "taste"))["taste"].alias("taste"),
                F.sum("bought").alias("bought"),
                F.sum("orders").alias("orders"),
            )
        )
    return members


def _aggregate_by_cluster(
    history: DataFrame, members: DataFrame, product_stats: DataFrame
) -> DataFrame:
    """Count ``orders`` and buyers (``fans``) per cluster and product, keeping global product totals."""
    labelled = lookup(history, members.select("customer_id", "taste"), "customer_id")
    return (
        lookup(labelled, product_stats, "product_id", keys_from=history)
        .groupBy("taste", *product_stats.columns)
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("fans"))
    )


def _build_ranked_lists(
    history: DataFrame, product_stats: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank products by smoothed ``support``, per cluster and globally; ``place`` is the 0-based rank."""
    prior = PRIOR_MEMBERS * F.col("buyers") / members.agg(F.count("*")).scalar()
    global_stats = product_stats.withColumns(
        {"taste": F.lit(_GLOBAL_CLUSTER), "fans": F.lit(0)}
    )
    product_support = materialize(
        _aggregate_by_cluster(history, members, product_stats)
        .unionByName(global_stats, allowMissingColumns=True)
        .select("taste", "product_id", (F.col("fans") + prior).alias("support"))
    )
    with_sort_key = product_support.withColumn("lack", -F.col("support"))
    return with_running_aggregates(
        with_sort_key, ["taste"], ["lack", "product_id"], place=preceding_sum(F.lit(1))
    )
