"""Retention policy enforcement for customers' personal data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import CUSTOMERS, INGESTION_TIME_COL
from tillhouse.functions.times import timestamp_literal
from tillhouse.lake import Lake
from tillhouse.models.identity import identity_clusters
from tillhouse.operators.skew import lookup
from tillhouse.plans.bronze.landing import bronze_table
from tillhouse.plans.bronze.unstamped import missing_timestamp_table
from tillhouse.plans.gold.dimensions import DIM_CUSTOMER
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.sources.keyed import MissingTableError
from tillhouse.sources.scratch import materialize


def find_inactive_customer_ids(
    bronze_customers_df: DataFrame, sales_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return all ids of people with no ingested record or order, under any id, since the cutoff."""
    customer_id_col = CUSTOMERS.cleaned["customer_id"]
    ingested_ids_df = bronze_customers_df.filter(
        F.col(INGESTION_TIME_COL) >= timestamp_literal(cutoff)
    ).select(customer_id_col)
    buyer_ids_df = sales_df.filter(
        F.col("order_timestamp") >= timestamp_literal(cutoff)
    ).select("customer_id")
    identities_df = materialize(
        identity_clusters(bronze_customers_df).select(customer_id_col, "person_id")
    )
    active_ids_df = identities_df.join(
        ingested_ids_df.union(buyer_ids_df).distinct(), "customer_id"
    )
    active_people_df = materialize(active_ids_df.select("person_id").distinct())
    return lookup(identities_df, active_people_df, "person_id", how="left_anti").select(
        "customer_id"
    )


def erase_lapsed_customers(lake: Lake, sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Delete inactive customers from bronze, silver, the quarantines, the dimension and its snapshot.

    Only partitions that contain their rows are rewritten, and no file retains a deleted row. Bronze
    determines who is inactive, so it is purged last and an interrupted run can safely be retried.
    Orders and watermarks are left unchanged. Returns the erased ids.
    """
    bronze = bronze_table(lake, CUSTOMERS)
    with AuditLog(lake).run("erase_lapsed_customers", CUSTOMERS.name):
        if not bronze.batches():
            raise MissingTableError(f"the lake holds no bronze at {bronze.folder.path}")
        ids_df = materialize(
            find_inactive_customer_ids(bronze.read(), sales_df, cutoff)
        )
        raw_ids_df = ids_df.select(
            F.col("customer_id").cast(CUSTOMERS.raw_schema["customer_id"])
        )
        run_concurrently(
            lake.spark,
            lambda: lake.silver(CUSTOMERS).delete(ids_df),
            lambda: lake.quarantine(CUSTOMERS).delete(ids_df),
            lambda: missing_timestamp_table(lake, CUSTOMERS).delete(raw_ids_df),
            lambda: _erase_from_gold(lake, ids_df),
        )
        bronze.delete(raw_ids_df)
    return ids_df


def _erase_from_gold(lake: Lake, ids_df: DataFrame) -> None:
    table = DIM_CUSTOMER.table(lake)
    table.delete(ids_df)
    # Overwrite twice: the first write keeps the old snapshot as the standby; the second replaces it.
    for _ in range(2):
        DIM_CUSTOMER.snapshot(lake).overwrite(table.read())
