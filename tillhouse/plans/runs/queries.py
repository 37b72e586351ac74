"""Queries that run end-to-end pipelines on a data folder, each in its own scratch lake."""

import tomllib
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial, reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.config import Deployment
from tillhouse.datasets import Dataset
from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    PRODUCTS,
    SALES,
    INGESTION_TIME_COL,
    STORES,
    Entity,
)
from tillhouse.functions.times import timestamp_literal, watermark_text
from tillhouse.lake import ControlStore, Lake
from tillhouse.operators.validation import REJECT_REASON
from tillhouse.operators.watermarks import WATERMARK, filter_by_watermark
from tillhouse.plans.bronze.landing import import_bronze
from tillhouse.plans.bronze.queries import RUN_TIMESTAMP
from tillhouse.plans.gold.dimensions import DIM_CUSTOMER
from tillhouse.plans.runs.erasure import erase_lapsed_customers
from tillhouse.plans.runs.incremental import load_all, run_all, run_source
from tillhouse.plans.runs.nightly import run_nightly
from tillhouse.plans.runs.warehouse import (
    WAREHOUSE_CUSTOMERS,
    WAREHOUSE_INVENTORY,
    WarehouseLoad,
)
from tillhouse.plans.silver.load import SilverLoad
from tillhouse.plans.silver.replay import LoadReplay, catch_up
from tillhouse.sources.inputs import Location
from tillhouse.sources.landing import LandingTable
from tillhouse.sources.scratch import materialize, create_scratch_folder

# The first run's cutoff timestamp and the output columns for each example source.
_EXAMPLE_WATERMARKS = {
    "order_lines": datetime(2000, 1, 1),
    "web_events": datetime(2024, 1, 21),
}
_EXAMPLE_COLUMNS = {
    "order_lines": (
        "l_orderkey",
        "l_linenumber",
        INGESTION_TIME_COL,
        "l_extendedprice",
        "l_returnflag",
    ),
    "web_events": (
        "event_id",
        "CAST(NULL AS int)",
        INGESTION_TIME_COL,
        "value",
        "event_type",
    ),
}

# The key, rank and label expressions for each dashboard.
_DASHBOARD_COLUMNS = {
    "sales_by_province": ("province", "NULL", "NULL"),
    "top_customers": ("customer_id", "rank_no", "full_name"),
    "top_stores": ("store_id", "rank_no", "store_name"),
    "yearly_sales": ("string(order_year)", "NULL", "NULL"),
}


def run_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and watermarks of one scheduled run over all five sources and gold."""
    return run_all(
        *_prepare_lake_at_watermarks(Dataset(spark, data_dir), ENTITIES.values())
    )


def landing_to_dashboards_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on new extracts and return the union of the four dashboards."""
    dataset = Dataset(spark, data_dir)
    lake, sources = _prepare_lake_at_watermarks(
        dataset, (CUSTOMERS, PRODUCTS, STORES, SALES)
    )
    sources[SALES] = Location(
        import_bronze(lake, SALES, dataset.bronze(SALES)).folder.path
    )
    landing_sources = {SALES: LandingTable(dataset.table("landing_files"))}
    run_nightly(
        lake, landing_sources, sources, RUN_TIMESTAMP, dataset.table("file_tracking")
    )
    metric_cols = ("order_count", "revenue")
    dashboard_dfs = [
        lake.snapshot("reporting", name)
        .read()
        .selectExpr(f"'{name}'", *columns, *metric_cols)
        for name, columns in _DASHBOARD_COLUMNS.items()
    ]
    combined_df = reduce(DataFrame.union, dashboard_dfs)
    return combined_df.toDF("report", "group_key", "rank_no", "label", *metric_cols)


def declared_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver and quarantine rows of two config-defined sources after two runs."""
    config = tomllib.loads(
        (resources.files(__package__) / "example_sources.toml").read_text()
    )
    for source in config["sources"].values():
        source["path"] = f"{data_dir}/{source['path']}"
    config["lake"] = {"root": create_scratch_folder(spark).path}
    deployment = Deployment.from_settings(spark, config)

    def run_initial_load(entity: Entity, bronze: Location) -> None:
        run_source(
            deployment.lake, entity, bronze, until=_EXAMPLE_WATERMARKS[entity.name]
        )

    def read_stored_rows(entity: Entity) -> DataFrame:
        load = SilverLoad.into(deployment.lake, entity)
        run_no = F.when(
            F.col(INGESTION_TIME_COL)
            > timestamp_literal(_EXAMPLE_WATERMARKS[entity.name]),
            2,
        ).otherwise(1)
        silver_df = load.silver.read().withColumn("run_no", run_no)
        return silver_df.unionByName(
            load.rejects(), allowMissingColumns=True
        ).selectExpr(
            f"'{entity.name}'",
            "run_no",
            *_EXAMPLE_COLUMNS[entity.name],
            f"{REJECT_REASON} IS NULL",
        )

    run_concurrently(
        spark,
        *[partial(run_initial_load, *source) for source in deployment.sources.items()],
    )
    load_all(deployment.lake, deployment.sources)
    return reduce(DataFrame.union, map(read_stored_rows, deployment.sources)).toDF(
        "source_name",
        "run_no",
        "key_1",
        "key_2",
        "stamp",
        "amount",
        "label",
        "accepted",
    )


def customer_data_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return row counts per customer id in five tables after erasing inactive customers."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay = LoadReplay(dataset, lake, CUSTOMERS)

    def build_silver_and_gold() -> None:
        for run_load in (replay.up_to_watermark, replay.past_watermark):
            run_load()
            DIM_CUSTOMER.refresh(lake)

    bronze, _ = run_concurrently(
        spark,
        lambda: import_bronze(lake, CUSTOMERS, replay.bronze),
        build_silver_and_gold,
    )
    erased_ids_df = erase_lapsed_customers(lake, dataset.silver(SALES), cutoff)
    remaining_dfs = {
        "bronze_rows": bronze.read(),
        "silver_rows": replay.load.silver.read(),
        "quarantine_rows": replay.load.rejects(),
        "dimension_rows": DIM_CUSTOMER.table(lake).read(),
        "snapshot_rows": DIM_CUSTOMER.snapshot(lake).read(),
    }
    tagged_id_dfs = [
        df.select(F.col("customer_id").cast("bigint"), F.lit(name).alias("found_in"))
        for name, df in (
            {"given": replay.bronze, "erased": erased_ids_df} | remaining_dfs
        ).items()
    ]

    def count_rows_in(name: str) -> Column:
        return F.count_if(F.col("found_in") == name).alias(name)

    by_customer = reduce(DataFrame.union, tagged_id_dfs).groupBy("customer_id")
    return by_customer.agg(
        (count_rows_in("erased") > 0).alias("erased"),
        *map(count_rows_in, remaining_dfs),
    )


def _prepare_lake_at_watermarks(
    dataset: Dataset, entities: Iterable[Entity]
) -> tuple[Lake, dict[Entity, Location]]:
    """Return a scratch lake loaded up to the control table's watermarks, and its sources."""
    lake = Lake.scratch(dataset.spark, ControlStore(dataset.location("control_table")))
    return lake, catch_up(dataset, lake, entities)
