"""Warehouse runs: stage a source, merge it into silver, and export typed files for a warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.concurrency import run_concurrently
from tillhouse.entities import CUSTOMERS, INVENTORY, Entity, Schema
from tillhouse.functions.numbers import integer
from tillhouse.functions.times import utc_now, ntz_to_ltz, ltz_to_ntz
from tillhouse.lake import Lake
from tillhouse.plans.runs.audit import AuditLog
from tillhouse.plans.runs.control import ControlTable
from tillhouse.plans.silver.load import LoadResult, SilverLoad
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.inputs import Location
from tillhouse.sources.tables import Snapshot


@dataclass(frozen=True)
class WarehouseLoad:
    """Table names and export schema for one source. Paths are resolved by the lake."""

    entity: Entity
    export_types: Schema
    staging_table: str
    silver_table: str
    error_table: str
    silver_export: str
    error_export: str

    def staging(self, lake: Lake) -> Snapshot:
        return lake.snapshot("staging", self.staging_table)

    def run(
        self, lake: Lake, bronze: Location, use_start_time: bool = True
    ) -> LoadResult:
        """Reload staging, merge new rows, write both exports, then commit the watermark.

        By default the new watermark is the run's start time, which suits sources that timestamp
        rows on arrival. If ``use_start_time`` is false, it is the latest ingestion time read,
        which is safe for any source.
        """
        control = ControlTable(lake)
        source_name = self.entity.name
        job_name = f"warehouse_{self.entity.name}"
        load = SilverLoad(
            self.entity,
            lake.silver(self.entity, self.silver_table),
            lake.quarantine(self.entity, self.error_table),
        )
        started_at = utc_now()
        with AuditLog(lake).run(job_name, source_name):
            watermark = control.watermark(source_name)
            staged_df = self.staging(lake).overwrite(
                read_bronze(lake.spark, bronze, self.entity)
            )
            result = load.run(staged_df, watermark)
            run_concurrently(
                lake.spark,
                lambda: self._export_typed(lake, load.silver.read()),
                lambda: lake.snapshot("exports", self.error_export).overwrite(
                    load.rejects()
                ),
            )
            control.store(
                source_name,
                job_name,
                started_at if use_start_time else result.new_watermark,
            )
        return result

    def exported_silver(self, lake: Lake) -> DataFrame:
        """Read the typed silver export, with timestamps expressed in UTC."""
        export_df = lake.snapshot("exports", self.silver_export).read()
        timestamp_cols = [
            name
            for name, data_type in self.export_types.items()
            if data_type == "timestamp"
        ]
        return export_df.withColumns(
            {name: ltz_to_ntz(F.col(name)) for name in timestamp_cols}
        )

    def exported_errors(self, lake: Lake) -> DataFrame:
        return lake.snapshot("exports", self.error_export).read()

    def _export_typed(self, lake: Lake, silver_df: DataFrame) -> None:
        export_cols = [
            _cast_for_export(name, data_type).alias(name)
            for name, data_type in self.export_types.items()
        ]
        # Warehouse loaders expect INT96 timestamps, which Spark only exposes as a session setting.
        with settings.overridden(
            lake.spark, {"spark.sql.parquet.outputTimestampType": "INT96"}
        ):
            lake.snapshot("exports", self.silver_export).overwrite(
                silver_df.select(*export_cols)
            )


WAREHOUSE_CUSTOMERS = WarehouseLoad(
    CUSTOMERS,
    export_types={
        "customer_id": "int",
        "full_name": "string",
        "email_address": "string",
        "city": "string",
        "province": "string",
        "registration_date": "timestamp",
        "is_loyalty_member": "boolean",
    },
    staging_table="customers",
    silver_table="customers",
    error_table="customers_quarantine",
    silver_export="customers_silver",
    error_export="customers_rejected",
)

WAREHOUSE_INVENTORY = WarehouseLoad(
    INVENTORY,
    export_types={
        "inventory_id": "int",
        "product_id": "int",
        "store_id": "int",
        "available_quantity": "int",
        "last_restock_date": "timestamp",
        "inventory_status": "string",
    },
    staging_table="inventory",
    silver_table="inventory",
    error_table="inventory_quarantine",
    silver_export="inventory_silver",
    error_export="inventory_rejected",
)

WAREHOUSE_LOADS = {
    load.entity.name: load for load in (WAREHOUSE_CUSTOMERS, WAREHOUSE_INVENTORY)
}


def _cast_for_export(name: str, data_type: str) -> Column:
    """Cast a column to its export type. Values that cannot be cast become null; rows are kept."""
    column = F.col(name)
    if data_type == "int":
        return integer(column.cast("string"))
    if data_type == "timestamp":
        return ntz_to_ltz(column.cast("timestamp_ntz"))
    return column.try_cast(data_type)
