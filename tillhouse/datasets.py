"""Input data for the built-in queries: a directory with one ``NAME.parquet`` per table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.validation import build_silver_rows
from tillhouse.operators.watermarks import read_watermark
from tillhouse.sources import inputs
from tillhouse.sources.inputs import Location

SCHEMAS = {f"bronze_{name}": entity.raw_schema for name, entity in ENTITIES.items()} | {
    "control_table": inputs.CONTROL_SCHEMA,
    "audit_log": inputs.AUDIT_SCHEMA,
    "landing_files": inputs.LANDING_SCHEMA,
    "file_tracking": inputs.TRACKING_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> Location:
        return Location(f"{self.folder}/{table_name}.parquet")

    def table(self, name: str) -> DataFrame:
        return inputs.read_files(self.spark, self.location(name), SCHEMAS[name])

    def bronze_location(self, entity: Entity) -> Location:
        return self.location(f"bronze_{entity.name}")

    def bronze(self, entity: Entity) -> DataFrame:
        return inputs.read_files(
            self.spark, self.bronze_location(entity), entity.raw_schema
        )

    def all_bronze(self) -> dict[Entity, DataFrame]:
        return {entity: self.bronze(entity) for entity in ENTITIES.values()}

    def per_source(
        self, report_fn: Callable[[DataFrame, Entity], DataFrame]
    ) -> DataFrame:
        """Run a report on each bronze table and union the results, with ``source_name`` first."""
        report_dfs = [
            report_fn(bronze_df, entity).select(
                F.lit(entity.name).alias("source_name"), "*"
            )
            for entity, bronze_df in self.all_bronze().items()
        ]
        return reduce(DataFrame.unionByName, report_dfs)

    def silver(self, entity: Entity) -> DataFrame:
        """Compute the silver rows that an initial load would write, without storing them."""
        return build_silver_rows(self.bronze(entity), entity)

    def watermark(self, entity: Entity) -> datetime:
        return read_watermark(self.table("control_table"), source_name=entity.name)
