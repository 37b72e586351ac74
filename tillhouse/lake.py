"""Data lake layout: the single source of truth for table locations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillhouse.entities import INGESTION_TIME_COL, Entity, Schema
from tillhouse.operators.validation import REJECT_REASON
from tillhouse.operators.versions import RAW_VERSION, raw_version_type
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import Location
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.partitions import Partitioning
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import BatchLog, Snapshot


@dataclass(frozen=True)
class ControlStore:
    """Control tables stored outside the lake, in folders or a database shared with other systems.

    Every load reads ``watermarks`` and, if ``write_back`` is set, appends its new watermark. Every
    run appends its events to ``audit_log``. Both tables are append-only.
    """

    watermarks: Location | None = None
    write_back: bool = False
    audit_log: Location | None = None


@dataclass(frozen=True)
class Lake:
    """Tables at ``root/layer/name``. ``layers`` overrides layer paths, e.g. to other containers."""

    spark: SparkSession
    root: str
    layers: Mapping[str, str] = field(default_factory=dict)
    control_store: ControlStore = ControlStore()

    @classmethod
    def scratch(
        cls, spark: SparkSession, control_store: ControlStore = ControlStore()
    ) -> "Lake":
        """Create an empty lake in the shared checkpoint folder, deleted on application exit."""
        return cls(
            spark, create_scratch_folder(spark).path, control_store=control_store
        )

    def folder(self, layer: str, name: str) -> Folder:
        # Requiring an identifier confines every write, including overwrites, to the table's folder.
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        if layer in self.layers:
            return Folder(self.spark, self.layers[layer]) / name
        return Folder(self.spark, self.root) / layer / name

    def keyed(
        self,
        layer: str,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> KeyedTable:
        """Return a table that supports upserts, hash-partitioned on its keys by default."""
        partitioning = partitioning or Partitioning.by_hash(self.spark, *keys)
        return KeyedTable(self.folder(layer, name), schema, keys, partitioning)

    def log(
        self, layer: str, name: str, schema: Schema, *partition_by: str
    ) -> BatchLog:
        return BatchLog(self.folder(layer, name), schema, partition_by)

    def snapshot(self, layer: str, name: str) -> Snapshot:
        return Snapshot(self.folder(layer, name))

    def silver(self, entity: Entity, name: str | None = None) -> KeyedTable:
        partitioning = Partitioning.by_period(
            INGESTION_TIME_COL, entity.partition_months
        )
        return self.keyed(
            "silver", name or entity.name, entity.schema, entity.keys, partitioning
        )

    def quarantine(self, entity: Entity, name: str | None = None) -> BatchLog:
        """Return the table of rejected rows: cleaned values, reject reason and raw record."""
        schema = entity.schema | {
            REJECT_REASON: "string",
            RAW_VERSION: raw_version_type(entity),
        }
        return self.log("silver", name or f"{entity.name}_quarantine", schema)
