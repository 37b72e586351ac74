"""The customer, product and store dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.entities import CUSTOMERS, PRODUCTS, STORES, Entity
from tillhouse.lake import Lake
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Snapshot


@dataclass(frozen=True)
class Dimension:
    """The columns of a silver table that are exposed to reporting. The first column is the key."""

    name: str
    entity: Entity
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    def table(self, lake: Lake) -> KeyedTable:
        schema = {name: self.entity.schema[name] for name in self.columns}
        return lake.keyed("gold", f"dim_{self.name}", schema, [self.key])

    def snapshot(self, lake: Lake) -> Snapshot:
        return lake.snapshot("reporting", f"dim_{self.name}")

    def update(self, lake: Lake) -> None:
        """Upsert from the silver table, which must exist. Only changed partitions are written."""
        silver_df = lake.silver(self.entity).read().select(*self.columns)
        gold_table = self.table(lake)
        gold_table.create_if_missing()
        gold_table.upsert_columns(silver_df, update=self.columns, insert=self.columns)

    def refresh(self, lake: Lake) -> DataFrame:
        """Update the gold table, then overwrite and return its reporting snapshot."""
        self.update(lake)
        return self.snapshot(lake).overwrite(self.table(lake).read())


DIM_CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    (
        "customer_id",
        "full_name",
        "email_address",
        "city",
        "province",
        "registration_date",
        "is_loyalty_member",
    ),
)
DIM_PRODUCT = Dimension(
    "product",
    PRODUCTS,
    (
        "product_id",
        "product_name",
        "product_category",
        "unit_price",
        "brand",
        "is_active_flag",
    ),
)
DIM_STORE = Dimension(
    "store",
    STORES,
    ("store_id", "store_name", "store_type", "city", "province", "store_manager_name"),
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE)
