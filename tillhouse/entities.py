"""The five retail sources: their keys, raw schemas, cleaning rules and validation checks.

Every job is driven by these definitions, so adding a source only requires a new ``Entity``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import numbers, text, times

INGESTION_TIME_COL = "ingestion_time"

Rule = Callable[[Column], Column]
Schema = dict[str, str]


@dataclass(frozen=True)
class Field:
    """A column definition with a cleaning rule and a validation check for the cleaned value.

    An ``optional`` field is filled with nulls when it is absent from the input.
    """

    name: str
    clean: Rule = F.trim
    type: str = "string"
    check: Rule | None = None
    raw_type: str = "string"
    optional: bool = False

    @property
    def typed_column(self) -> str:
        """Name of the raw column that holds the value when it arrives as a non-string type."""
        return f"_typed_{self.name}"


@dataclass(frozen=True)
class Entity:
    """A source of timestamped record versions, identified by a business key.

    ``stamp`` is the name of the ingestion timestamp column in the source data. The silver table
    is partitioned by this timestamp into periods of ``partition_months`` months.
    """

    name: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]
    stamp: str = INGESTION_TIME_COL
    partition_months: int = 12

    @property
    def raw_schema(self) -> Schema:
        return {field.name: field.raw_type for field in self.fields} | {
            INGESTION_TIME_COL: "timestamp_ntz"
        }

    @property
    def schema(self) -> Schema:
        return {field.name: field.type for field in self.fields} | {
            INGESTION_TIME_COL: "timestamp_ntz"
        }

    @property
    def attributes(self) -> list[str]:
        """Column names, excluding the key columns and the ingestion timestamp."""
        return [field.name for field in self.fields if field.name not in self.keys]

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        """Cleaning expressions over the raw columns, keyed by column name."""
        return {f.name: f.clean(F.col(f.name)).alias(f.name) for f in self.fields}

    @cached_property
    def first_failure(self) -> Column:
        """Name of the first cleaned column that fails validation, or null if all pass.

        A check that evaluates to null counts as a failure.
        """
        reject_reason = F.lit(None).cast("string")
        for field in reversed(self.fields):
            if field.check:
                reject_reason = F.when(
                    field.check(F.col(field.name)), reject_reason
                ).otherwise(field.name)
        return reject_reason

    def with_check(self, name: str, check: Rule | None) -> "Entity":
        """Return a copy with one column's validation check replaced, or removed if ``None``."""
        return self._changing(name, check=check)

    def with_cleaning(self, name: str, clean: Rule) -> "Entity":
        """Return a copy with one column's cleaning rule replaced."""
        return self._changing(name, clean=clean)

    def with_field(self, field: Field) -> "Entity":
        """Return a copy with the given field appended."""
        return replace(self, fields=(*self.fields, field))

    def _changing(self, name: str, **rules: Rule | None) -> "Entity":
        if name not in self.schema:
            raise ValueError(f"{self.name} has no column {name}")
        fields = (replace(f, **rules) if f.name == name else f for f in self.fields)
        return replace(self, fields=tuple(fields))


def _required_id_field(name: str, raw_type: str = "string") -> Field:
    return Field(name, text.identifier, check=F.isnotnull, raw_type=raw_type)


CUSTOMERS = Entity(
    "customers",
    keys=("customer_id",),
    fields=(
        _required_id_field("customer_id", raw_type="bigint"),
        Field("full_name", text.capitalised, check=F.isnotnull),
        Field("email_address", text.lowered, check=text.is_email),
        Field("city", text.place_name),
        Field("province", text.province_code),
        Field("registration_date", times.calendar_date, "date", check=F.isnotnull),
        Field("is_loyalty_member", numbers.worded_flag, "boolean"),
    ),
)

PRODUCTS = Entity(
    "products",
    keys=("product_id",),
    fields=(
        _required_id_field("product_id"),
        Field("product_name", check=F.isnotnull),
        Field("product_category"),
        Field("brand"),
        Field("unit_price", numbers.price, "double", check=F.isnotnull),
        Field("is_active_flag", numbers.numeric_flag, "boolean", check=F.isnotnull),
    ),
)

STORES = Entity(
    "stores",
    keys=("store_id",),
    fields=(
        _required_id_field("store_id"),
        Field("store_name", check=F.isnotnull),
        Field("store_type", text.lowered, check=F.isnotnull),
        Field("city"),
        Field("province"),
        Field("store_manager_name"),
    ),
)

INVENTORY = Entity(
    "inventory",
    keys=("product_id", "store_id"),
    fields=(
        _required_id_field("inventory_id"),
        _required_id_field("product_id"),
        _required_id_field("store_id"),
        Field(
            "available_quantity",
            numbers.integer,
            "int",
            check=lambda quantity: quantity >= 0,
        ),
        Field("inventory_status", text.lowered),
        Field("last_restock_date", times.millis_or_date, "timestamp_ntz"),
    ),
)

# NaN and Infinity pass the > 0 check and are loaded into silver; reports exclude them from sums.
SALES = Entity(
    "sales",
    keys=("order_id",),
    fields=(
        _required_id_field("order_id"),
        _required_id_field("customer_id"),
        _required_id_field("product_id"),
        _required_id_field("store_id"),
        Field(
            "order_amount", numbers.amount, "double", check=lambda amount: amount > 0
        ),
        Field("sales_channel", text.lowered),
        Field(
            "order_timestamp", times.millis_or_iso, "timestamp_ntz", check=F.isnotnull
        ),
    ),
    partition_months=3,
)

# Stricter variant of SALES that quarantines non-finite amounts.
FINITE_SALES = SALES.with_check(
    "order_amount", lambda amount: (amount > 0) & numbers.is_finite(amount)
)

ENTITIES = {
    entity.name: entity for entity in (CUSTOMERS, PRODUCTS, STORES, INVENTORY, SALES)
}


def make_lenient_sales_entity(
    amount_prefixes: Sequence[str], timestamp_formats: Sequence[str]
) -> Entity:
    """Return a sales entity that also accepts the given amount prefixes and timestamp formats."""
    parse_amount = partial(numbers.prefixed_amount, prefixes=amount_prefixes)
    parse_timestamp = partial(times.in_layouts_or_usual, layouts=timestamp_formats)
    return SALES.with_cleaning("order_amount", parse_amount).with_cleaning(
        "order_timestamp", parse_timestamp
    )
