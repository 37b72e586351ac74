"""Build reports from the lake's tables and publish them as snapshots for dashboard tools."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import INVENTORY, SALES
from tillhouse.lake import Lake
from tillhouse.plans.gold.dimensions import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE
from tillhouse.plans.gold.fact import fact_table
from tillhouse.reports import customers, sales, stock
from tillhouse.reports.measures import Period


@dataclass(frozen=True)
class ReportInputs:
    """Lazily read input tables for reports. Accessing a missing table raises an error."""

    lake: Lake
    period: Period | None = None

    @property
    def fact(self) -> DataFrame:
        return fact_table(self.lake).read()

    @property
    def sales(self) -> DataFrame:
        return self.lake.silver(SALES).read()

    @property
    def stock(self) -> DataFrame:
        return self.lake.silver(INVENTORY).read()

    @property
    def customers(self) -> DataFrame:
        return DIM_CUSTOMER.table(self.lake).read()

    @property
    def products(self) -> DataFrame:
        return DIM_PRODUCT.table(self.lake).read()

    @property
    def stores(self) -> DataFrame:
        return DIM_STORE.table(self.lake).read()

    @property
    def recent(self) -> Period:
        return Period(
            self.period.end - timedelta(days=stock.RECENT_DAYS), self.period.end
        )


Report = Callable[[ReportInputs], DataFrame]

DASHBOARDS: dict[str, Report] = {
    "sales_by_province": lambda inputs: sales.by_province(
        inputs.fact, inputs.customers
    ),
    "top_customers": lambda inputs: sales.top_customers(inputs.fact, inputs.customers),
    "top_stores": lambda inputs: sales.top_stores(inputs.fact, inputs.stores),
    "yearly_sales": lambda inputs: sales.by_year(inputs.fact),
}
REPORTS: dict[str, Report] = DASHBOARDS | {
    "top_products_by_category": lambda inputs: sales.top_products_by_category(
        inputs.fact, inputs.products
    ),
    "store_monthly_trend": lambda inputs: sales.store_monthly_trend(
        inputs.fact, inputs.stores, inputs.period
    ),
    "sales_cube": lambda inputs: sales.cube(
        inputs.sales, inputs.stores, inputs.products
    ),
    "customer_profile": lambda inputs: customers.build_customer_profiles(
        inputs.customers, inputs.sales, inputs.products
    ),
    "customer_rfm_scores": lambda inputs: customers.compute_rfm_scores(
        inputs.fact, inputs.period.end
    ),
    "cohort_retention": lambda inputs: customers.cohort_retention(
        inputs.customers, inputs.fact
    ),
    "stock_value_by_store": lambda inputs: stock.value_by_store(
        inputs.stock, inputs.products, inputs.stores
    ),
    "stock_days_of_cover": lambda inputs: stock.days_of_cover(
        inputs.stock, inputs.fact, inputs.recent
    ),
}


def publish(
    lake: Lake, period: Period, report_names: Iterable[str] = tuple(REPORTS)
) -> None:
    """Overwrite the snapshots of the given reports in the lake's ``reporting`` layer."""
    _publish(ReportInputs(lake, period), report_names)


def publish_dashboards(lake: Lake) -> None:
    """Overwrite the dashboard snapshots, which are built from gold tables with no date filter."""
    _publish(ReportInputs(lake), DASHBOARDS)


def _publish(inputs: ReportInputs, report_names: Iterable[str]) -> None:
    def write_snapshot(name: str) -> None:
        inputs.lake.snapshot("reporting", name).overwrite(REPORTS[name](inputs))

    run_concurrently(
        inputs.lake.spark,
        *[partial(write_snapshot, name) for name in dict.fromkeys(report_names)]
    )
