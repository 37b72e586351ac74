"""Order, revenue and ranking definitions shared by all reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents, is_finite
from tillhouse.functions.times import timestamp_literal, truncate_to_month, month_range


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period: {self.start} to {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def holds(self, timestamp: Column) -> Column:
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )

    def first_month(self) -> Column:
        return truncate_to_month(F.lit(self.start))

    def months_from(self, start_month: Column) -> Column:
        """Return the month start dates from ``start_month`` through the period's last month."""
        return month_range(
            start_month, truncate_to_month(F.date_sub(F.lit(self.end), 1))
        )


def filter_finite_amounts(sales_df: DataFrame) -> DataFrame:
    """Keep orders with a finite amount, since one NaN propagates to every sum that includes it."""
    return sales_df.filter(is_finite(F.col("order_amount")))


def filter_orders_before(sales_df: DataFrame, cutoff_date: date) -> DataFrame:
    return sales_df.filter(F.col("order_timestamp") < timestamp_literal(cutoff_date))


def order_year() -> Column:
    return F.year("order_timestamp").alias("order_year")


def order_totals() -> list[Column]:
    return [F.count("*").alias("order_count"), F.sum("order_amount").alias("revenue")]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll ``order_totals`` up to a coarser grain."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    ]


def totals_by(sales_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate order count and revenue per group. Reports do this before joining to avoid skew."""
    return filter_finite_amounts(sales_df).groupBy(*group_cols).agg(*order_totals())


def order_by_revenue_desc(tiebreaker: str) -> list[Column]:
    return [round_to_cents("revenue").desc(), F.asc(tiebreaker)]


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    sort_key = F.when(
        value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
    )
    return F.min(sort_key)["value"]
