"""Daily revenue aggregates, maintained incrementally as an orders table is upserted."""

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake import Lake
from tillhouse.operators.skew import lookup
from tillhouse.reports.measures import filter_finite_amounts
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.partitions import Partitioning

CHANGE_NO = "change_no"

_TOTALS_SCHEMA = {"order_count": "bigint", "revenue": "double"}
_PARTIAL_TOTALS_SCHEMA = {
    "shares": "array<struct<part: int, order_count: bigint, revenue: double>>"
}


class DailySummary:
    """Incrementally maintained order counts and revenue, grouped by day and one other column.

    Each group (``cell``) stores partial totals (``shares``) per orders partition. Before a batch is
    merged, the partial totals it affects are logged; afterwards they are recomputed from the
    partitions that the merge already rewrote. Nothing is subtracted, so rounding errors do not
    accumulate, and a refresh can safely be repeated, deferred or restarted.
    """

    def __init__(self, lake: Lake, name: str, orders: KeyedTable, by: str):
        self._orders = orders
        self._by = by
        # A struct key is never null, even when the grouping column is.
        key_schema = {"cell": f"struct<order_date: date, {by}: {orders.schema[by]}>"}
        year_partitioning = Partitioning(
            "year", "coalesce(year(cell.order_date), 0)", ["cell"]
        )
        schema = (
            key_schema | _TOTALS_SCHEMA | _PARTIAL_TOTALS_SCHEMA | {CHANGE_NO: "int"}
        )
        self.table = lake.keyed("gold", name, schema, ["cell"], year_partitioning)
        self._changes = lake.log(
            "control", f"{name}_changes", key_schema | {"part": "int"}
        )

    def read(self) -> DataFrame:
        """Return each group's totals and the last batch number as of its latest refresh."""
        return self.table.read_or_empty().select("cell.*", *_TOTALS_SCHEMA, CHANGE_NO)

    def note(self, batch_df: DataFrame) -> None:
        """Log the (group, partition) pairs that merging a materialized batch will affect."""
        incoming_df = self._orders.placed(batch_df)
        replaced_df = self._orders.replaced_by(batch_df)
        affected_df = self._entries(incoming_df).unionByName(self._entries(replaced_df))
        self._changes.append(affected_df.select("cell", "part").distinct())

    def refresh(self) -> None:
        """Update, insert or delete the groups logged as changed since the last refresh."""
        batches_desc = reversed(self._changes.batches())
        pending_batches = list(
            takewhile(lambda batch_no: not self._done(batch_no).exists(), batches_desc)
        )
        if pending_batches:
            totals_df = self._recomputed(
                self._changes.read(pending_batches).select("cell", "part")
            )
            self.table.upsert(
                totals_df.withColumn(CHANGE_NO, F.lit(pending_batches[0])),
                "order_count = 0",
            )
            self._done(pending_batches[0]).create()

    def _recomputed(self, changes_df: DataFrame) -> DataFrame:
        partitions_df = self.table.placed(changes_df).agg(
            F.collect_set("part"), F.collect_set("year")
        )
        order_partitions, years = partitions_df.first()
        orders_df = self._entries(
            filter_finite_amounts(self._orders.read_partitions(order_partitions))
        )
        recomputed_df = (
            lookup(orders_df, changes_df, "cell", "part", how="left_semi")
            .unionByName(changes_df, allowMissingColumns=True)
            .groupBy("cell", "part")
            .agg(
                F.count("amount").alias("order_count"), F.sum("amount").alias("revenue")
            )
        )
        unchanged_df = (
            self.table.read_partitions(years)
            .join(changes_df, "cell", "left_semi")
            .select("cell", F.inline("shares"))
            .join(changes_df, ["cell", "part"], "left_anti")
        )
        partial_total = F.when(
            F.col("order_count") > 0, F.struct("part", *_TOTALS_SCHEMA)
        )
        totals = [F.sum(name).alias(name) for name in _TOTALS_SCHEMA]
        partial_totals_df = recomputed_df.unionByName(unchanged_df)
        return partial_totals_df.groupBy("cell").agg(
            *totals, F.collect_list(partial_total).alias("shares")
        )

    def _entries(self, orders_df: DataFrame) -> DataFrame:
        return orders_df.select(
            F.struct(F.to_date("order_timestamp").alias("order_date"), self._by).alias(
                "cell"
            ),
            F.col(self._orders.partitioning.column).alias("part"),
            F.col("order_amount").alias("amount"),
        )

    def _done(self, batch_no: int) -> Folder:
        return self._changes.batch_folder(batch_no) / "_refreshed"
