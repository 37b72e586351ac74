"""Profile raw data before any cleaning or validation rules are applied."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity

# A frequent-items sketch with m counters has a count error of at most this factor * total rows / m.
_SKETCH_ERROR = 3.5
# Pre-merge the per-task sketches in this many groups so that no single task receives them all.
_MERGE_GROUPS = 512


def column_profile(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the max length per raw string column.

    All columns are profiled in a single scan, and each distinct value is evaluated once.
    """
    string_cols = [
        name for name, dtype in entity.raw_schema.items() if dtype == "string"
    ]
    unpivoted = bronze.unpivot([], string_cols, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Placeholder rows add nothing to the counts but keep every column in the result for an empty table.
    placeholders = bronze.sparkSession.tvf.explode(F.lit(string_cols)).toDF(
        "column_name"
    )
    value = F.col("value")
    is_blank = F.trim(value) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(is_blank).alias("blank_rows"),
            count_rows_where(~is_blank & (F.trim(value) != value)).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> DataFrame:
    """Find trimmed values that make up at least ``min_share`` of a column, using single-pass sketches.

    Estimated counts are within ``max_error`` times the total row count. There are no false
    negatives, and any false positive is at most ``2 * max_error`` below ``min_share``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the share")
    n_counters = math.ceil(_SKETCH_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    sketches = (
        df.unpivot(
            [], [F.trim(name).alias(name) for name in columns], "column_name", "value"
        )
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {n_counters})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        )
    )
    return (
        sketches.select(
            "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= (min_share - max_error) * F.col("total_rows"))
        )
        .withColumnsRenamed({"item": "key_value", "count": "estimated_rows"})
        .select("column_name", "key_value", "estimated_rows", "total_rows")
    )
