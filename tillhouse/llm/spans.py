"""Helpers for document spans: zero-based, half-open intervals from ``start`` to ``end``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import total


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``document``."""
    document_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = document_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy("document", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(spans: str) -> Column:
    return F.coalesce(spans, F.array())


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(F.transform(spans, lambda span: span["end"] - span["start"]))


def map_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(position, count)`` to each gap around the spans; ``position`` is 1-based."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
