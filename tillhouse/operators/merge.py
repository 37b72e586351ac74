"""MERGE operations implemented as joins. Keys use standard equality, so null keys never match."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DUPLICATE_KEY_MESSAGE = "merge source repeats the key"


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains a duplicate key, making the result ambiguous."""


def null_safe_equal(
    columns: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Compare the columns of two aliased DataFrames; null equals null and NaN equals NaN."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{name}` <=> {right_alias}.`{name}`" for name in columns
        )
    )


def exclude_matching_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not appear in ``other_df``."""
    return rows.join(other_df.select(*keys), list(keys), "left_anti").select(
        *rows.columns
    )


def find_new_rows(
    rows: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with no null-safe match in ``existing_df`` on the given columns."""
    return rows.alias("new").join(
        existing_df.alias("old"), null_safe_equal(columns, "new", "old"), "left_anti"
    )


def drop_stale_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Drop source rows for which a target row has the same key and a greater ``by`` value."""
    is_stale = _key_join_condition(keys) & (F.col(f"new.`{by}`") < F.col(f"old.`{by}`"))
    return source_df.alias("new").join(target_df.alias("old"), is_stale, "left_anti")


def compute_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_cols: Sequence[str],
) -> DataFrame:
    """Return the full target rows that an upsert of the given columns would update or insert.

    Matched rows take ``update_cols`` from the source, including nulls, and keep their other values.
    Inserted rows take their key and ``insert_cols`` from the source; all other columns are null.
    """
    unknown_cols = sorted({*update_cols, *insert_cols} - set(target_df.columns))
    if unknown_cols:
        raise ValueError(f"the target has no column {', '.join(unknown_cols)}")
    is_matched = F.col("old._matched").isNotNull()

    def merge_column(name: str) -> Column:
        on_match = F.col(f"new.`{name}`" if name in update_cols else f"old.`{name}`")
        on_insert = (
            F.col(f"new.`{name}`") if name in (*keys, *insert_cols) else F.lit(None)
        )
        return F.when(is_matched, on_match).otherwise(on_insert).alias(name)

    return (
        source_df.alias("new")
        .join(
            target_df.withColumn("_matched", F.lit(True)).alias("old"),
            _key_join_condition(keys),
            "left",
        )
        .filter(~(is_matched & null_safe_equal([*keys, *update_cols], "new", "old")))
        .select(*[merge_column(name) for name in target_df.columns])
    )


@contextmanager
def refusing_repeated_keys(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the rows with a check that makes actions raise ``DuplicateKeyError`` on duplicate keys.

    The check is part of the query plan, so it needs no extra scan. It also needs no shuffle if the
    rows are already partitioned by key, as they are after deduplicating to the latest version.
    """
    key_count = F.count("*").over(Window.partitionBy(*keys))
    error_message = F.concat(
        F.lit(f"{_DUPLICATE_KEY_MESSAGE} "), F.to_json(F.struct(*keys))
    )
    uniqueness_check = F.assert_true(
        (F.col("_copies") == 1) | ~_keys_not_null(keys), error_message
    )
    try:
        yield rows.withColumn("_copies", key_count).filter(
            uniqueness_check.isNull()
        ).drop("_copies")
    except PySparkException as error:
        match = re.search(rf"{_DUPLICATE_KEY_MESSAGE} \{{.*\}}", str(error))
        if match:
            raise DuplicateKeyError(match.group()) from error
        raise


def _key_join_condition(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"new.`{key}` = old.`{key}`" for key in keys))


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, keys))
