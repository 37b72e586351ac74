"""As-of (point-in-time) join of rows to the version in effect at each row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.operators.ordered import previous_non_null, with_running_aggregates
from tillhouse.operators.skew import lookup, salt
from tillhouse.sources.scratch import materialize

# A history of up to this many versions is small enough to join to each row as an array.
SHORT_HISTORY = 64


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's timestamp.

    Keys with a short history use ``lookup``, to which ``keys_from`` is forwarded. For the
    remaining keys, rows and versions are unioned into a timeline, whose cost is linear in both.
    ``at`` must not be null, and versions must be unique by key and ``valid_from``.
    """
    attribute_cols = [name for name in versions.columns if name not in keys]
    versions = versions.dropna(subset=[*keys, valid_from]).select(
        *keys, F.col(valid_from).alias(at), F.struct(*attribute_cols).alias("_version")
    )
    version_counts_df = versions.groupBy(*keys).count()
    long_history_keys_df = materialize(
        version_counts_df.filter(F.col("count") > SHORT_HISTORY).drop("count")
    )
    if long_history_keys_df.isEmpty():
        return _as_of_join_by_lookup(rows, versions, keys, at, keys_from).select(
            *rows.columns, "_known.*"
        )

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        return (
            lookup(rows, long_history_keys_df, *keys, how=how, keys_from=keys_from),
            lookup(versions, long_history_keys_df, *keys, how=how),
        )

    short_history_df = _as_of_join_by_lookup(
        *filter_inputs("left_anti"), keys, at, keys_from
    ).select(*rows.columns, "_known.*")
    return short_history_df.union(
        _by_timeline(*filter_inputs("left_semi"), keys, at).select(
            *rows.columns, "_known.*"
        )
    )


def _as_of_join_by_lookup(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    keys_from: DataFrame | None,
) -> DataFrame:
    versions_desc = F.sort_array(F.collect_list(F.struct(at, "_version")), asc=False)
    histories_df = versions.groupBy(*keys).agg(versions_desc.alias("_history"))
    effective_version = F.get(
        F.filter("_history", lambda version: version[at] <= F.col(at)), 0
    )
    joined_df = lookup(rows, histories_df, *keys, keys_from=keys_from)
    return joined_df.withColumn("_known", effective_version["_version"])


def _by_timeline(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    # Rows sort after a version with the same timestamp, and are salted so a hot timestamp can be split.
    num_salt_buckets = settings.get_shuffle_partitions(rows.sparkSession)
    timeline_df = rows.withColumn(
        "_turn", 1 + salt(F.lit(num_salt_buckets))
    ).unionByName(versions.withColumn("_turn", F.lit(0)), allowMissingColumns=True)
    effective_version = previous_non_null(F.col("_version"))
    filled_df = with_running_aggregates(
        materialize(timeline_df), keys, [at, "_turn"], _known=effective_version
    )
    return filled_df.filter("_turn > 0")
