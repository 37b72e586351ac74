"""Tuning settings read from the Spark session. They affect partitioning, never results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tillhouse.hotKeyRows"
KEY_BUCKETS = "spark.tillhouse.keyBuckets"
TASK_BYTES = "spark.tillhouse.taskBytes"

_overrides: dict[tuple[str, ...], ExitStack] = {}
_override_ref_counts: Counter[tuple[str, ...]] = Counter()
_overrides_lock = threading.Lock()


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def get_key_buckets(spark: SparkSession) -> int:
    """Return the bucket count for hash-partitioned tables. It is fixed once a table exists."""
    return int(spark.conf.get(KEY_BUCKETS, "8"))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target on-disk bytes per sort or aggregation task.

    The same data is many times larger in memory.
    """
    return int(spark.conf.get(TASK_BYTES, str(8 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jconf.numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto broadcast join threshold, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_size_in_bytes(spark: SparkSession, config_key: str) -> int:
    """Return a Spark size setting, such as ``128m``, in bytes."""
    return spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(config_key)
    )


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def overridden_jointly(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Reference-counted ``overridden`` for concurrent use. The last exit restores the settings."""
    key = (spark._jsparkSession.sessionUUID(), *values)
    with _overrides_lock:
        _overrides.setdefault(key, ExitStack()).enter_context(overridden(spark, values))
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                _overrides.pop(key).close()
