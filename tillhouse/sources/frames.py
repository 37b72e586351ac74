"""Schema and DataFrame utilities."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import settings
from tillhouse.entities import Schema

# Spark estimates a source of unknown size in the exabyte range.
_UNKNOWN_SIZE_BYTES = 1 << 52

_PARTITION_COUNT_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, in order, cast to the declared types."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items()]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_records(
    spark: SparkSession, schema: Schema, *records: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with one row per record, filling missing fields with null."""
    rows = [[record.get(name) for name in schema] for record in records]
    return create_local_df(spark, create_empty_df(spark, schema).schema, rows)


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf relations, so joins do not inflate the estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def is_large(df: DataFrame) -> bool:
    return estimate_input_bytes(df) > settings.get_task_bytes(df.sparkSession)


def estimate_task_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the tasks needed to bound task size if the input grows by ``expansion_factor``."""
    spark = df.sparkSession
    required_tasks = math.ceil(
        expansion_factor * estimate_input_bytes(df) / settings.get_task_bytes(spark)
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def limit_task_size(
    df: DataFrame, expansion_factor: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size by scaling the partition count with the input.

    Unlike a repartition, this preserves partial aggregation before the shuffle. It applies to all
    actions the session runs while it is active, and never makes their tasks fewer or larger.
    """
    if not is_large(df):
        return nullcontext()
    spark = df.sparkSession
    num_partitions = max(
        estimate_task_count(df, expansion_factor),
        settings.get_shuffle_partitions(spark),
    )
    task_bytes = settings.get_task_bytes(spark)
    size_overrides = {
        name: str(min(task_bytes, settings.get_size_in_bytes(spark, name)))
        for name in _PARTITION_SIZE_CONFIGS
    }
    return settings.overridden_jointly(
        spark,
        size_overrides | dict.fromkeys(_PARTITION_COUNT_CONFIGS, str(num_partitions)),
    )
