"""Incremental reads of a source's bronze directory, handling schema drift between files."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.entities import INGESTION_TIME_COL, Entity, Field
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.inputs import (
    Location,
    cast_column,
    exact_path,
    read_files,
    require_columns,
)

# A partition such as ``ingestion_date=2025-01-31`` contains no rows timestamped after that date.
INGESTION_DATE = "ingestion_date"

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def read_bronze(
    spark: SparkSession,
    location: Location,
    entity: Entity,
    since: datetime = datetime.min,
) -> DataFrame:
    """Read the raw rows under a directory, pruning partitions dated before ``since``.

    If a file stores a string field as a native number, boolean, date or timestamp, the raw column
    holds its string form, and the field's ``typed_column`` keeps the typed value for cleaning and
    tie-breaking.
    """
    declared_schema = {field.name: field.raw_type for field in entity.fields}
    declared_schema[entity.stamp] = "timestamp_ntz"
    all_uris = read_files(spark, location, declared_schema).inputFiles()
    recent_uris = sorted(
        (uri for uri in all_uris if not _is_dated_before(uri, since)),
        key=_write_job_sort_key,
    )
    paths = list(map(exact_path, recent_uris))
    if not paths:
        return create_empty_df(spark, entity.raw_schema)
    if location.format in _SELF_DESCRIBING_FORMATS:
        source_dfs = _read_grouped_by_schema(spark, location, paths)
    else:
        source_dfs = [read_files(spark, location, declared_schema, paths)]
    raw_dfs = [_to_raw_schema(df, entity, location) for df in source_dfs]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs)


def _is_dated_before(uri: str, since: datetime) -> bool:
    date_match = re.search(rf"/{INGESTION_DATE}=(\d{{4}}-\d\d-\d\d)/", uri)
    return bool(date_match) and date_match[1] < since.date().isoformat()


def _write_job_sort_key(uri: str) -> str:
    """Strip the part number so that files from the same write job sort together."""
    return re.sub(r"/part-\d+-", "/", uri)


def _read_grouped_by_schema(
    spark: SparkSession, location: Location, paths: Sequence[str]
) -> list[DataFrame]:
    """Read the files in groups with compatible schemas.

    Schema merging compares file footers on the executors. Source types rarely change, so
    bisecting the list on a merge failure finds the few points where they did.
    """
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    try:
        return [reader.options(**location.options).load(list(paths), location.format)]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    middle = len(paths) // 2
    return _read_grouped_by_schema(
        spark, location, paths[:middle]
    ) + _read_grouped_by_schema(spark, location, paths[middle:])


def _to_raw_schema(df: DataFrame, entity: Entity, location: Location) -> DataFrame:
    required_cols = [field.name for field in entity.fields if not field.optional]
    require_columns(df, [*required_cols, entity.stamp], location)
    columns = [cast_column(df, field.name, field.raw_type) for field in entity.fields]
    columns.append(
        cast_column(df, entity.stamp, "timestamp_ntz").alias(INGESTION_TIME_COL)
    )
    non_string_cols = {name for name, dtype in df.dtypes if dtype != "string"}
    typed_fields = [
        f for f in entity.fields if f.raw_type == "string" and f.name in non_string_cols
    ]
    return df.select(
        *columns, *[_typed_value_struct(df, field) for field in typed_fields]
    )


def _typed_value_struct(df: DataFrame, field: Field) -> Column:
    """Build a struct of the source ``number`` (null if non-numeric) and the cleaned ``value``."""
    source_type = df.schema[field.name].dataType
    is_numeric = isinstance(source_type, NumericType)
    number = F.col(field.name) if is_numeric else F.lit(None)
    is_timestamp = source_type.simpleString().startswith("timestamp")
    if (
        is_numeric
        and field.type == "double"
        or is_timestamp
        and field.type in ("date", "timestamp_ntz")
    ):
        source_value = cast_column(
            df, field.name, "double" if is_numeric else "timestamp_ntz"
        )
        value = source_value.cast(field.type)
    else:
        value = field.clean(cast_column(df, field.name, "string"))
    return F.struct(number.cast("double").alias("number"), value.alias("value")).alias(
        field.typed_column
    )
