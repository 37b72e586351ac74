"""Access to external data: file directories and pipeline metadata tables."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import Schema
from tillhouse.functions.times import ntz_to_ltz, ltz_to_ntz
from tillhouse.sources.folders import Folder
from tillhouse.sources.frames import to_ddl

CONTROL_SCHEMA = {
    "source_name": "string",
    "pipeline_name": "string",
    "last_watermark_value": "timestamp_ntz",
}
AUDIT_SCHEMA = {
    "run_id": "string",
    "pipeline_name": "string",
    "source_name": "string",
    "activity_name": "string",
    "status": "string",
    "error_message": "string",
    "logged_at": "timestamp_ntz",
}
LANDING_SCHEMA = {
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "content": "string",
}
TRACKING_SCHEMA = {
    "file_name": "string",
    "source_name": "string",
    "status": "string",
    "processed_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Location:
    """The path, format and reader options of an input, including any credentials.

    For a database table, use ``format="jdbc"``, no path, and the ``url`` and ``dbtable`` options.
    Options are excluded from ``repr`` to keep credentials out of logs.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        # By default, JDBC interprets timestamps without a time zone in the JVM's time zone.
        defaults = {"preferTimestampNTZ": "true"} if self.format == "jdbc" else {}
        return {**defaults, **self.options}


def read_table(spark: SparkSession, location: Location, schema: Schema) -> DataFrame:
    """Read a table with its source schema and cast the columns to the declared types."""
    df = spark.read.load(location.path, location.format, **location.reader_options())
    require_columns(df, schema, location)
    return df.select(*[cast_column(df, name, dtype) for name, dtype in schema.items()])


def append_rows(df: DataFrame, location: Location) -> None:
    """Append a small DataFrame to a table that may have concurrent writers.

    Concurrent Spark appends to one directory would share a temporary subdirectory, so the file is
    written to a staging directory and then moved into the table under its unique name.
    """
    writer = df.coalesce(1).write.format(location.format).options(**location.options)
    if location.path is None:
        writer.save(mode="append")
        return
    table_dir = Folder(df.sparkSession, location.path)
    with table_dir.workspace() as staging_dir:
        writer.save(staging_dir.path)
        for name in staging_dir.names("part-"):
            (staging_dir / name).rename_to(table_dir / name)


def require_columns(df: DataFrame, names: Iterable[str], location: Location) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}")


def read_files(
    spark: SparkSession,
    location: Location,
    schema: Schema,
    paths: list[str] | None = None,
) -> DataFrame:
    """Read a directory tree, or only ``paths``, with an explicit schema and no partition discovery."""
    return (
        spark.read.format(location.format)
        .schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .options(**location.options)
        .load(paths or location.path)
    )


def exact_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so it is read literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def relative_file_path(
    spark: SparkSession, root: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    encoded_path = F.substr(F.col(path_col), F.lit(len(Folder(spark, root).uri()) + 2))
    # A plus sign is literal in a path, so escape it or url_decode would turn it into a space.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def cast_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column to ``target_type``, or return null if the column is missing.

    Casts to string use the formats that the cleaning step expects.
    """
    source_type = dict(df.dtypes).get(name)
    value = F.col(name) if source_type else F.lit(None)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        value = ltz_to_ntz(value)
    elif (source_type, target_type) == ("boolean", "string"):
        value = value.cast("int")
    elif (source_type, target_type) == ("timestamp", "string"):
        value = F.unix_millis(value)
    elif (source_type, target_type) == ("timestamp_ntz", "string"):
        value = F.unix_millis(ntz_to_ltz(value))
    return value.try_cast(target_type).alias(name)
