"""Per-folder row statistics for a bronze directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import INGESTION_TIME_COL, Entity
from tillhouse.sources.inputs import Location, read_files, relative_file_path


def summarize_by_folder(
    spark: SparkSession, location: Location, entity: Entity
) -> DataFrame:
    """Return the row count, ingestion time range and column count per folder, at any depth."""
    df = read_files(spark, location, entity.raw_schema)
    # Aggregate by file first, so that each path is decoded once rather than once per row.
    file_stats_df = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"),
        F.min(INGESTION_TIME_COL).alias("first"),
        F.max(INGESTION_TIME_COL).alias("last"),
    )
    folder = F.regexp_extract(
        relative_file_path(spark, location.path, "file"), "(.*)/", 1
    )
    return file_stats_df.groupBy(folder.alias("folder")).agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_ingestion"),
        F.max("last").alias("last_ingestion"),
        F.lit(len(df.columns)).alias("column_count"),
    )
