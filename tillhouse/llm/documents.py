"""Compact document keys, and joins that attach annotations to documents with minimal shuffling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import null_to_empty
from tillhouse.operators.sieve import split_by_bloom_filter

DOCUMENT_KEY_DDL = "document struct<doc_id: bigint, text_hash: bigint>"


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Return the document's join key. It is never null, so rows with a null id still match."""
    return F.struct(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.xxhash64(null_to_empty(text_col)).alias("text_hash"),
    ).alias("document")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), null_to_empty("text").alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key, with all input columns nested in ``row`` to avoid collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def first_row_per_key(df: DataFrame, key: str, *order_by: str | Column) -> DataFrame:
    """Return the first row for each key. Spark prunes rows within each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def row_tiebreaker() -> Column:
    """Return a hash of ``row`` to use as the final sort key. Works for any column types."""
    return F.xxhash64(F.col("row").cast("string"))


def inner_join_annotations(df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Inner join on ``document`` with materialized annotations for a subset of the documents."""
    candidates_df, _ = split_by_bloom_filter(df, annotations_df, "document")
    return candidates_df.join(annotations_df, "document")


def left_join_annotations(df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join on ``document``, using a Bloom filter so most unmatched rows skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, annotations_df, "document")
    return candidates_df.join(annotations_df, "document", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
