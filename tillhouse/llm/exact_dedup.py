"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are duplicates if they are identical after ASCII lowercasing. Documents are grouped by length,
then those that share a length are grouped by prefix hash, and only those that still collide have
their full text normalized and hashed. The refinement does not shuffle any text.

Null and empty texts are considered equal. A repeated row counts as an additional duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import first_row_per_key, row_tiebreaker
from tillhouse.llm.expressions import ascii_lower, null_to_empty
from tillhouse.llm.workspace import materialize_for_session, workspace
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.operators.skew import lookup

# Long enough to extend past boilerplate headers shared by unrelated documents.
PREFIX_CHARS = 128

_COARSE_KEYS = ("n_bytes", "prefix_hash")


def text_digest(text_col: str = "text") -> Column:
    """Return the hex-encoded SHA-256 of the normalized text."""
    return F.sha2(ascii_lower(null_to_empty(text_col)), 256)


def exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    The largest id in each duplicate group is kept, with null as the smallest id. Rows that tie on
    that id are all marked as kept.
    """
    candidates_df, unique_df = _split_duplicate_candidates(docs, prefix_chars)
    projected_row = F.struct(
        *[F.col("row")[name].alias(name) for name in ("doc_id", *carry)]
    ).alias("row")
    digests_df = materialize_for_session(candidates_df.select(projected_row, "digest"))
    groups_df = materialize_for_session(
        digests_df.groupBy("digest").agg(
            F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    singletons_df = unique_df.select(projected_row).selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size"
    )
    return singletons_df.unionByName(
        lookup(digests_df, groups_df, "digest").drop("digest")
    ).select(
        "row.doc_id",
        "keep_id",
        "group_size",
        F.expr("row.doc_id <=> keep_id").alias("kept"),
        *[F.col("row")[name].alias(name) for name in carry],
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per text: the one with the largest id, even if that row is repeated."""
    candidates_df, unique_df = _split_duplicate_candidates(docs, prefix_chars)
    deduplicated_df = first_row_per_key(
        candidates_df, "digest", F.desc("row.doc_id"), row_tiebreaker()
    )
    return unique_df.union(deduplicated_df.select("row")).select("row.*")


def _split_duplicate_candidates(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates, with their ``digest``, and rows known to be unique."""
    text = null_to_empty("text")
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(ascii_lower(F.left(text, F.lit(prefix_chars)))).alias("prefix_hash"),
    )
    with workspace(docs.sparkSession) as scratch:
        keys_df = scratch.store(keyed_df.select(*_COARSE_KEYS))
        duplicate_lengths_df = scratch.store(_find_duplicate_keys(keys_df, "n_bytes"))
        length_matches_df = lookup(
            keys_df, duplicate_lengths_df, "n_bytes", how="left_semi"
        )
        duplicate_prefixes_df = materialize_for_session(
            _find_duplicate_keys(length_matches_df, *_COARSE_KEYS)
        )
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df, duplicate_prefixes_df, *_COARSE_KEYS
    )
    digest = F.unhex(text_digest("row.text"))
    return candidates_df.select("row", digest.alias("digest")), unique_df.select("row")


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").drop("count")
