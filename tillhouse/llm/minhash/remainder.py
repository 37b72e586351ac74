"""Generate the candidate pairs that remain after each node has been compared with a pivot.

Buckets whose members are already in one component cannot merge anything and are skipped. The
other buckets can be very large, for example when many unrelated documents share boilerplate, so
their pairs are never enumerated. Instead, three filters prune almost all of them without
introducing false negatives:

* Prefix filter: with shingles sorted by ascending frequency, two similar sets must share a shingle
  early enough to still reach the required overlap (Xiao et al., "Efficient similarity joins for
  near duplicate detection", 2008). Boilerplate shingles are frequent and fall outside the prefix.
* Component filter: nodes that are already connected do not need to be compared.
* Bitmap filter: each set is hashed into a bitmap with XOR. The Hamming distance between two
  bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap
  filter", 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.minhash.shingles import SimilarityConfig
from tillhouse.llm.packed import (
    to_list_array,
    offsets_to_group_ids,
    matrix_to_list_array,
    iter_text_chunks,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.skew import lookup

# The self-join on each prefix shingle is split into tiles of roughly this many nodes per side.
TILE_NODES = 1024

_BITMAP_WORDS = 16


def find_unresolved_nodes(
    members: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that span multiple components."""
    member_components = work.store(
        members.join(components, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    bucket_flags = member_components.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = work.store(bucket_flags.filter("mixed").select("bucket"))
    return (
        lookup(member_components, mixed_buckets, "bucket", how="left_semi")
        .select("node", "component")
        .distinct()
    )


def find_remaining_pairs(
    texts: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that pass all three filters.

    ``texts`` must have ``node``, ``component`` and ``text`` columns.
    """
    shingle_sets = work.store(_build_sets_and_bitmaps(texts, similarity))
    prefixes = work.store(_select_prefix_shingles(shingle_sets, similarity, work))
    postings = work.store(
        lookup(
            prefixes,
            work.store(_plan_tiles(prefixes, tile_nodes)),
            "shingle",
            how="inner",
        ).join(shingle_sets.select("node", "bitmap"), "node")
    )
    # Every cross-component pair has at least one node outside the shingle's largest component.
    left_df = _replicate_to_tiles(
        postings.filter("component != largest"), one_of="row", all_of="column"
    )
    right_df = _replicate_to_tiles(postings, one_of="column", all_of="row")
    return (
        left_df.alias("a")
        .join(right_df.alias("b"), ["shingle", "row", "column"])
        .filter(
            "a.component != b.component AND (b.component = b.largest OR a.node < b.node)"
        )
        .filter(_passes_similarity_bounds(similarity))
        .selectExpr("a.node AS a", "b.node AS b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _build_sets_and_bitmaps(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def encode_batches(batches):
        for batch in iter_text_chunks(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            bitmaps = np.zeros((batch.num_rows, _BITMAP_WORDS), np.uint64)
            word_indices = (
                offsets_to_group_ids(offsets),
                (shingles >> 6) % _BITMAP_WORDS,
            )
            np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "component": batch["component"],
                    "size": np.diff(offsets),
                    "shingles": to_list_array(shingles, offsets),
                    "bitmap": matrix_to_list_array(bitmaps),
                }
            )

    array_fields = "shingles array<bigint>, bitmap array<bigint>"
    return texts.mapInArrow(
        encode_batches, f"node bigint, component bigint, size bigint, {array_fields}"
    )


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest it shares with a similar set.

    ``rest`` is the number of shingles from this one onward in ascending frequency order.
    """
    postings = shingle_sets.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = work.store(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return (
        lookup(postings, shared_shingles, "shingle", how="inner")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("rest") >= similarity.percent * F.col("size"))
        .drop("count")
    )


def _plan_tiles(prefixes: DataFrame, tile_nodes: int) -> DataFrame:
    """Return the ``largest`` component and tile grid size for each multi-component shingle."""
    total_count = F.sum("count")
    largest_count = F.max("count")
    return (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil((total_count - largest_count) / tile_nodes).alias("rows"),
            F.ceil(total_count / tile_nodes).alias("columns"),
        )
        .filter(F.col("rows") > 0)
    )


def _replicate_to_tiles(postings: DataFrame, one_of: str, all_of: str) -> DataFrame:
    """Hash each row to one tile index on the ``one_of`` axis and replicate it along ``all_of``."""
    all_indices = F.explode(F.sequence(F.lit(0), F.col(f"{all_of}s") - 1))
    hashed_index = F.pmod(F.xxhash64("node"), F.col(f"{one_of}s"))
    return postings.withColumn(one_of, hashed_index).withColumn(all_of, all_indices)


def _passes_similarity_bounds(similarity: SimilarityConfig) -> Column:
    sizes = F.col("a.size"), F.col("b.size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
        )
    )
    positional_filter = similarity.is_enough(F.least("a.rest", "b.rest"), *sizes)
    return positional_filter & similarity.is_enough(
        (sizes[0] + sizes[1] - hamming_distance) / 2, *sizes
    )
