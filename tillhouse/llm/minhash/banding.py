"""Tensored LSH banding: build many hash tables from a small number of MinHash values.

Each document gets a left and a right collection of half keys, each combining a few MinHash values.
Every (left, right) pair is the document's bucket key in one table. The number of MinHash values
needed for ``m * m`` tables is therefore linear in ``m``, whereas standard banding computes new
values for every table. See Christiani, "Fast locality-sensitive hashing frameworks for approximate
near neighbor search" (2019).
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY_DDL
from tillhouse.llm.minhash.shingles import SimilarityConfig
from tillhouse.llm.packed import (
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_text_chunks,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.skew import lookup


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: ``half_keys`` half keys per side, each built from ``hashes`` MinHash values.

    The defaults produce 400 tables from 120 MinHash values instead of 2,400. The false negative
    rate is 1 in 29,000 pairs at a Jaccard similarity of 0.75, and 1 in 850,000 at 0.8.
    """

    half_keys: int = 20
    hashes: int = 3
    seed: int = 0

    def recall(self, jaccard: float) -> float:
        """Return the probability that two sets share a bucket in at least one table."""
        return (1 - (1 - jaccard**self.hashes) ** self.half_keys) ** 2

    def halves(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of left and right half keys per shingle set. Sets must be non-empty."""
        shape = (2 * self.half_keys, self.hashes)
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        minhashes = np.empty((*shape, len(starts)), np.uint32)
        for index, multiplier in np.ndenumerate(multipliers | 1):
            np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts, out=minhashes[index]
            )
        keys = mix64(np.arange(shape[0], dtype=np.uint64))[:, None]
        for i in range(self.hashes):
            keys = mix64(keys + minhashes[:, i])
        return keys.T


def compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, banding: BandingConfig
) -> DataFrame:
    """Compute ``n_shingles``, ``set_digest`` and ``halves`` for each ``document`` in one pass."""

    def sketch_batches(batches):
        for batch in iter_text_chunks(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            half_keys = banding.halves(shingles, offsets[:-1][sizes > 0])
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": sizes,
                    "set_digest": [
                        blake2b(shingle_set, digest_size=16).digest()
                        for shingle_set in shingle_sets
                    ],
                    "halves": to_list_array(
                        half_keys.ravel(),
                        counts_to_offsets((sizes > 0) * half_keys.shape[1]),
                    ),
                }
            )

    schema = f"{DOCUMENT_KEY_DDL}, n_shingles bigint, set_digest binary, halves array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def find_bucket_members(
    sketches: DataFrame, banding: BandingConfig, work: Workspace
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for every member of a bucket with multiple nodes.

    The pivot is the member whose half keys are most widely shared. Among variants of the same
    text, this is the one closest to the original.
    """
    members = (
        _find_shared_half_keys(sketches, banding, work)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(F.xxhash64("left", "right").alias("bucket"), "node", "centrality")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.max_by("node", F.struct("centrality", "node")).alias("pivot"),
    )
    pivots = work.store(buckets.filter("size > 1").drop("size"))
    return work.store(lookup(members.drop("centrality"), pivots, "bucket", how="inner"))


def find_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the pivot ``b`` that it shares the most buckets with."""
    return (
        members.filter("node != pivot")
        .groupBy(F.col("node").alias("a"), "pivot")
        .count()
        .groupBy("a")
        .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    )


def _find_shared_half_keys(
    sketches: DataFrame, banding: BandingConfig, work: Workspace
) -> DataFrame:
    """Return each node's shared half keys, ``lefts`` and ``rights``, for building bucket keys.

    Half keys unique to one node are dropped because they can only produce singleton buckets. Half
    keys shared by the same set of nodes produce identical buckets, so they are deduplicated by
    replacing each with a hash of its node set.
    """
    half_keys = sketches.select("node", F.posexplode("halves").alias("place", "half"))
    key_counts = half_keys.groupBy("half").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("name")
    )
    shared_keys = work.store(key_counts.filter("holders > 1"))
    is_left = F.col("place") < banding.half_keys
    return work.store(
        lookup(half_keys, shared_keys, "half", how="inner")
        .groupBy("node")
        .agg(
            F.collect_set(F.when(is_left, F.col("name"))).alias("lefts"),
            F.collect_set(F.when(~is_left, F.col("name"))).alias("rights"),
            F.sum("holders").alias("centrality"),
        )
    )
