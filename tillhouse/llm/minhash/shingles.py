"""The sets that documents are compared by, and the comparison itself."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.packed import (
    WORD_BYTE_TABLE,
    PackedBytes,
    distinct_within_groups,
    mix64,
    counts_to_offsets,
    positions_within_groups,
    iter_text_chunks,
)
from tillhouse.operators.skew import lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are alike if their word shingles have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space, with A to Z lower-cased. A text with fewer words than
    a shingle has them all as its one shingle, and a text without words has none.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def is_enough(self, common, size_a, size_b):
        """Whether sets with so many shingles in common are alike; for arrays or for columns."""
        return 100 * common >= self.percent * (size_a + size_b - common)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts' distinct shingles as ascending 64-bit hashes, and each text's offset."""
        packed = PackedBytes(pc.ascii_lower(texts))
        starts, ends, offsets = packed.runs(WORD_BYTE_TABLE)
        words = np.append(
            packed.hashes(starts, ends), np.zeros(self.shingle_words, np.uint64)
        )
        n_words = np.diff(offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        firsts = np.repeat(offsets[:-1], counts) + positions_within_groups(counts)
        available = np.repeat(n_words, counts)
        shingles = np.zeros(len(firsts), np.uint64)
        for step in range(self.shingle_words):
            shingles = mix64(shingles + words[firsts + step] * (step < available))
        return distinct_within_groups(shingles, counts_to_offsets(counts))


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The stored pairs of nodes ``(a, b)`` whose full sets are alike, given each node's text."""

    def sets_of(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        shingles, offsets = similarity.shingle_sets(texts)
        return np.split(shingles, offsets[1:-1]), np.diff(offsets)

    def confirm(batches):
        for batch in iter_text_chunks(batches, "text_a", "text_b"):
            sets_a, sizes_a = sets_of(batch["text_a"])
            sets_b, sizes_b = sets_of(batch["text_b"])
            common = [
                len(np.intersect1d(a, b, assume_unique=True))
                for a, b in zip(sets_a, sets_b)
            ]
            are_alike = similarity.is_enough(np.array(common), sizes_a, sizes_b)
            yield batch.select(["a", "b"]).filter(are_alike)

    texts = texts.select("node", "text")
    one_side = lookup(pairs, texts.toDF("a", "text_a"), "a", how="inner")
    both_sides = lookup(
        one_side, texts.toDF("b", "text_b"), "b", how="inner", keys_from=pairs
    )
    return both_sides.mapInArrow(confirm, "a bigint, b bigint")
