"""Minimizer-based sampling of the suffixes to index, without missing any long repeat.

A window is a substring of the minimum repeat length. Each window selects one of its positions, its
minimizer, based only on its content. Equal windows therefore select suffixes with a common prefix,
and only those need indexing (Grabowski and Raniszewski, "Sampled suffix array with minimizers",
2017). Adjacent windows usually share a minimizer: about 1 suffix in 70 is sampled for 200-byte
windows.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY_DDL, to_keyed_texts
from tillhouse.llm.packed import (
    CHUNK_BYTES,
    PackedBytes,
    mix64,
    matrix_to_binary_array,
    iter_text_chunks,
)

# A suffix's context is the document span covered by the windows that selected it.
CONTEXT_SCHEMA = f"{DOCUMENT_KEY_DDL}, start int, end int, context_hash bigint"

_POSITION_MASK = np.uint64((1 << 32) - 1)


def sample_suffixes(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each sampled suffix's context and ``head``, the prefix used as its sort key.

    Every window belongs to exactly one context and contains the entire head of that suffix.
    """
    head_bytes = max(min_bytes // 5, min(min_bytes, 8))

    def sample(batches):
        for batch in iter_text_chunks(batches):
            packed = PackedBytes(batch["text"])
            row_indices, starts, ends, suffix_starts = _find_contexts(
                packed, min_bytes, head_bytes
            )
            heads = sliding_window_view(
                np.frombuffer(packed.data, np.uint8), head_bytes
            )[suffix_starts]
            shift = (
                batch["offset"].to_numpy()[row_indices] - packed.offsets[row_indices]
            )
            yield pa.record_batch(
                {
                    "head": matrix_to_binary_array(heads).cast(pa.binary()),
                    "document": batch["document"].take(row_indices),
                    "start": (starts + shift).astype(np.int32),
                    "end": (ends + shift).astype(np.int32),
                    "context_hash": packed.hashes(starts, ends).view(np.int64),
                }
            )

    return _split_into_segments(docs, min_bytes).mapInArrow(
        sample, f"head binary, {CONTEXT_SCHEMA}"
    )


def _split_into_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size segments that overlap so each window fits in exactly one."""
    data = F.col("text").cast("binary")
    last_window_start = F.octet_length(data) - min_bytes
    offsets = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(CHUNK_BYTES)),
    )
    return (
        to_keyed_texts(docs)
        .select("document", data.alias("data"), offsets.alias("offsets"))
        .select("document", "data", F.explode("offsets").alias("offset"))
        .withColumn(
            "text",
            F.substring("data", F.col("offset") + 1, CHUNK_BYTES + min_bytes - 1),
        )
        .drop("data")
    )


def _find_contexts(
    packed: PackedBytes, min_bytes: int, head_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end and suffix start per run of windows sharing a minimizer."""
    ranks = mix64(packed.grams(head_bytes)) & ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    minimizers = _sliding_minimum(ranks, min_bytes - head_bytes + 1)[
        : len(ranks) - min_bytes + 1
    ]

    past_last_window = packed.offsets[1:] - min_bytes + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[packed.offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(packed.offsets, boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < past_last_window[row_indices])
    starts = boundaries[valid_runs]
    ends = boundaries[valid_runs + 1] + min_bytes - 1
    return (
        row_indices[valid_runs],
        starts,
        ends,
        (minimizers[starts] & _POSITION_MASK).view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
