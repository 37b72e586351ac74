"""Extend matches between suffixes with a common prefix (``head``) to exact repeated byte spans.

Inside a long repeat, entire contexts are equal, so comparing hashes is enough and no text is read.
Contexts with the same head differ only near the ends of a repeat. There, the bytes are fetched
once per distinct context and compared window by window. Hashes are 64-bit and are compared only
within one head or one chunk, so collisions do not grow quadratically with corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY_DDL,
    to_keyed_texts,
    inner_join_annotations,
)
from tillhouse.llm.expressions import let
from tillhouse.llm.packed import (
    CHUNK_BYTES,
    PackedBytes,
    positions_within_groups,
    split_batch,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.skew import lookup

# To limit skew, heads with more distinct contexts are split into pieces of about this size.
CONTEXTS_PER_PIECE = 4096


def find_repeated_spans(
    matches: DataFrame,
    docs: DataFrame,
    min_bytes: int,
    work: Workspace,
    piece_contexts: int = CONTEXTS_PER_PIECE,
) -> DataFrame:
    """Return possibly overlapping ``(document, start, end)`` spans covering repeated windows."""
    span_cols = ["document", "start", "end"]
    contexts = work.store(
        matches.groupBy("head", "context_hash").agg(
            F.count("*").alias("copies"), F.min(F.struct(*span_cols)).alias("place")
        )
    )
    full_matches = lookup(
        matches, contexts.filter("copies > 1"), "head", "context_hash", how="left_semi"
    )

    pieces = _pieces(_find_unresolved_contexts(contexts, piece_contexts, work), docs)
    candidates = work.store(_compare_contexts(pieces, min_bytes))
    # Each piece emits a window hash only once, so partitions stay small even for frequent windows.
    by_window_hash = Window.partitionBy("head", "window_hash")
    across_pieces = (
        candidates.filter("window_hash IS NOT NULL")
        .withColumn("pieces", F.count("*").over(by_window_hash))
        .filter("pieces > 1")
    )
    within_pieces = candidates.filter("window_hash IS NULL")
    return (
        full_matches.select(span_cols)
        .union(within_pieces.select(span_cols))
        .union(across_pieces.select(span_cols))
    )


def _find_unresolved_contexts(
    contexts: DataFrame, piece_contexts: int, work: Workspace
) -> DataFrame:
    """Collect the contexts whose bytes must be compared into a ``wanted`` array per document.

    These belong to heads with multiple distinct contexts, at least one of which occurs only once.
    """
    heads = work.store(
        contexts.groupBy("head")
        .agg(F.count("*").alias("contexts"), F.min("copies").alias("fewest"))
        .filter("contexts > 1 AND fewest = 1")
        .select("head", F.ceil(F.col("contexts") / piece_contexts).alias("pieces"))
    )
    piece = F.when(F.col("pieces") > 1, F.pmod("context_hash", "pieces")).alias("piece")
    return work.store(
        lookup(contexts, heads, "head", how="inner")
        .groupBy(F.col("place.document").alias("document"))
        .agg(
            F.collect_list(F.struct("head", piece, "place.start", "place.end")).alias(
                "wanted"
            )
        )
    )


def _pieces(unresolved: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch context bytes and group by ``head`` and ``piece``, which is null for unsplit heads."""

    def fetch_context(text: Column, span: Column) -> Column:
        data = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        context = F.struct("document", span["start"].alias("start"), data.alias("data"))
        return span.dropFields("start", "end").withField("context", context)

    def fetch_all_contexts(text: Column) -> Column:
        return F.transform("wanted", lambda span: fetch_context(text, span))

    return (
        inner_join_annotations(to_keyed_texts(docs), unresolved)
        .dropDuplicates(["document"])
        .select(F.inline(let(F.col("text").cast("binary"), fetch_all_contexts)))
        .groupBy("head", "piece")
        .agg(F.collect_list("context").alias("contexts"))
    )


def _compare_contexts(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return repeated spans within each piece, plus candidate windows to match across pieces.

    Only the cross-piece candidates have a non-null ``window_hash``.
    """

    def compare(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch["contexts"]).to_numpy() * 2 * min_bytes
            for chunk in split_batch(batch, sizes, CHUNK_BYTES):
                yield from _compare_chunk(chunk, min_bytes)

    return pieces.mapInArrow(
        compare,
        f"{DOCUMENT_KEY_DDL}, start int, end int, head bigint, window_hash bigint",
    )


def _compare_chunk(chunk: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    contexts = chunk["contexts"].flatten()
    piece_indices = np.repeat(
        np.arange(chunk.num_rows), pc.list_value_length(chunk["contexts"])
    )
    packed = PackedBytes(contexts.field("data"))
    n_windows = np.diff(packed.offsets) - min_bytes + 1
    context_indices = np.repeat(np.arange(len(contexts)), n_windows)
    window_offsets = positions_within_groups(n_windows)
    hashes = packed.window_hashes(min_bytes)[
        packed.offsets[context_indices] + window_offsets
    ].view(np.int64)
    starts = (
        contexts.field("start").to_numpy()[context_indices] + window_offsets
    ).astype(np.int32)

    def build_span_batch(
        first: np.ndarray, last: np.ndarray, window_hashes: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "document": contexts.field("document").take(context_indices[first]),
                "start": starts[first],
                "end": starts[last] + min_bytes,
                "head": chunk["head"].take(piece_indices[context_indices[first]]),
                "window_hash": window_hashes,
            }
        )

    order = np.argsort(hashes)
    equals_previous = np.append(False, np.diff(hashes[order]) == 0)
    repeated = np.sort(order[equals_previous | np.roll(equals_previous, -1)])
    is_run_start = (np.diff(repeated, prepend=-2) > 1) | (window_offsets[repeated] == 0)
    first = repeated[is_run_start]
    last = repeated[np.roll(is_run_start, -1)]
    yield build_span_batch(first, last, pa.nulls(len(first), pa.int64()))

    distinct = order[~equals_previous]
    is_split = chunk["piece"].is_valid().to_numpy(zero_copy_only=False)
    candidates = np.sort(distinct[is_split[piece_indices[context_indices[distinct]]]])
    yield build_span_batch(candidates, candidates, pa.array(hashes[candidates]))
