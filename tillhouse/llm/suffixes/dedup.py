"""Remove every byte covered by a long substring that occurs more than once in the corpus.

Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. All occurrences
are removed, including the first, whether they are in one document or several, and even if they
overlap. Repeats are detected on the input only, not on the text left after removal. The result
does not depend on how the corpus is batched.

Null, empty and short texts have nothing to remove. A duplicate row counts as the same document,
not as a second occurrence of its text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.llm.documents import to_keyed_texts, left_join_annotations
from tillhouse.llm.expressions import concat_binary, let
from tillhouse.llm.spans import map_gaps, merge_spans, spans_or_empty
from tillhouse.llm.suffixes.extension import CONTEXTS_PER_PIECE, find_repeated_spans
from tillhouse.llm.suffixes.index import MIN_BYTES, SuffixIndex
from tillhouse.llm.workspace import materialize_for_session, workspace

NUM_BATCHES = 4


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = NUM_BATCHES
) -> DataFrame:
    """Index a corpus in equal batches and return the same output as ``remove_indexed_repeats``.

    Only one batch's suffixes are shuffled at a time, so more batches need less shuffle space.
    """
    if batches < 1:
        raise ValueError("the corpus needs at least one batch")
    spark = docs.sparkSession
    document_batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    shards = settings.get_shuffle_partitions(spark)
    with workspace(spark) as work:
        # Delete the index levels to free disk space before any text is shuffled.
        with workspace(spark) as index_work:
            index = SuffixIndex(spark, index_work.new_folder().path, shards, min_bytes)
            for batch in range(batches):
                index.add(docs.filter(document_batch == batch))
            matches = work.store(index.matches())
        return _remove_repeated_spans(
            docs, find_repeated_spans(matches, docs, min_bytes, work)
        )


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, piece_contexts: int = CONTEXTS_PER_PIECE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and ``kept_bytes`` for every row.

    ``docs`` must be the full set of indexed documents. A span may end inside a multi-byte
    character, so ``kept_bytes`` may not be valid UTF-8.
    """
    with workspace(docs.sparkSession) as work:
        matches = work.store(index.matches())
        repeated_spans = find_repeated_spans(
            matches, docs, index.min_bytes, work, piece_contexts
        )
        return _remove_repeated_spans(docs, repeated_spans)


def _remove_repeated_spans(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    merged_spans = materialize_for_session(merge_spans(repeated_spans))
    spans = spans_or_empty("spans")
    n_bytes = F.octet_length("text")
    kept_slices = let(
        F.col("text").cast("binary"), lambda data: map_gaps(spans, n_bytes, data.substr)
    )
    return left_join_annotations(to_keyed_texts(docs), merged_spans).select(
        "document.doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        concat_binary(kept_slices).alias("kept_bytes"),
    )
