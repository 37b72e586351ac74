"""Deduplicate repeated passages using sliding windows of lines.

By default, every three consecutive lines form a window. Among identical windows across the corpus,
the first occurrence is kept, ordered by id (nulls first) and then position in the document. Every
line covered by a later occurrence is removed, so a repeated passage of any length is removed whole.

Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are
excluded from windows and are only removed inside a removed passage. Duplicates are detected on the
original input, not after removal. Text with too few lines, such as null or empty, is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import to_keyed_rows, to_keyed_texts, left_join_annotations
from tillhouse.llm.expressions import indices, let, null_to_empty
from tillhouse.llm.packed import WHITE_SPACE
from tillhouse.llm.spans import total_span_length, map_gaps, merge_spans, spans_or_empty
from tillhouse.llm.workspace import materialize_for_session, workspace
from tillhouse.operators.skew import lookup

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``spans`` per row.

    ``spans`` holds the removed line ranges, zero-based and end-exclusive.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    annotated_df = left_join_annotations(
        to_keyed_rows(docs.select("doc_id", "text")),
        _find_repeated_spans(docs, window_lines),
    )
    text = F.col("row.text")
    lines = _split_lines(null_to_empty("row.text"))
    spans = spans_or_empty("spans")
    return annotated_df.select(
        "document.doc_id",
        F.when(F.isnull("spans"), text)
        .otherwise(_remove_line_spans(lines, spans))
        .alias("text"),
        F.when(text != "", F.size(lines)).otherwise(0).cast("bigint").alias("n_lines"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
    )


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    position = F.struct("document", "start")
    with workspace(docs.sparkSession) as scratch:
        windows_df = scratch.store(
            to_keyed_texts(docs).select(
                "document", F.inline(_hash_line_windows(F.col("text"), window_lines))
            )
        )
        counts_df = windows_df.groupBy("key").agg(
            F.count("*").alias("n"), F.min(position).alias("first")
        )
        duplicate_keys_df = scratch.store(counts_df.filter("n > 1").drop("n"))
        duplicates_df = lookup(
            windows_df, duplicate_keys_df, "key", how="inner"
        ).filter(position != F.col("first"))
        return materialize_for_session(merge_spans(duplicates_df))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's 128-bit hash key, start line and exclusive end line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        def hash_if_not_blank(content: Column) -> Column:
            return F.when(
                content != "",
                F.struct(line_number.alias("at"), F.md5(content).alias("hash")),
            )

        return let(F.btrim(line, F.lit(WHITE_SPACE.decode())), hash_if_not_blank)

    def hash_window(window: Column) -> Column:
        return F.struct(
            F.unhex(F.md5(F.array_join(window["hash"], ""))).alias("key"),
            window[0]["at"].alias("start"),
            (window[window_lines - 1]["at"] + 1).alias("end"),
        )

    def build_windows(lines: Column) -> Column:
        starts = indices(F.size(lines) - window_lines + 1)
        return F.transform(
            starts,
            lambda start: let(
                _slice_lines(lines, start, F.lit(window_lines)), hash_window
            ),
        )

    return let(
        F.array_compact(F.transform(_split_lines(text), hash_line)), build_windows
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return F.flatten(
            map_gaps(
                spans, F.size(lines), lambda start, n: _slice_lines(lines, start - 1, n)
            )
        )

    return F.array_join(let(lines, get_remaining_lines), "\n")


def _slice_lines(lines: Column, start: Column, count: Column) -> Column:
    """Return ``count`` lines from ``start``. Spark's ``slice`` would copy all lines on each call."""
    return F.transform(indices(count), lambda offset: lines[start + offset])
