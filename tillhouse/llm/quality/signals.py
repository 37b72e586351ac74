"""Exact text statistics used by the quality rules, computed over the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.expressions import WORD_PATTERN, null_to_empty
from tillhouse.llm.packed import matrix_to_binary_array, iter_text_chunks

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)


def with_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with quality signal columns, all of which are 0 for null or empty text.

    * ``n_words``, ``word_chars``: words (split on ASCII whitespace) and their total code points.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``n_capital_words``, ``n_letterless_words``: uppercase words, and words with no letters.
    """

    def compute_signals(batches):
        for batch in iter_text_chunks(batches):
            signals = _compute_word_signals(batch["text"]) | _compute_line_signals(
                batch["text"]
            )
            result = batch.drop_columns("text")
            for name in SIGNALS:
                result = result.append_column(
                    name, pa.array(signals[name].astype(np.int64))
                )
            yield result

    schema = [df.drop("text").schema.toDDL(), *[f"{name} bigint" for name in SIGNALS]]
    return df.withColumn("text", null_to_empty("text")).mapInArrow(
        compute_signals, ", ".join(schema)
    )


def _compute_word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = pc.ascii_split_whitespace(texts)
    row_indices, word_ids, words = _dictionary_encode_parts(
        parts, pc.not_equal(parts.flatten(), "")
    )

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        weights = per_distinct_word.to_numpy(zero_copy_only=False)[word_ids]
        return np.bincount(row_indices, weights, len(texts))

    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "word_chars": sum_per_text(pc.utf8_length(words)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words, SYMBOL_PATTERN)),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words, r"\pL"))
        ),
        "n_repeat_words": np.bincount(
            row_indices, _in_repeated_ngram(row_indices, word_ids), len(texts)
        ),
    }


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = pc.split_pattern(texts, "\n")
    row_indices, line_ids, _ = _dictionary_encode_parts(
        parts, pc.match_substring_regex(parts.flatten(), WORD_PATTERN)
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(row_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _dictionary_encode_parts(
    parts: pa.ListArray, mask: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return row indices, dictionary indices and the dictionary for parts selected by ``mask``."""
    row_indices = pc.list_parent_indices(parts).filter(mask).to_numpy()
    encoded = parts.flatten().filter(mask).dictionary_encode()
    return row_indices, encoded.indices.to_numpy(), encoded.dictionary


def _in_repeated_ngram(row_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        row_indices[: 1 - REPEAT_NGRAM_SIZE] == row_indices[REPEAT_NGRAM_SIZE - 1 :]
    )
    positions = starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)
    ngrams = np.column_stack(
        [row_indices[starts].astype(np.int32), word_ids[positions]]
    )
    ngram_ids = matrix_to_binary_array(ngrams).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[positions[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return is_repeated
