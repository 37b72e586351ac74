"""Gathering documents into blocks, so that each distinct word of a block is merged only once.

Words are distinct within a block and not across the corpus. That repeats some merging, but saves
shuffling every word of every text to its encoding and back.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.bpe.ranks import Ranks
from tillhouse.llm.bpe.splitting import (
    TokenBoundaryFinder,
    get_character_classes,
    split_words,
)
from tillhouse.llm.expressions import null_to_empty
from tillhouse.llm.packed import (
    PackedBytes,
    to_list_array,
    counts_to_offsets,
    matrix_to_list_array,
    iter_text_chunks,
)

BLOCK_BYTES = 32 << 20
# Folding copies a word at every merge, so longer words are merged with a heap instead.
MAX_FOLD_WORD_BYTES = 512

_BLOCK_SCHEMA = """doc_ids array<bigint>, texts array<array<int>>,
    words array<array<smallint>>, known_ids array<array<int>>"""


def build_word_blocks(
    docs: DataFrame,
    ranks: Ranks,
    tables: Mapping[str, pa.Array],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per block of whole documents.

    ``words`` holds each distinct word as an array of bytes, and ``texts`` each document as
    positions in ``words``. A word has ``known_ids`` if it is a token as it stands, or too long to
    fold. Each of the ``tables`` is one more array column, the same in every block.
    """
    classes = get_character_classes()
    # A part of a word may stand for a token only if merging would have made that token too.
    may_cut = all(
        ranks.merge_long_word(token) == [rank] for token, rank in ranks.by_token.items()
    )

    def gather(batches):
        seams = TokenBoundaryFinder(ranks.by_token) if may_cut else None
        chunks = iter_text_chunks(batches)
        split = partial(split_words, classes=classes, seams=seams)
        for first in chunks:
            yield _build_block(
                chain([first], chunks), ranks, tables, split, block_bytes
            )

    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    kinds = {
        name: from_arrow_type(table.type).simpleString()
        for name, table in tables.items()
    }
    schema = ", ".join(
        [_BLOCK_SCHEMA, *(f"{name} array<{kind}>" for name, kind in kinds.items())]
    )
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(gather, schema)


def _build_block(
    chunks: Iterator[pa.RecordBatch],
    ranks: Ranks,
    tables: Mapping[str, pa.Array],
    split: Callable,
    block_bytes: int,
) -> pa.RecordBatch:
    doc_ids, texts, words = _dictionary_encode_words(chunks, split, block_bytes)
    packed = PackedBytes(words)
    columns = {
        "doc_ids": doc_ids,
        "texts": texts,
        "words": to_list_array(
            np.frombuffer(packed.data, np.uint8).astype(np.int16), packed.offsets
        ),
        "known_ids": _precompute_token_ids(words, ranks),
        **tables,
    }
    # The executor needs its memory most while this process waits for the block to be folded.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _dictionary_encode_words(
    chunks: Iterator[pa.RecordBatch], split: Callable, block_bytes: int
) -> tuple[pa.Array, pa.ListArray, pa.BinaryArray]:
    """Number the words of each chunk, so that its text can go, and then those of all chunks."""
    doc_ids, counts, numbered, held = [], [], [], 0
    while held < block_bytes and (chunk := next(chunks, None)):
        words, n_words = split(chunk["text"])
        doc_ids += chunk["doc_id"].to_pylist()
        counts.append(n_words)
        numbered.append(words.dictionary_encode())
        held += chunk.nbytes
    together = pa.concat_arrays(numbered)
    texts = to_list_array(
        together.indices.to_numpy(), counts_to_offsets(np.concatenate(counts))
    )
    return pa.array(doc_ids, pa.int64()), texts, together.dictionary


def _precompute_token_ids(words: pa.BinaryArray, ranks: Ranks) -> pa.ListArray:
    tokens = pa.array(list(ranks.by_token), pa.binary())
    as_one_id = matrix_to_list_array(
        np.fromiter(ranks.by_token.values(), np.int32)[:, None]
    )
    is_long = pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_BYTES
    merged = pa.array(
        map(ranks.merge_long_word, words.filter(is_long).to_pylist()), as_one_id.type
    )
    place_if_long = pa.array(np.cumsum(is_long) - 1, mask=~is_long)
    return pc.coalesce(
        as_one_id.take(pc.index_in(words, tokens)), merged.take(place_if_long)
    )
