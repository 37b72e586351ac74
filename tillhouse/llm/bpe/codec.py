"""Shuffle-free BPE encoding and decoding using Spark higher-order functions and lookup tables.

Each row is encoded independently, regardless of its id. Null or empty text produces no token ids.
Special tokens are treated as plain text, and invalid UTF-8 is read as the replacement character.
"""

import base64
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bpe.blocks import BLOCK_BYTES, build_word_blocks
from tillhouse.llm.bpe.ranks import ID_BITS, Ranks
from tillhouse.llm.expressions import let
from tillhouse.llm.packed import counts_to_offsets, matrix_to_list_array

# Sentinel for word boundaries and for the rank of a pair that cannot be merged.
_NO_RANK = (1 << ID_BITS) - 1
# Spark map lookups are linear scans, so the rank map is split into a prime number of hash buckets.
_NUM_BUCKETS = 32749


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and token ``ids``.

    The merge tables are attached to each block as data. As literals they would add megabytes to
    every copy and description of the query plan, which Spark retains long after the job finishes.
    """

    def encode_word(word: Column, known_ids: Column) -> Column:
        return F.coalesce(
            known_ids, _apply_bpe_merges(word, F.col("first_cells"), F.col("rank_map"))
        )

    def encode_texts(encoded_words: Column) -> Column:
        return F.transform(
            "texts",
            lambda text: F.flatten(F.transform(text, lambda i: encoded_words[i])),
        )

    lookup_tables = {
        "first_cells": _build_initial_cells(ranks),
        "rank_map": _build_rank_map(ranks),
    }
    ids = let(F.zip_with("words", "known_ids", encode_word), encode_texts)
    documents = F.arrays_zip(F.col("doc_ids").alias("doc_id"), ids.alias("ids"))
    return build_word_blocks(docs, ranks, lookup_tables, block_bytes).select(
        F.inline(documents)
    )


def decode(ids: str | Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes. An id that is not in the vocabulary raises an error."""
    return concat_token_bytes(ids, ranks.tokens())


def pack_uint32(ids: str | Column, ranks: Ranks) -> Column:
    """Pack token ids as little-endian uint32, the format that training jobs memory-map."""
    return concat_token_bytes(
        ids, [rank.to_bytes(4, "little") for rank in range(len(ranks.tokens()))]
    )


def concat_token_bytes(
    ids: str | Column, bytes_by_id: Sequence[bytes | None]
) -> Column:
    """Look up the bytes for each token id and concatenate them.

    Spark can only join strings, so the values are cast to string. The bytes are never decoded.
    """
    base64_values = [
        value and base64.b64encode(value).decode() for value in bytes_by_id
    ]
    lookup_table = _json_literal(base64_values, "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error("an id has no token")
    token_bytes = F.transform(
        ids,
        lambda token_id: F.coalesce(F.get(lookup_table, token_id), unknown_id_error),
    )
    return F.concat_ws("", token_bytes).cast("binary")


def _apply_bpe_merges(word: Column, initial_cells: Column, rank_map: Column) -> Column:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until none can be merged.

    The state is one bit-packed integer (a cell) per token: the high bits hold the rank of merging
    it with the next token, and the low bits hold its id. With each position packed into the middle
    bits, the minimum cell identifies the next merge. Each step then only has to look up the ranks
    of the two pairs that it creates.
    """

    def pack_cell(token_id: Column, next_id: Column) -> Column:
        pair = F.shiftleft(token_id, ID_BITS).bitwiseOR(next_id)
        rank = F.coalesce(
            let(pair, lambda pair: rank_map[pair % _NUM_BUCKETS][pair]), F.lit(_NO_RANK)
        )
        return F.shiftleft(rank, 2 * ID_BITS).bitwiseOR(token_id)

    def low_bits(cell: Column) -> Column:
        return cell.bitwiseAND(_NO_RANK)

    def merge_pair(cells: Column, min_cell: Column) -> Column:
        merged_id = F.shiftright(min_cell, 2 * ID_BITS)

        def merge_at(pos: Column) -> Column:
            prev_id = low_bits(cells[pos - 1])
            next_id = low_bits(cells[pos + 2])
            updated_cells = F.array(
                pack_cell(prev_id, merged_id), pack_cell(merged_id, next_id)
            )
            parts = (
                F.slice(cells, 1, pos - 1),
                updated_cells,
                F.slice(cells, pos + 3, F.size(cells)),
            )
            return F.flatten(F.array(*parts))

        return let(low_bits(F.shiftright(min_cell, ID_BITS)).cast("int"), merge_at)

    def merge_step(cells: Column, _: Column) -> Column:
        indexed_cells = F.transform(
            cells, lambda cell, pos: cell.bitwiseOR(F.shiftleft(pos, ID_BITS))
        )
        merged_cells = let(
            F.array_min(indexed_cells), lambda min_cell: merge_pair(cells, min_cell)
        )
        return F.call_function(
            "if", F.array_min(cells) < _NO_RANK << 2 * ID_BITS, merged_cells, cells
        )

    def get_initial_cell(byte: Column, pos: Column) -> Column:
        return initial_cells[byte][F.coalesce(F.get(word, pos + 1), F.lit(256))]

    def extract_token_ids(cells: Column) -> Column:
        token_cells = F.slice(cells, 2, F.size(cells) - 2)
        return F.transform(token_cells, lambda cell: low_bits(cell).cast("int"))

    sentinel = F.array(F.lit(_NO_RANK << 2 * ID_BITS | _NO_RANK))
    initial_state = F.flatten(
        F.array(sentinel, F.transform(word, get_initial_cell), sentinel)
    )
    return F.aggregate(word, initial_state, merge_step, extract_token_ids)


def _build_initial_cells(ranks: Ranks) -> pa.ListArray:
    """Build the table of initial cells, indexed by byte and next byte (256 for end of word)."""
    pair_ranks = np.full((256, 257), _NO_RANK, np.int64)
    for token, rank in ranks.by_token.items():
        if len(token) == 2:
            pair_ranks[token[0], token[1]] = rank
    byte_ids = np.array([ranks.by_token[bytes([byte])] for byte in range(256)])
    return matrix_to_list_array(pair_ranks << 2 * ID_BITS | byte_ids[:, None])


def _build_rank_map(ranks: Ranks) -> pa.MapArray:
    left, right, merged = np.fromiter(ranks.merges(), (np.int64, 3)).T
    pairs = left << ID_BITS | right
    buckets = pairs % _NUM_BUCKETS
    offsets = counts_to_offsets(np.bincount(buckets, minlength=_NUM_BUCKETS)).astype(
        np.int32
    )
    order = np.argsort(buckets, kind="stable")
    return pa.MapArray.from_arrays(offsets, pairs[order], merged[order])


def _json_literal(value: object, schema: str) -> Column:
    """Embed a large constant as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)
