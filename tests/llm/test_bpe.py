"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
import struct

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import explain_plan, values
from tests.llm.brute_force import load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tillhouse.llm.bpe.codec import pack_uint32, decode, encode
from tillhouse.llm.bpe.ranks import Ranks
from tillhouse.llm.bpe.splitting import (
    SPLIT_PATTERN,
    get_character_classes,
    split_words,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def vocabulary(request):
    return load_tokenizer(request.param)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    ranks, reference = vocabulary
    rng = random.Random(8)
    fragments = [
        *"  \n\t  \x1c\x85'sdaee.!1²٣é漢😀́",
        "'ll",
        "'S",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    texts += [
        "a" * 511,
        "a" * 513,
        "-" * 20_001,
        " " * 700 + "x",
        generate_text(1, 150_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "again"), (1, "again")]
    encoded_df = encode(documents(spark, rows), ranks, block_bytes=5000)
    assert "Exchange" not in explain_plan(encoded_df)
    actual = values(
        encoded_df, "doc_id", "ids", decode("ids", ranks), pack_uint32("ids", ranks)
    )
    expected_ids = [reference.encode_ordinary(text or "") for _, text in rows]
    assert actual == sort_rows(
        (doc_id, ids, (text or "").encode(), struct.pack(f"<{len(ids)}I", *ids))
        for (doc_id, text), ids in zip(rows, expected_ids)
    )


def test_plan_size_does_not_grow_with_vocabulary(spark, vocabulary):
    docs = documents(spark, [(1, "abc")])
    byte_ranks = Ranks({bytes([byte]): byte for byte in range(256)})
    small_size, large_size = (
        len(explain_plan(encode(docs, ranks))) for ranks in (byte_ranks, vocabulary[0])
    )
    assert large_size < 1.1 * small_size < 50_000


@settings(deadline=None, database=None)
@given(word=st.text("abehnst", min_size=1, max_size=200))
def test_merge_long_word_matches_tiktoken(vocabulary, word):
    ranks, reference = vocabulary
    assert ranks.merge_long_word(word.encode()) == reference.encode_ordinary(word)


def test_split_words_matches_split_pattern():
    rng = random.Random(9)
    characters = "   \n\t\u00a0\x1c\x85''''strevmlldS.1²é漢😀\0"
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(14))) for _ in range(30_000)
    ]
    for batch in (texts, [""], ["'"], [" "]):
        words, counts = split_words(pa.array(batch), get_character_classes())
        expected = [regex.findall(SPLIT_PATTERN, text) for text in batch]
        assert words.to_pylist() == [
            word.encode() for matches in expected for word in matches
        ]
        assert counts.tolist() == list(map(len, expected))


def test_decode_raises_on_unknown_token_id(spark):
    ranks = Ranks({bytes([byte]): byte for byte in range(256)})
    with pytest.raises(PySparkException, match="has no token"):
        spark.range(1).select(decode(F.lit([65, 256]), ranks)).collect()


def test_token_unreachable_by_merges_matches_whole_words_only(spark):
    ranks = Ranks({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    encoded_df = encode(documents(spark, [(1, "abc"), (2, "abcx")]), ranks)
    assert values(encoded_df) == [(1, [256]), (2, list(b"abcx"))]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Ranks({b"a": 0})
