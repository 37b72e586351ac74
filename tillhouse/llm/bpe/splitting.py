"""Vectorized pre-tokenization: split batches of texts into words before byte-level BPE merges.

Produces the same matches as ``SPLIT_PATTERN`` by comparing character classes, which is many times
faster than a regex engine that allocates a Python string for every match.

Words are then split further wherever no token can span two adjacent bytes. This does not change
the token ids, and shorter words repeat more often, so there are fewer distinct words to merge.
"""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex

from tillhouse.llm.packed import PackedBytes

# Contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_MARK, _LETTER, _DIGIT, _SPACE = range(4)


def get_character_classes() -> np.ndarray:
    """Return a lookup table from Unicode code point to character class."""
    code_point_bytes = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = code_point_bytes.decode("utf-32-le", "surrogatepass")
    classes = np.full(len(characters), _MARK, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


class TokenBoundaryFinder:
    """Finds byte boundaries that no token can span, using two-byte tokens and token trigrams."""

    def __init__(self, tokens: Iterable[bytes]):
        self._pairs = np.zeros(1 << 16, bool)
        self._triples = np.zeros(1 << 24, bool)
        for token in tokens:
            if len(token) == 2:
                self._pairs[int.from_bytes(token)] = True
            for start in range(len(token) - 2):
                self._triples[int.from_bytes(token[start : start + 3])] = True

    def between(self, data: np.ndarray) -> np.ndarray:
        pairs = data[:-1].astype(np.intp) << 8 | data[1:]
        in_triple = self._triples.take(pairs[:-1] << 8 | data[2:])
        is_spanned = self._pairs.take(pairs)
        is_spanned[:-1] |= in_triple
        is_spanned[1:] |= in_triple
        return ~is_spanned


def split_words(
    texts: pa.Array, classes: np.ndarray, seams: TokenBoundaryFinder | None = None
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    packed = PackedBytes(texts)
    data = np.frombuffer(packed.data + b"\0", np.uint8)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(packed.data.decode().encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, packed.offsets)] = True

    is_boundary = np.zeros(len(data), bool)
    is_boundary[char_offsets] = _is_word_start(
        code_points, classes.take(code_points), is_text_start
    )
    if seams:
        is_boundary[1:] |= seams.between(data)
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(packed.data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(word_offsets, packed.offsets))


def _is_word_start(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    is_start = is_text_start.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes the prefix of the next word.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_start[: len(is_last_space)] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_start[candidates + 1], is_start[candidates + 1 + len(suffix)] = False, True
    return is_start
