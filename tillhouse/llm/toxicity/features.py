"""Hashed text features for the classifiers: words, word prefixes and punctuation runs."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.packed import WHITE_SPACE, PackedBytes, mix64

# Prefix features let a model generalise to unseen inflections of a known word.
STEM_BYTES = range(3, 9)

_SPACE, _LETTER, _MARK = range(3)


def _classify_byte(byte: int) -> int:
    if byte in WHITE_SPACE:
        return _SPACE
    return _LETTER if byte >= 0x80 or chr(byte) in ascii_letters + digits else _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit feature hashes, including duplicates, and per-text offsets."""
    packed = PackedBytes(pc.utf8_lower(texts))
    starts, ends, offsets = packed.runs(_BYTE_CLASSES)
    prefixes = packed.beginnings(starts, ends - starts)
    stem_hashes = [mix64(prefixes & np.uint64((1 << 8 * n) - 1)) for n in STEM_BYTES]
    hash_arrays = [packed.hashes(starts, ends), *stem_hashes]
    return np.column_stack(hash_arrays).ravel().view(np.int64), offsets * len(
        hash_arrays
    )
