"""NumPy views of Arrow text columns for vectorized text processing within a Spark task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the text and are fastest when they fit in the
# CPU cache.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
WORD_BYTE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class ByteRanges(NamedTuple):
    """Byte ranges in a packed buffer. The ranges of text ``i`` begin at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class PackedBytes:
    """The concatenated bytes of a string or binary column, which must not contain nulls."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.offsets = offsets - offsets[0]
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self._padded = self.data + bytes(8)

    def grams(self, length: int = 8) -> np.ndarray:
        """Return the byte n-gram at each position (at most 8 bytes), packed into a uint64."""
        windows = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return windows if length >= 8 else windows & _LOW_BYTE_MASKS[length]

    def runs(self, byte_classes: bytes) -> ByteRanges:
        """Return the maximal runs of one byte class within each text. Class 0 is a delimiter."""
        classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[run_indices]
        return ByteRanges(
            starts, boundaries[run_indices + 1], np.searchsorted(starts, self.offsets)
        )

    def beginnings(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the prefix of each range (at most 8 bytes), packed into a uint64."""
        return self.grams()[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each range. Ranges must be non-empty."""
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        block_offsets = positions_within_groups(block_counts) * 8
        remaining = np.repeat(lengths, block_counts) - block_offsets
        blocks = self.beginnings(
            np.repeat(starts, block_counts) + block_offsets, remaining
        )
        sums = np.add.reduceat(
            mix64(mix64(blocks) + block_offsets.view(np.uint64)),
            counts_to_offsets(block_counts)[:-1],
        )
        return mix64(sums + lengths.view(np.uint64))

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each sliding window of ``length`` bytes, using prefix doubling."""
        hashes, window_size = mix64(self.grams(length)), 8
        while window_size < length:
            step = min(window_size, length - window_size)
            hashes = mix64(hashes[:-step]) + hashes[step:]
            window_size += step
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, using the SplitMix64 constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def distinct_within_groups(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the updated offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 as int64 as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of total size at most ``limit``. Oversized rows get their own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < batch.num_rows:
        end = max(
            np.searchsorted(offsets, offsets[start] + limit, "right") - 1, start + 1
        )
        yield batch.slice(start, end - start)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in columns or ["text"]
        )
        yield from split_batch(batch, sizes, CHUNK_BYTES)
