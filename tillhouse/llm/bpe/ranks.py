"""BPE vocabulary: byte strings whose rank is both their token id and their merge priority."""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

ID_BITS = 20


@dataclass(frozen=True)
class Ranks:
    by_token: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.by_token for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if max(self.by_token.values()) >= (1 << ID_BITS) - 1:
            raise ValueError(f"ranks must stay below {(1 << ID_BITS) - 1}")

    @classmethod
    def load(cls, path: str | Path) -> "Ranks":
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def tokens(self) -> list[bytes | None]:
        """Return the tokens indexed by id, with ``None`` for unassigned ids."""
        by_rank = {rank: token for token, rank in self.by_token.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left, right, merged)`` ranks for each token pair that concatenates to a token."""
        vocab = self.by_token
        return (
            (vocab[token[:split_pos]], vocab[token[split_pos:]], rank)
            for token, rank in vocab.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in vocab and token[split_pos:] in vocab
        )

    def merge_long_word(self, word: bytes) -> list[int]:
        """Encode one word to token ids using a heap: O(n log n), versus O(n^2) for the fold."""
        next_start = list(range(1, len(word) + 2))
        prev_start = list(range(-1, len(word)))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and next_start[start] < len(word):
                end = next_start[next_start[start]]
                if word[start:end] in self.by_token:
                    heapq.heappush(heap, (self.by_token[word[start:end]], start, end))

        for start in range(len(word)):
            push_pair(start)
        token_starts = set(range(len(word)))
        while heap:
            _, start, end = heapq.heappop(heap)
            if start in token_starts and next_start[next_start[start]] == end:
                token_starts.remove(next_start[start])
                next_start[start], prev_start[end] = end, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self.by_token[word[start : next_start[start]]]
            for start in sorted(token_starts)
        ]
