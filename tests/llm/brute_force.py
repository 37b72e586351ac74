"""Brute-force reference implementations of the operators in plain Python."""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from pathlib import Path

import tiktoken

from tillhouse.llm.bpe.ranks import Ranks
from tillhouse.llm.bpe.splitting import SPLIT_PATTERN

Row = tuple[int | None, str | None]

_BASE_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalise_text(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(normalise_text(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(shingle_sets: Sequence[set]) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    }


def find_near_duplicates(rows: Sequence[Row]) -> list[tuple]:
    shingle_sets = [shingles_of(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in find_similar_pairs(shingle_sets):
        merged = groups[a] | groups[b]
        for member in merged:
            groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (i, len(s), min_id, i == min_id)
        for (i, _), s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def find_exact_duplicates(rows: Sequence[Row]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_text(text)].append(doc_id)
    return [
        (
            doc_id,
            keep_id := max(set(ids) - {None}, default=None),
            len(ids),
            doc_id == keep_id,
        )
        for ids in groups.values()
        for doc_id in ids
    ]


def without_repeated_lines(rows: Sequence[Row]) -> list[tuple]:
    """Remove repeated three-line windows and return (ID, text, removed line count) per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if split_words(line)]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            key = tuple(lines[index].strip(" \t\r\v\f") for index in window)
            if key in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(key)
        cleaned = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = doc_id, cleaned if removed else text, len(removed)
    return [results[row] for row in rows]


def without_repeated_strings(rows: Sequence[Row], min_bytes: int) -> list[tuple]:
    """Remove repeated substrings and return (ID, size, removed spans, remaining bytes) per row."""
    encoded = {row: (row[1] or "").encode() for row in rows}

    def hash_windows(data: bytes) -> list[int]:
        return [hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1)]

    counts = Counter(key for data in encoded.values() for key in hash_windows(data))
    results = []
    for row in rows:
        data, removal_mask = encoded[row], bytearray(len(encoded[row]))
        for offset, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((row[0], len(data), spans, remaining))
    return results


def compute_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def find_base_secrets(text: str | None) -> list[tuple[int, int, str]]:
    findings = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in _BASE_SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[0])


def load_tokenizer(name: str = "byte_bpe_50k") -> tuple[Ranks, tiktoken.Encoding]:
    ranks = Ranks.load(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks.by_token,
        "special_tokens": {},
    }
    return ranks, tiktoken.Encoding(name, **settings)
