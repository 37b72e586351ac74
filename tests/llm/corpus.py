"""Helpers for building small test corpora. All text is synthetic, built from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sample_data import make_df

# Names the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "row",
        "digest",
        "kept",
        "count",
        "spans",
        "start",
        "size",
        "node",
        "blob",
    ),
    *(
        "n_words",
        "n_bytes",
        "labels",
        "ids",
        "stratum",
        "sources",
        "place",
        "_rank",
        "_word",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Ünï cödé 😀 \0 \x1c end",
    "a\r\nb\x0bc\x0cd",
)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "ka to mi ré nu sa po li ße an".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    words = text.split(" ")
    return " ".join(
        f"edit{mark}" if i in positions else word for i, word in enumerate(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, extra string columns and conflicting columns."""
    schema = {"doc_id": "bigint", "text": "string"} | dict.fromkeys(
        extra_columns, "string"
    )
    return with_conflicting_columns(make_df(spark, schema, rows).coalesce(3))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``comparing.values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
