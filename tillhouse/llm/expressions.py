"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII input uses ``lower``, which is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding recomputation, e.g. in a lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def indices(count: Column) -> Column:
    """Return the array 0 to ``count - 1``. Unlike ``sequence``, it is empty if ``count <= 0``."""
    return F.transform(F.array_repeat(F.lit(0), count), lambda _, index: index)


def concat_binary(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time.

    Spark can only join strings, but neither the casts nor ``array_join`` decode the bytes.
    """
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
