"""Parse numbers and booleans from strings. Invalid input yields null, with or without ANSI mode.

Every cast is guarded by a regex. The regex defines the accepted format and keeps malformed
values away from ``try_cast``, which incurs a JVM exception for each value it cannot parse.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
UNSIGNED_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
NUMBER_PATTERN = rf"\s*+(?:[+-]?{UNSIGNED_PATTERN}(?:[eE][+-]?\d++)?[dDfF]?|(?i:nan|[+-]?inf(?:inity)?))\s*+"

# Optional currency prefix on list prices.
CURRENCY_PREFIX = "CAD "

# Accepted string values for a boolean flag, matched exactly.
TRUE_VALUES = ("1", "true", "Y", "y")
FALSE_VALUES = ("0", "false", "N", "n")


def integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Decimals such as ``30.0`` yield null."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, or NaN or infinity."""
    return F.when(matches(text, NUMBER_PATTERN), text.try_cast("double"))


def amount(text: Column) -> Column:
    """Parse a number, ignoring commas such as thousands separators."""
    return number(F.replace(text, F.lit(",")))


def prefixed_amount(text: Column, prefixes: Sequence[str]) -> Column:
    """Parse an amount that may start with one of ``prefixes``, such as a currency symbol."""
    return amount(
        F.regexp_replace(text, rf"\A\s*+(?:{'|'.join(map(re.escape, prefixes))})", "")
    )


def price(text: Column) -> Column:
    """Parse an unsigned decimal number with an optional currency prefix and no exponent."""
    numeric_text = F.replace(text, F.lit(CURRENCY_PREFIX))
    return F.when(
        matches(numeric_text, UNSIGNED_PATTERN), numeric_text.try_cast("double")
    )


def worded_flag(text: Column) -> Column:
    return F.when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def numeric_flag(text: Column) -> Column:
    """Parse a numeric string as a boolean: true if it equals 1, false if 0, otherwise null."""
    value = number(text)
    return F.when(value == 1, True).when(value == 0, False)


def is_finite(value: Column) -> Column:
    """Return false for +/-Infinity and for NaN, which Spark orders above every other number."""
    return F.abs(value) < float("inf")


def finite_sum(value: Column) -> Column:
    """Sum the finite values in a group, returning zero if there are none."""
    return F.coalesce(F.sum(F.when(is_finite(value), value)), F.lit(0.0))


def round_to_cents(value: Column | str) -> Column:
    """Round to two decimals so that floating-point summation order does not affect rankings."""
    return F.round(value, 2)
