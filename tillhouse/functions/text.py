"""String normalization. Trimming removes only spaces; tabs and other whitespace are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern that an email address must match in full.
EMAIL_PATTERN = r"[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+"

# Maps uppercase province values to their codes; unmapped values are kept.
PROVINCE_CODES = {"ONTARIO": "ON", "??": None}


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def identifier(value: Column) -> Column:
    """Normalize a business key to a trimmed string so keys compare across sources without casts."""
    return F.trim(value.cast("string"))


def lowered(text: Column) -> Column:
    return F.lower(F.trim(text))


def capitalised(text: Column) -> Column:
    """Trim and lowercase the text, then uppercase the first letter of each word.

    ``initcap`` would convert that letter to Unicode title case instead of uppercase.
    """

    def capitalise_word(word: Column) -> Column:
        return F.concat(F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2)))

    return F.array_join(F.transform(F.split(lowered(text), " "), capitalise_word), " ")


def place_name(text: Column) -> Column:
    """Strip the stray digits that point-of-sale systems add to a place name, and capitalise it."""
    return capitalised(F.translate(text, "0123456789", ""))


def recode(text: Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace values using ``mapping``, which may map to null. Unmapped values are unchanged."""
    result = text
    for old_value, new_value in mapping.items():
        result = F.when(text == old_value, F.lit(new_value)).otherwise(result)
    return result


def province_code(text: Column) -> Column:
    return recode(F.upper(F.trim(text)), PROVINCE_CODES)


def is_email(text: Column) -> Column:
    return matches(text, EMAIL_PATTERN)
