"""Strict CSV parsing. Multiline fields are not supported."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

# A field is either fully quoted, with embedded quotes escaped by doubling, or contains no quotes.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(content: Column) -> Column:
    return F.split(content, r"\r?\n")


def has_field_count(line: Column, count: int) -> Column:
    """Check that the line consists of exactly ``count`` well-formed fields.

    Spark's CSV parser would make a best-effort guess at a malformed line instead.
    """
    return matches(line, ",".join([FIELD_PATTERN] * count))


def parse_fields(line: Column) -> Column:
    """Parse a well-formed line into an array of unquoted fields. Empty fields become null.

    Unlike Spark's CSV parser, this preserves NUL characters and byte order marks as data.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        value = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), value)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})")
    )
    return F.transform(fields, unquote)
