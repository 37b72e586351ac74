"""Date and time helpers. Timestamps are UTC ``timestamp_ntz``, regardless of session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import INTEGER_PATTERN
from tillhouse.functions.text import matches

# Patterns for the yyyy-MM-dd and yyyy/MM/dd date formats; year 0000 is rejected.
DASHED_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
SLASHED_DATE_PATTERN = r"(?!0000)\d{4}/\d\d/\d\d"

# ISO 8601 components. Leading zeros, seconds and fractional seconds are optional.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
ISO_MINUTES_PATTERN = r"[T ]\d\d?:\d\d?"
ISO_SECONDS_PATTERN = r":\d\d?(?:\.\d++)?"
ISO_OFFSET_PATTERN = r"(?:Z|[+-](?:\d{4}|\d\d?(?::\d\d?)?))"

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def timestamp_literal(value: date | None) -> Column:
    """Return a UTC timestamp literal. A date is interpreted as midnight."""
    if isinstance(value, datetime):
        value = to_naive_utc(value)
    sql_literal = f"'{value.isoformat()}'" if value else "NULL"
    return F.expr(f"CAST({sql_literal} AS timestamp_ntz)")


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def to_epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_literal(EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def ntz_to_ltz(time: Column) -> Column:
    """Convert UTC ``timestamp_ntz`` to ``timestamp_ltz``. A cast would use the session time zone."""
    return F.timestamp_micros(to_epoch_micros(time))


def ltz_to_ntz(time: Column) -> Column:
    return from_epoch_micros(F.unix_micros(time))


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(start: Column, end: Column) -> Column:
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def watermark_text(time: Column) -> Column:
    """Format a timestamp as a string with six fractional-second digits."""
    whole_seconds = F.substring(time.cast("string"), 1, 19)
    return F.when(
        time.isNotNull(),
        F.format_string(
            "%s.%06d", whole_seconds, F.pmod(to_epoch_micros(time), F.lit(1_000_000))
        ),
    )


def calendar_date(
    text: Column, layouts: tuple[str, ...] = (DASHED_DATE_PATTERN, SLASHED_DATE_PATTERN)
) -> Column:
    """Parse a valid date that exactly matches one of the ``layouts`` patterns, else return null."""
    text = F.trim(text)
    dashed = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(matches(text, "|".join(layouts)), dashed.try_cast("date"))


def millis_or_date(text: Column) -> Column:
    """Parse an integer as epoch milliseconds, and anything else as a yyyy-MM-dd date at midnight."""
    midnight = calendar_date(text, (DASHED_DATE_PATTERN,)).cast("timestamp_ntz")
    return F.when(matches(text, INTEGER_PATTERN), _parse_epoch_millis(text)).otherwise(
        midnight
    )


def millis_or_iso(text: Column) -> Column:
    """Parse an integer (even ``20230917``) as epoch milliseconds, and anything else as ISO 8601."""
    utc_pattern = rf"\s*+{ISO_DATE_PATTERN}(?:{ISO_MINUTES_PATTERN}(?:{ISO_SECONDS_PATTERN}Z?)?)?\s*+"
    offset_pattern = rf"\s*+{ISO_DATE_PATTERN}{ISO_MINUTES_PATTERN}(?:{ISO_SECONDS_PATTERN})?{ISO_OFFSET_PATTERN}\s*+"
    return (
        F.when(matches(text, utc_pattern), text.try_cast("timestamp_ntz"))
        .when(matches(text, INTEGER_PATTERN), _parse_epoch_millis(text))
        .when(matches(text, offset_pattern), _parse_offset_timestamp(text))
    )


def in_layouts_or_usual(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a UTC timestamp that exactly matches one of ``layouts``, else use ``millis_or_iso``.

    Each format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``.
    """
    units = ("yyyy", "MM", "dd", "HH", "mm", "ss")

    def to_named_group(unit_match: re.Match) -> str:
        return rf"(?<{unit_match[0]}>\d{{{len(unit_match[0])}}})"

    for layout in layouts:
        pattern = re.sub("|".join(units), to_named_group, re.escape(layout))
        iso_replacement = "{}-{}-{} {}:{}:{}".format(
            *[f"${{{u}}}" if u in layout else "00" for u in units]
        )
        text = F.regexp_replace(text, rf"\A\s*+{pattern}\s*+\z", iso_replacement)
    return millis_or_iso(text)


def _parse_epoch_millis(text: Column) -> Column:
    millis = text.try_cast("bigint")
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        from_epoch_micros(millis * 1000),
    )


def _parse_offset_timestamp(text: Column) -> Column:
    # Spark only parses a UTC offset that follows the seconds, so add them if they are missing.
    with_seconds = F.regexp_replace(text, r"([T ]\d++:\d++)(?=[Z+-])", "$1:00")
    micros = F.unix_micros(with_seconds.try_cast("timestamp"))
    is_in_range = micros.between(MIN_EPOCH_MILLIS * 1000, MAX_EPOCH_MILLIS * 1000 + 999)
    return F.when(is_in_range, from_epoch_micros(micros))
