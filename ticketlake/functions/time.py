"""Time arithmetic on instants, independent of the session time zone.

Spark's calendar functions (``to_date``, ``date_trunc``, ``timestamp_diff``)
read the session zone, so a report could change with a setting. Every helper
here works on microseconds since the epoch instead, which makes elapsed times
exact (fractions of a second included) and calendar buckets UTC by
construction. All helpers are plain column expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

# 1970-01-01 was a Thursday: adding 3 to a day number makes Monday 0.
_MONDAY_SHIFT = 3


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col(c))


def as_utc(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def instant_micros(dt: datetime) -> int:
    """Microseconds since the epoch of a Python datetime (naive means UTC)."""
    dt = as_utc(dt)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def lit_instant(dt: datetime) -> Column:
    """A timestamp literal for an instant, whatever the session zone."""
    return F.timestamp_micros(F.lit(instant_micros(dt)))


def trunc_div(x: Column, n: int) -> Column:
    """Integer division truncated toward zero, exact for long operands."""
    return ((x - x % F.lit(n)) / F.lit(n)).cast("long")


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounded down, exact for long operands."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return micros(end) - micros(start)


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Complete hours from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(elapsed_micros(start, end), MICROS_PER_HOUR)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(elapsed_micros(start, end), MICROS_PER_DAY)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    return trunc_div(elapsed_micros(start, end), MICROS_PER_MINUTE)


def utc_day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant."""
    return floor_div(micros(c), MICROS_PER_DAY)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(c).cast("int"))


def week_start(c: Column | str) -> Column:
    """Monday 00:00:00 UTC starting the week of an instant, as a timestamp."""
    day = utc_day_number(c)
    monday = day - F.pmod(day + F.lit(_MONDAY_SHIFT), F.lit(7))
    return F.timestamp_micros(monday * F.lit(MICROS_PER_DAY))


def hour_start(c: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(floor_div(micros(c), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_hour(c: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_div(micros(c), MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """UTC day of week, 1 for Monday to 7 for Sunday."""
    return (F.pmod(utc_day_number(c) + F.lit(_MONDAY_SHIFT), F.lit(7)) + 1).cast("int")


def day_start(day: Column) -> Column:
    """Timestamp at 00:00:00 UTC of a date column."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def plus_micros(c: Column | str, amount: Column | int) -> Column:
    amount = amount if isinstance(amount, Column) else F.lit(amount)
    return F.timestamp_micros(micros(c) + amount)


# An ISO-8601 instant as intake writers send it: date, `T` or space, time,
# optional fraction and optional `Z` or +-HH:MM offset (none means UTC).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_HAS_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso_instant(text: Column | str) -> Column:
    """Parse intake timestamp text to an instant; anything else gives null.

    Text without an offset means UTC; it gets an explicit ``Z`` so the result
    does not depend on the session zone. Impossible dates (30 February, hour
    24) give null through ``try_cast``.
    """
    t = col(text)
    zoned = F.when(t.rlike(_HAS_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))
