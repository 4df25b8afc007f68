"""Column expressions for transaction times, birth dates and day parts.

All times are wall-clock `timestamp_ntz` values: a zone suffix on an input text
is dropped so the time stays as written, and nothing is shifted by the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp text: date, space or T, time, optional fraction, optional zone suffix.
# Patterns end in \z (the absolute end): $ would also accept a trailing newline.
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_TEXT = r"^(\d{2})/(\d{2})/(\d{4})\z"


def parse_timestamp_text(text: Column) -> Column:
    """Timestamp text to `timestamp_ntz`, or null when the text is not a valid timestamp.

    Accepts `YYYY-MM-DD HH:MM:SS`, `T` as separator, fractional seconds and a
    `Z` or `+HH:MM` suffix, which is dropped. The date and time must exist, so
    `2026-02-31 10:00:00` gives null. Surrounding white space is not trimmed.
    """
    canonical = F.regexp_replace(text, TIMESTAMP_TEXT, "$1 $2")
    return F.when(text.rlike(TIMESTAMP_TEXT), canonical.try_cast("timestamp_ntz"))


def parse_date_text(text: Column, us_format: bool = True) -> Column:
    """Date text `YYYY-MM-DD` (or, with `us_format`, `MM/DD/YYYY`) to a date, else null."""
    parsed = F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))
    if us_format:
        us = F.regexp_replace(text, US_DATE_TEXT, "$3-$1-$2").try_cast("date")
        parsed = parsed.when(text.rlike(US_DATE_TEXT), us)
    return parsed


def day_part(hour: Column) -> Column:
    """Part of the day an hour falls in: 0-5 late_night, 6-11 morning, 12-17 afternoon, 18-23 evening."""
    return (
        F.when(hour.between(0, 5), F.lit("late_night"))
        .when(hour.between(6, 11), F.lit("morning"))
        .when(hour.between(12, 17), F.lit("afternoon"))
        .when(hour.between(18, 23), F.lit("evening"))
    )


def late_night(hour: Column, before: int = 6, after: int = 20) -> Column:
    """1 when the hour is before `before` or after `after` (21:00 to 05:59 by default), else 0; null hour gives 0."""
    return F.when((hour < before) | (hour > after), F.lit(1)).otherwise(F.lit(0))


def day_of_week(ts: Column, monday_zero: bool = False) -> Column:
    """Day of week: Sunday 1 to Saturday 7, or with `monday_zero` Monday 0 to Sunday 6."""
    return F.weekday(ts) if monday_zero else F.dayofweek(ts)


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, as a long that no session time zone shifts."""
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
