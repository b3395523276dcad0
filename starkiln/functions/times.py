"""Parsing and helpers for check-in times and opening hours, both of which arrive as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    regexp_like,
    split,
    struct,
    trunc,
    weekday,
    when,
)

MINUTES_PER_DAY = 24 * 60

# YYYY-MM-DD HH:MM:SS with optional surrounding spaces. Year 0000 is invalid.
CHECKIN_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"

# H:M-H:M, each number with one or two digits.
CLOCK_TIME = r"([01]?\d|2[0-3]):([0-5]?\d)"
OPENING_HOURS = rf"\A{CLOCK_TIME}-{CLOCK_TIME}\z"


def checkin_time(piece: Column) -> Column:
    """Parse one entry of a check-in record as a timestamp. Return null for malformed input or invalid dates."""
    return when(piece.rlike(CHECKIN_TIME), piece.try_cast("timestamp_ntz"))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp, "month")


def opening_span(hours: Column | str) -> Column:
    """Parse a day's hours into struct(opens, closes) in minutes since midnight. Return null if they are invalid.

    A closing time at or before the opening time falls on the next day, so `closes` can exceed `MINUTES_PER_DAY`.
    """
    parts = split(hours, "[:-]").cast("array<int>")
    opens = parts[0] * 60 + parts[1]
    raw_closes = parts[2] * 60 + parts[3]
    closes = when(raw_closes > opens, raw_closes).otherwise(
        raw_closes + MINUTES_PER_DAY
    )
    span = struct(opens.alias("opens"), closes.alias("closes"))
    return when(regexp_like(hours, lit(OPENING_HOURS)), span)


def is_open_at(weekly_hours: Column, timestamp: Column) -> Column:
    """Return whether the timestamp falls within that day's opening hours or the previous day's overnight hours.

    `weekly_hours` is an array of seven opening spans, starting with Monday.
    """
    day = weekday(timestamp)
    minute = hour(timestamp) * 60 + F.minute(timestamp)
    today = weekly_hours[day]
    yesterday = weekly_hours[(day + 6) % 7]
    within_today = (today["opens"] <= minute) & (minute < today["closes"])
    within_yesterday = minute + MINUTES_PER_DAY < yesterday["closes"]
    return (within_today | within_yesterday).eqNullSafe(True)
