"""Date parsing and day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of

# Accepted stored date shapes: a day, or a day with a time of day.
# The whole text must match: "$" would let a line break follow.
DAY_OR_DAY_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_ledger_date(c: Column | str) -> Column:
    """Stored date text to a zone-less timestamp.

    ``YYYY-MM-DD`` gives midnight and ``YYYY-MM-DD HH:MM:SS`` that time; impossible dates, other
    shapes, junk, blank and null give null. Typed timestamps pass through unchanged. The shape is
    checked by one regular expression; the fields are then cut out by position.
    """
    s = col_of(c).cast("string")
    timed = F.length(s) == 19

    def part(pos: int, width: int) -> Column:
        return F.substring(s, pos, width).try_cast("int")

    hour = F.when(timed, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(timed, part(15, 2)).otherwise(F.lit(0))
    second = F.when(timed, part(18, 2)).otherwise(F.lit(0))
    # Seconds of 60 or more are rejected explicitly: the timestamp constructor would roll them over.
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute,
                                    second.cast("decimal(8,6)"))
    valid = (s.rlike(DAY_OR_DAY_TIME_TEXT) & (second < 60))
    return F.when(valid, made).otherwise(F.lit(None).cast("timestamp_ntz"))


def as_day(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def midnight(d: str | dt.date) -> Column:
    """Midnight at the start of day ``d`` as a zone-less timestamp literal."""
    # As text: a Python datetime would be shifted from the client's time zone to the session's.
    return F.lit(f"{as_day(d):%Y-%m-%d} 00:00:00").cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def month_of(ts: Column) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(F.to_date(ts), "month")
