"""Column expressions for `timestamp_ntz` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, to_date, trunc, when

# Format of a window bound string: a date in year 1 or later, with an optional time of day.
BOUND_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def timestamp_ntz_literal(time: datetime | str) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(str(time)).cast("timestamp_ntz")


def try_parse_bound(text: Column) -> Column:
    """Parse a window bound string, returning null if it is malformed or not a valid timestamp."""
    return when(text.rlike(rf"\A{BOUND_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def month_start(time: Column | str) -> Column:
    return trunc(to_date(time), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, which may be negative."""
    return (end - start).cast("decimal(19,6)")


def tick(time: Column) -> Column:
    """Encode a timestamp as an integer tick that preserves comparisons with whole-second bounds.

    Second `s` since year 1 maps to `2s`, and every instant between it and the next maps to `2s + 1`.
    Grouping by tick therefore yields at most two rows per second, regardless of table size.
    """
    elapsed = time.cast("timestamp_ntz") - timestamp_ntz_literal(datetime.min)
    ceil_offset = expr("INTERVAL '0.999999' SECOND")
    return elapsed.cast("long") + (elapsed + ceil_offset).cast("long")
