"""Event-time helpers on integer epoch columns.

Window arithmetic stays on integer epoch seconds (exact, codegen friendly)
and only the outputs become timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
UTC8_OFFSET = 8 * HOUR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(seconds: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above the value (exact for negatives too)."""
    s = col_of(seconds)
    return s - F.pmod(s, F.lit(step))


def millis_to_seconds(millis: str | Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounding down."""
    m = col_of(millis)
    return ((m - F.pmod(m, F.lit(1000))) / 1000).cast("long")


def event_time(seconds: str | Column) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(col_of(seconds))


def event_time_millis(millis: str | Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(col_of(millis))


def local_day(seconds: str | Column, offset_seconds: int = UTC8_OFFSET) -> Column:
    """Calendar date of an epoch-seconds instant at a fixed UTC offset (default UTC+8)."""
    s = col_of(seconds) + F.lit(offset_seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(DAY))) / DAY).cast("int"))


def tumbling_end(seconds: str | Column, size: int = HOUR) -> Column:
    """End (epoch seconds) of the tumbling window [k*size, (k+1)*size) holding the time."""
    return floor_to(seconds, size) + F.lit(size)


def window_end_ranges(seconds: str | Column, size: int, slide: int) -> tuple[Column, Column]:
    """First and last end of the sliding windows [start, start+size) holding the time.

    Window starts are multiples of ``slide``; ``size`` must be a multiple of ``slide``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    pane = floor_to(seconds, slide)
    return pane + F.lit(slide), pane + F.lit(size)


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), pattern)
