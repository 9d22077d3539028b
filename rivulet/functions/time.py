"""Time columns: epoch-aligned tumbling windows and the processing-clock stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(time, seconds: int) -> Column:
    """Start of the half-open window ``[start, start + seconds)`` holding ``time``; windows align to
    1970-01-01 00:00:00 UTC, so a time on a boundary opens the next window."""
    if seconds <= 0:
        raise ValueError("window length must be positive")
    micros = F.unix_micros(_col(time))
    length = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def window_end(start, seconds: int) -> Column:
    """End of the window that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(seconds * 1_000_000))


def _instant(clock) -> Column:
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is None:
            raise ValueError("an injected clock needs a time zone")
        micros = int(clock.timestamp()) * 1_000_000 + clock.microsecond
        return F.timestamp_micros(F.lit(micros))
    return F.lit(str(clock)).cast("timestamp")


def processing_clock(clock=None) -> Column:
    """The processing clock in whole seconds: the wall clock, or the injected instant ``clock`` (a
    timezone-aware ``datetime`` or an ISO-8601 string with a zone)."""
    now = F.current_timestamp() if clock is None else _instant(clock)
    return F.date_trunc("second", now)


def as_of_date(clock=None) -> Column:
    """The run date: today's date at UTC, or the date of the injected ``clock`` (a ``datetime.date``, a
    timezone-aware ``datetime`` or an ISO-8601 string)."""
    if clock is None:
        return F.to_date(F.current_timestamp())
    if isinstance(clock, dt.datetime):
        return F.to_date(_instant(clock))
    if isinstance(clock, dt.date):
        return F.lit(clock)
    return F.to_date(F.lit(str(clock)).cast("timestamp"))
