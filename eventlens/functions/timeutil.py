"""Instants as query parameters.

Parameters arrive as ``datetime`` or ISO text. They are normalised to UTC and
passed to Spark as text with an explicit ``Z``, so the literal means the same
instant whatever the Python process or session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = dt.datetime | str


def to_utc(value: Instant) -> dt.datetime:
    """A naive UTC ``datetime``; naive input is taken as UTC, offsets are converted."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value: Instant) -> Column:
    """A TIMESTAMP literal for the instant."""
    return F.lit(to_utc(value).isoformat(timespec="microseconds") + "Z").cast("timestamp")


def date_lit(value: Instant) -> Column:
    """The UTC date of the instant as a DATE literal."""
    return F.lit(to_utc(value).date().isoformat()).cast("date")


def interval_lit(delta: dt.timedelta) -> Column:
    """A day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(delta.total_seconds()).cast("decimal(18,6)"))
