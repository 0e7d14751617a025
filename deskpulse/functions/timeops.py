"""Time expressions for zone-less event times.

Ticket times are ``timestamp_ntz``: clock readings of the help desk with no
zone, so none of these expressions depends on the session time zone.
Durations are whole microseconds; minutes are derived from them only at the
end, which keeps a one-hour ticket at exactly 60 minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from ISO text, a datetime or a date."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def event_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def event_hour(ts: Column | str) -> Column:
    """Hour of day as two-digit text, '00' to '23'."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def hour_label(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:00:00' for the hour holding ``ts``; NULL stays NULL."""
    ts = _col(ts)
    return F.concat(event_day(ts).cast("string"), F.lit(" "), event_hour(ts), F.lit(":00:00"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def wall_clock_time(ts: Column | str) -> Column:
    """An instant as zone-less clock time of the session zone (UTC in our jobs)."""
    return _col(ts).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    """00:00:00 of the day holding ``ts``, as ``timestamp_ntz``."""
    return event_day(ts).cast("timestamp_ntz")
