"""Lenient parsing of event-time text into a UTC wall-clock timestamp.

Accepted text: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS`` with an optional fraction, optionally ending in ``Z`` or
``+HH:MM`` / ``-HH:MM``. An offset is applied, so the result is UTC. Anything
else (junk, empty text, impossible calendar values) becomes NULL rather than
failing the job. The result is ``timestamp_ntz`` so it never depends on the
session time zone.

One regular expression validates the layout, then Spark's own cast reads the
text in front of the zone. Every part of the text is looked at once, so that a
row costs a regex match and a cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layout: date, optional time with fraction, optional zone.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text into ``timestamp_ntz`` (UTC), NULL when invalid."""
    t = F.col(text) if isinstance(text, str) else text
    sign = F.substring(t, -6, 1)
    has_offset = (F.substring(t, -3, 1) == ":") & sign.isin("+", "-")
    zone_length = F.when(has_offset, 6).when(t.endswith("Z"), 1).otherwise(0)
    # try_cast never raises under ANSI mode, whatever order Spark evaluates in.
    local = t.substr(F.lit(1), F.length(t) - zone_length).try_cast("timestamp_ntz")
    minutes = F.substring(t, -5, 2).try_cast("int") * 60 + F.substring(t, -2, 2).try_cast("int")
    utc = F.timestamp_add("MINUTE", F.when(sign == "-", minutes).otherwise(-minutes), local)
    return F.when(t.rlike(EVENT_TIME_PATTERN), F.when(has_offset, utc).otherwise(local))


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, month and year of a UTC timestamp, as ints."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "TransactionHour": F.hour(c).cast("int"),
        "TransactionDay": F.dayofmonth(c).cast("int"),
        "TransactionMonth": F.month(c).cast("int"),
        "TransactionYear": F.year(c).cast("int"),
    }


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal holding exactly this wall-clock time.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it. An aware value is converted to UTC first.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
