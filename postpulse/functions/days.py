"""Posting instants and calendar days from the ``date`` text of a post.

A post's ``date`` is text such as ``2023-03-01T02:37:25+00:00``. It names an
instant only when it starts with ``year-month-day 'T' hour:minute:second``
(four-digit year, the other five fields one or two digits) followed directly by
an offset ``+hh:mm``, ``-hh:mm`` or ``Z``. Anything after the offset is ignored,
so ``... UTC`` still parses. Fractional seconds, a missing time, impossible
dates (30 February, hour 24), junk, empty text and null give no instant.

The days computed here never depend on ``spark.sql.session.timeZone``: they are
derived from epoch seconds, so the same data gives the same days on every
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted prefix of a posting-time text: date, 'T', time, then the offset.
INSTANT_PREFIX = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(?:Z|[+-]\d{2}:\d{2})"
# Datetime pattern for that prefix; XXX reads both 'Z' and '+05:30'.
INSTANT_FORMAT = "y-M-d'T'H:m:sXXX"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_instant(date: Column | str) -> Column:
    """The instant (TIMESTAMP) named by a posting-time text, or null.

    ``try_to_timestamp`` returns null instead of raising under ANSI mode, and
    the strict resolver rejects impossible dates. This relies on the default
    datetime parser policy; under ``spark.sql.legacy.timeParserPolicy=LEGACY``
    impossible dates would roll over instead.
    """
    prefix = F.regexp_extract(_col(date), INSTANT_PREFIX, 0)
    return F.try_to_timestamp(prefix, F.lit(INSTANT_FORMAT))


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day (DATE) of an instant, whatever the session zone."""
    seconds = F.unix_seconds(_col(instant))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """The instant truncated to its whole UTC hour (TIMESTAMP)."""
    seconds = F.unix_seconds(_col(instant))
    return F.timestamp_seconds(F.floor(seconds / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR)


def day_in_zone(instant: Column | str, zone: str) -> Column:
    """The calendar day of an instant in a named time zone (e.g. ``Asia/Kolkata``).

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    moment (daylight saving included); reading the shifted epoch seconds keeps
    the result independent of the session zone.
    """
    shifted = F.from_utc_timestamp(_col(instant), zone)
    return utc_day(shifted)


def post_day(date: Column | str) -> Column:
    """The UTC calendar day of a posting-time text, or null when it names no instant."""
    return utc_day(post_instant(date))
