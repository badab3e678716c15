"""Dates and instants from the text fields of webhooks and spend files.

All results are independent of the session time zone: instants are read only when the text
carries its own zone, and calendar dates are computed from epoch arithmetic in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional seconds and fraction and a zone: Z or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# A calendar date written at the start of a text, followed by the end, a 'T' or a space.
DATE_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ]|$)"

# A whole text that is exactly a yyyy-MM-dd date.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col: str | Column) -> Column:
    """Timestamp of an ISO-8601 instant with a time and a zone; NULL for anything else.

    Texts without a zone (bare dates, local times) are rejected rather than read in the
    session zone, and impossible dates or times give NULL instead of failing the job.
    """
    c = _c(col)
    with_seconds = F.regexp_replace(c, r"^(.{13}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(c.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def date_prefix(col: str | Column) -> Column:
    """The yyyy-MM-dd date written at the start of the text, ignoring any time and offset.

    '2024-03-01T23:30:00-05:00' gives 2024-03-01 whatever the session zone. Text that does not
    start with a valid calendar date ('TBD', '', '2024-13-40T...') gives NULL.
    """
    return F.try_to_date(F.regexp_extract(_c(col), DATE_PREFIX_PATTERN, 1), "yyyy-MM-dd")


def iso_date(col: str | Column) -> Column:
    """Date of a text that is exactly a valid yyyy-MM-dd date; NULL for other formats."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_c(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0-23, of a timestamp in UTC."""
    secs = F.unix_seconds(_c(ts))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def iso_weekday(date: str | Column) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_c(date)) + F.lit(1)).cast("int")


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _c(date)
    return F.date_sub(d, F.weekday(d))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when end is earlier)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3_600_000_000.0)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)
