"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first, matching Spark's dayofweek numbering 1..7.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(ts: dt.datetime) -> Column:
    """A timestamp literal for an aware ``datetime``, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end`` as BIGINT; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def calendar_age(dob: str | Column, as_of: dt.date) -> Column:
    """Difference of calendar years between ``as_of`` and the birth date, ignoring month and day."""
    return (F.lit(as_of.year) - F.year(_col(dob))).cast("bigint")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name of a date; NULL for a NULL date.

    The NULL case is guarded explicitly: ``element_at`` with a NULL index has been seen to
    return the last element instead of NULL.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    day = F.dayofweek(_col(d))
    return F.when(day.isNotNull(), F.element_at(names, day))
