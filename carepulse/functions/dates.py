"""Date and time rules, written so that results never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import ColumnOrName, col
from carepulse.functions.text import has_any

AS_OF_CONF = "spark.carepulse.asOf"

# Statuses that stop a task from counting as late.
DONE_WORDS = ("complete", "cancelled")
# Statuses that make a task no longer open.
CLOSED_WORDS = ("complete", "closed", "cancelled")


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The report date, fixed once on the driver so every partition and retry sees
    the same day: the argument, else the session setting ``spark.carepulse.asOf``,
    else today in UTC."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def resolve_cutoff(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """A cut-off instant in UTC: the argument, else midnight UTC starting the report
    date of :func:`resolve_as_of`."""
    if as_of is None:
        day = resolve_as_of(spark)
        return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def date_lit(day: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(day).cast("date")


def instant_lit(ts: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of the session zone."""
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_overdue(due: ColumnOrName, status: ColumnOrName, as_of: Column) -> Column:
    """Whole calendar days a task is late on `as_of` (a DATE column).

    0 without a due date or when the status says complete or cancelled (substring,
    case ignored, so 'Incomplete' is never late and 'Canceled' can be); a task due
    on the report date is not late.
    """
    late = F.greatest(F.lit(0), F.datediff(as_of, col(due)))
    return F.when(col(due).isNull() | has_any(status, *DONE_WORDS), F.lit(0)).otherwise(late).cast("int")


def is_open(status: ColumnOrName) -> Column:
    """A task is open unless its status says complete, closed or cancelled."""
    return ~has_any(status, *CLOSED_WORDS)
