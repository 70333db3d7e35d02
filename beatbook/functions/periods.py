"""Date and time helpers. Incident timestamps are timezone-naive, so nothing here depends on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(value: dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000, which result from data entry errors."""
    return F.lit(value.isoformat()).cast("date")


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def previous_month(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """Return the start (inclusive) and end (exclusive) of the calendar month before ``run_date``."""
    end = run_date.replace(day=1)
    return (end - dt.timedelta(days=1)).replace(day=1), end


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, without time zone conversion."""
    return F.expr(
        f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)) * 1000000)"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert the output of ``epoch_micros`` back to a timestamp."""
    return timestamp_literal(dt.datetime(1970, 1, 1)) + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def calendar_year(date: Column | str) -> Column:
    return F.year(date).cast("bigint")


def year_quarter(date: Column | str) -> Column:
    """Format the date as a year-quarter label, such as ``2024-Q4``."""
    return F.concat(F.lpad(F.year(date), 4, "0"), F.lit("-Q"), F.quarter(date))


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def week_start(date: Column | str) -> Column:
    """Truncate the date to the Monday of its week."""
    return F.trunc(date, "week")


def month_partition(date: Column | str) -> Column:
    """Return the monthly partition value, such as ``2024-03``, or ``undated`` for a null date."""
    return F.coalesce(
        F.substring(month_start(date).cast("string"), 1, 7), F.lit("undated")
    )
