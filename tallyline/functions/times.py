"""UTC calendar arithmetic on epoch seconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_from_unix_date,
    day,
    expr,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    trunc,
    unix_date,
    when,
    year,
)

from tallyline.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MDY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def floor_to(ts: ColumnOrName, step: int) -> Column:
    """Round ``ts`` down to a multiple of ``step``."""
    return as_column(ts) - pmod(ts, lit(step))


def ceil_to(ts: ColumnOrName, step: int, origin: int = 0) -> Column:
    """Round ``ts`` up to a multiple of ``step``, measured from ``origin``."""
    return as_column(ts) + pmod(origin - as_column(ts), lit(step))


def hour_end(ts: ColumnOrName) -> Column:
    """Return the end ``T`` of the hourly window ``[T - 3600, T)`` that contains ``ts``."""
    return floor_to(ts, HOUR) + HOUR


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(ts) / DAY).cast("int"))


def period_end_date(end_ts: ColumnOrName) -> Column:
    """Return the date of the last second before ``end_ts``; midnight maps to the previous day."""
    return utc_date(as_column(end_ts) - 1)


def utc_week(ts: ColumnOrName) -> Column:
    """Return the Monday of the week that contains ``ts``."""
    return trunc(utc_date(ts), "week")


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the month that contains ``ts``."""
    return trunc(utc_date(ts), "month")


def month_number(ts: ColumnOrName) -> Column:
    """Return the number of whole months between 1970-01-01 and ``ts``."""
    date = utc_date(ts)
    return (year(date) - 1970) * 12 + month(date) - 1


def month_from_number(epoch_months: ColumnOrName) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), as_column(epoch_months).cast("int"))


def day_start(date: ColumnOrName) -> Column:
    """Return the start of a date in epoch seconds."""
    return unix_date(date).cast("bigint") * DAY


def datetime_text(ts: ColumnOrName) -> Column:
    """Format like ``2019-06-05 07:08:09``."""
    return (expr(_EPOCH) + as_column(ts).cast("interval second")).cast("string")


def date_text(ts: ColumnOrName) -> Column:
    """Format like ``2019-06-05``."""
    return utc_date(ts).cast("string")


def mdy_text(ts: ColumnOrName) -> Column:
    """Format like ``6/5/2019``."""
    date = utc_date(ts)
    return concat_ws("/", month(date), day(date), year(date))


def parse_datetime(text: ColumnOrName) -> Column:
    """Parse a ``datetime_text`` string to epoch seconds; null if invalid."""
    return (as_column(text).try_cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``date_text`` string to a date; null if invalid."""
    return as_column(text).try_cast("date")


def parse_mdy(text: ColumnOrName) -> Column:
    """Parse a month/day/year string (leading zeros optional) to a date; null if invalid."""
    iso_date = regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return when(as_column(text).rlike(_MDY_PATTERN), parse_date(iso_date))
