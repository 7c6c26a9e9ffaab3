"""Date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def date_start_micros(d: Column) -> Column:
    """Microseconds since the epoch of the first instant (UTC) of a date."""
    return F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY)


def month_close_micros(month: Column, grace_days: int) -> Column:
    """First instant of the month after ``month`` plus ``grace_days``, in micros."""
    return date_start_micros(F.date_add(F.add_months(month, 1), grace_days))


def release_year(release_date: Column) -> Column:
    """Year from the first four characters of a release date; NULL unless 4 digits, not 0000."""
    head = F.substring(release_date, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$") & (head != "0000"), head.cast("bigint"))


def valid_release_date(release_date: Column) -> Column:
    """True if the text is YYYY, YYYY-MM or YYYY-MM-DD, a real date, year >= 1000."""
    rd = release_date
    year_ok = F.substring(rd, 1, 4).rlike("^[1-9][0-9]{3}$")
    full = F.try_to_date(rd, "yyyy-MM-dd")
    full_ok = rd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.date_format(full, "yyyy-MM-dd") == rd)
    month_ok = rd.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    year_only = rd.rlike(r"^[0-9]{4}\z")
    return F.coalesce(rd.isNotNull() & year_ok & (year_only | month_ok | full_ok), F.lit(False))
