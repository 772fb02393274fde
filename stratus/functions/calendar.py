"""Calendar expressions: Gregorian month lengths, safe dates and decades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    """Length of the month by the Gregorian rule; NULL for a month outside 1-12."""
    return (
        F.when(month == 2, F.when(is_leap_year(year), 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month.between(1, 12), 31)
    )


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) names a day that exists; NULL parts give false."""
    return F.coalesce(year.isNotNull() & (day >= 1) & (day <= days_in_month(year, month)), F.lit(False))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE of (year, month, day), NULL when no such day exists.

    ``make_date`` raises on impossible dates under ANSI mode, so it is only
    reached for checked parts.
    """
    return F.when(is_real_date(year, month, day), F.make_date(year, month, day))


def decade(year: Column) -> Column:
    """The year floored to its decade; NULL stays NULL."""
    return (F.floor(year / 10) * 10).cast("int")


def utc_day(moment: Column) -> Column:
    """Calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
