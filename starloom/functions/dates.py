"""Date and time helpers. All timestamps are ``timestamp_ntz`` in UTC, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Return a UTC wall-clock time as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return a date literal."""
    return F.lit(value.isoformat()).cast("date")


def month_start(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(value), "month")


def month_number(value: Column | str) -> Column:
    """Return the number of months since January 1970, for subtracting and enumerating calendar months."""
    return (F.year(value) - 1970) * 12 + F.month(value) - 1


def month_from_number(months_since_epoch: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.add_months(day(date(1970, 1, 1)), months_since_epoch)


def parse_yyyymmdd(column: str) -> Column:
    """Convert a ``yyyyMMdd`` integer column to a date, returning null unless it is a valid eight-digit date.

    Only leap days go through the date parser. It is five times slower than arithmetic and throws an exception for
    every invalid value, and a bad load may contain only invalid values.
    """
    quoted_column = f"`{column}`"
    month = f"int({quoted_column} div 100) % 100"
    days_in_month = (
        f"get(array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), {month})"
    )
    return F.expr(
        f"""CASE WHEN {quoted_column} < 10000000 OR {quoted_column} > 99999999 THEN NULL
        WHEN ({quoted_column} - 1) % 100 < {days_in_month} THEN make_date(int({quoted_column} div 10000), {month}, {quoted_column} % 100)
        WHEN {quoted_column} % 10000 = 229 THEN try_to_date(string({quoted_column}), 'yyyyMMdd') END"""
    )


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole years, negative before birth. A 29 February birthday is 1 March in non-leap years."""
    is_before_birthday = F.month(as_of) * 100 + F.dayofmonth(as_of) < F.month(
        birth_date
    ) * 100 + F.dayofmonth(birth_date)
    return F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int")
