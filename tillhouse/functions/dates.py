"""Dates written as text in the landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_month_day_year(col: Column | str) -> Column:
    """``M/D/YYYY`` or ``M/D/YY`` text to a date; two-digit years 00-49 are 20xx, 50-99 are 19xx.

    Spark's ``yy`` pattern reads every two-digit year as 20xx, so years that land
    after 2049 are moved back a century.
    """
    c = _c(col)
    four = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))
    two_raw = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(c, "M/d/yy"))
    two = F.when(F.year(two_raw) >= 2050, F.add_months(two_raw, -1200)).otherwise(two_raw)
    return F.coalesce(four, two)


def parse_birthday_text(col: Column | str) -> Column:
    """Birthday text in ``M/D/YYYY`` or ``YYYY-MM-DD`` to a date; anything else is NULL."""
    c = _c(col)
    mdy = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(mdy, iso)


def date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` value, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(col))


def midnight(day) -> Column:
    """A date as a ``timestamp_ntz`` literal at midnight."""
    return F.lit(day).cast("date").cast("timestamp_ntz")
