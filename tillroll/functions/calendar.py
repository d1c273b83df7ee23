"""Calendar attributes computed inside the JVM, with English names and Monday = 0."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal.

    ``F.lit`` turns a Python datetime into a session-time-zone timestamp, which shifts
    when compared with zone-less columns under a non-UTC session; going through text
    keeps the wall-clock value exactly.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(col: Column) -> Column:
    """The zone-less timestamp truncated to its hour (``date_trunc`` would return a zoned timestamp)."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def date_key(col: Column) -> Column:
    """The day of a date or timestamp as the integer yyyyMMdd; time of day is dropped."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def weekday_name(col: Column) -> Column:
    """Full English day name (Monday ... Sunday); Spark formats dates in the US locale."""
    return F.date_format(col, "EEEE")


def month_name(col: Column) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(col, "MMMM")


def year_month(col: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(col, "yyyy-MM")


def weekday_number(col: Column) -> Column:
    """0 for Monday up to 6 for Sunday (``dayofweek`` would start at Sunday = 1)."""
    return F.weekday(col)


def calendar_columns(date_col: str = "Date") -> dict[str, Column]:
    """The calendar attributes of ``date_col``, in the order the date dimension stores them."""
    d = F.col(date_col)
    wd = weekday_number(d)
    return {
        "Year": F.year(d),
        "Quarter": F.quarter(d),
        "MonthNumber": F.month(d),
        "MonthName": month_name(d),
        "YearMonth": year_month(d),
        "Day": F.dayofmonth(d),
        "Weekday": weekday_name(d),
        "WeekdayNumber": wd,
        "IsWeekend": wd.isin(5, 6),
    }
