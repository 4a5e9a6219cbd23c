"""Calendar parts of an order date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date: str | Column) -> Column:
    """'yyyy-MM' of a date. Years of four digits are put together from numbers, which is far faster than a date format."""
    d = F.col(date) if isinstance(date, str) else date
    year, month = F.year(d), F.month(d)
    return F.when(year.between(1000, 9999), F.concat(year.cast("string"), F.when(month < 10, "-0").otherwise("-"), month.cast("string"))).otherwise(
        F.date_format(d, "yyyy-MM")
    )


def calendar_columns(date_col: str = "order_date", prefix: str = "order_date") -> list[Column]:
    """Day of month, month, weekday (Monday 0 to Sunday 6), year and 'yyyy-MM' of a date.

    A null date gives nulls in all five parts. The weekday column keeps its
    historical name ``<prefix>_week``; it is not a week of the year.
    """
    d = F.col(date_col)
    return [
        F.dayofmonth(d).alias(f"{prefix}_day"),
        F.month(d).alias(f"{prefix}_mnth"),
        F.weekday(d).alias(f"{prefix}_week"),
        F.year(d).alias(f"{prefix}_year"),
        year_month(d).alias(f"{prefix}_yr_mnth"),
    ]


CALENDAR_COLUMNS = [
    "order_date_day",
    "order_date_mnth",
    "order_date_week",
    "order_date_year",
    "order_date_yr_mnth",
]


def quarter_of(date_col: str = "order_date") -> Column:
    return F.quarter(F.col(date_col))
