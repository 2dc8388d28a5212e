"""Date expressions. Business periods are based on the official date, never the source file's month."""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    sequence,
    transform,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def first_day(year: int, month: int = 1) -> Column:
    return make_date(lit(year), lit(month), lit(1))


def last_day(year: int, month: int = 12) -> Column:
    return make_date(lit(year), lit(month), lit(monthrange(year, month)[1]))


def days_in_months(year: int, first_month: int = 1, last_month: int = 12) -> Column:
    """Return an array of all dates in the inclusive month range."""
    start = first_day(year, first_month)
    return transform(
        sequence(lit(0), datediff(last_day(year, last_month), start)),
        lambda n: start + n,
    )


def is_official_date_in(
    year: int, first_month: int = 1, last_month: int = 12
) -> Column:
    """Check whether the official date is in the given months, using a range to allow Parquet predicate pushdown."""
    return col("oficializacion").between(
        first_day(year, first_month), last_day(year, last_month)
    )


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key as a `yyyymmdd` integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date_col, "yyyy-MM")


def official_month() -> Column:
    return year_month("oficializacion").alias("anio_mes")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date_col, "MMMM")


def clearance_days() -> Column:
    """Return calendar days from the official date to clearance: null if uncleared, negative if out of order."""
    return datediff("cancelacion", "oficializacion")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
