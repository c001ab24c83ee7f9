"""Column expressions shared by the operators: money, seeded randomness and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """First day of the calendar month of a date (null stays null)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def utc_day_number(ts_col: Column | str) -> Column:
    """Whole days since 1970-01-01 of a UTC instant, whatever the session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("long")


__all__ = ["month_start", "utc_day_number"]
