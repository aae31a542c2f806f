"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, datediff, expr, lit, replace, weekday


def is_on_days(days: Iterable[date], column: str = "batch_date") -> Column:
    """Build a predicate matching the given dates, using literals to enable partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{column} IN ({literals})" if literals else "false")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))


def days_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar days between two date or ``timestamp_ntz`` columns."""
    return datediff(col(end_col).cast("date"), col(start_col).cast("date"))


def day_stamp(date_col: str = "batch_date") -> Column:
    """Format a date as ``yyyy_MM_dd`` for file and directory names."""
    return replace(col(date_col).cast("string"), lit("-"), lit("_"))


def parse_day_stamp(date_str: Column) -> Column:
    """Parse a ``yyyy_MM_dd`` string as a date, returning null if it is invalid."""
    return replace(date_str, lit("_"), lit("-")).try_cast("date")
