"""Cast sheet cells to typed values. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

_YEAR = r"(?!0000)\d{4}"
_DASHED_TIME = rf"\A{_YEAR}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_SLASHED_TIME = rf"\A{_YEAR}/\d\d/\d\d \d\d:\d\d\z"
_MONTH_FIRST_TIME = rf"\A(\d\d)/(\d\d)/({_YEAR}) (\d\d:\d\d)\z"


def cast_quantity(col: Column) -> Column:
    """Cast a plain decimal string to int, truncating toward zero. Zero and negatives are allowed."""
    return regexp_extract(col, r"\A *([+-]?\d+)(?:\.\d+)? *\z", 1).try_cast("int")


def cast_measure(col: Column) -> Column:
    """Cast a weight or length to a decimal with three decimal places."""
    return col.try_cast("decimal(10,3)")


def parse_time(col: Column) -> Column:
    """Parse a valid ``timestamp_ntz`` from any of the four formats that the shops export.

    Supported formats are ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd``, ``yyyy/MM/dd HH:mm`` and
    ``MM/dd/yyyy HH:mm``. The format is detected by regex, so each value is parsed only once.
    """
    normalized = (
        when(col.rlike(_DASHED_TIME), col)
        .when(col.rlike(_SLASHED_TIME), replace(col, lit("/"), lit("-")))
        .when(
            col.rlike(_MONTH_FIRST_TIME),
            regexp_replace(col, _MONTH_FIRST_TIME, "$3-$1-$2 $4"),
        )
    )
    return normalized.try_cast("timestamp_ntz")


def number_as_text(number: Column) -> Column:
    """Convert a numeric id or other value to a string: ``123.0`` and ``1.23E2`` both become ``123``."""
    digits = when(number % 1 == 0, number.try_cast("decimal(38,0)").cast("string"))
    return coalesce(digits, when(~isnan(number), number.cast("string")))


def number_as_zip(number: Column) -> Column:
    """Convert a numeric ZIP or ZIP+4 to a string, restoring its leading zeros."""
    digits = number_as_text(number)
    width = when(length(digits) <= 5, 5).otherwise(greatest(length(digits), lit(9)))
    return lpad(digits, width, "0")
