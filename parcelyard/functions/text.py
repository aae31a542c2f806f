"""Normalize names, phone numbers and postal codes for use as match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    rlike,
    substring,
    trim,
    upper,
)


def folded(text: Column | str) -> Column:
    """Uppercase and trim the text, and collapse repeated spaces."""
    return regexp_replace(upper(trim(text)), "  +", " ")


def zip5(zip_code: Column | str) -> Column:
    """Return the first five characters, dropping any ZIP+4 suffix. Does not trim or pad."""
    return substring(zip_code, 1, 5)


def zip3(zip_code: Column | str) -> Column:
    """Return the first three characters, which identify the postal sorting area."""
    return substring(zip_code, 1, 3)


def is_us_zip(zip_code: Column | str) -> Column:
    """Return whether the postal code starts with five ASCII digits."""
    return rlike(zip_code, lit(r"\A\d{5}"))


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to ten digits; null for any other digit count or an all-zero placeholder."""
    digits = regexp_replace(phone, r"\D", "")
    return regexp_substr(digits, lit(r"\A(?!0{10})\d{10}\z"))


def or_unknown(col_name: str) -> Column:
    """Replace nulls in the column with ``unknown``."""
    return coalesce(col_name, lit("unknown")).alias(col_name)
