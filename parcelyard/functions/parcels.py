"""Column expressions for shipping label fields and parcel weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, lit, upper, when

OUNCES_PER_POUND = 16

# Postal abbreviations of Canada's provinces and territories.
CANADIAN_CODES = (
    "AB",
    "BC",
    "MB",
    "NB",
    "NL",
    "NS",
    "NT",
    "NU",
    "ON",
    "PE",
    "QC",
    "SK",
    "YT",
)


def item_label(sku: Column, quantity: Column) -> Column:
    """Return the SKU, with `` x<quantity>`` appended for multi-unit parcels."""
    return when(quantity >= 2, concat(sku, lit(" x"), quantity)).otherwise(sku)


def parcel_weight(unit_weight: Column, quantity: Column) -> Column:
    """Return the unrounded parcel weight in pounds, or null if either input is null."""
    return unit_weight * quantity


def single_unit_only(dimension: Column, quantity: Column) -> Column:
    """Return the catalog dimension, or null for multi-unit parcels because their box size is unknown."""
    return when(quantity >= 2, None).otherwise(dimension)


def country(state: Column) -> Column:
    """Return ``CA`` for Canadian codes and ``US`` for anything else, including California and null."""
    return when(state.isin(*CANADIAN_CODES), "CA").otherwise("US")


def rubber_stamp(store: Column, item: Column) -> Column:
    """Build the packing note printed on a label: the uppercase store name followed by the item."""
    return concat(upper(store), lit(" "), item)


def billed_pounds(ounces: Column) -> Column:
    """Convert ounces to whole pounds, rounding up to match carrier billing."""
    return ceil(ounces / OUNCES_PER_POUND).cast("bigint")
