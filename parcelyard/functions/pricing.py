"""Tariffs and surcharges. Amounts use decimal types, so sums are exact to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from parcelyard.rules import RuleLists

# Dollars per special-broker label: the three tiers, and the flat price for single-merchant runs.
LOW_TIER_PRICE = Decimal("1.50")
STANDARD_PRICE = Decimal("3.00")
HIGH_TIER_PRICE = Decimal("4.80")
FLAT_PRICE = Decimal("3.80")

# Handling fee in dollars for products that need extra packing.
HANDLING_FEE = Decimal("0.50")


def cents(dollars: Column) -> Column:
    return (dollars * 100).cast("bigint")


def flat_tariff() -> Column:
    return lit(FLAT_PRICE)


def with_tiered_tariff(labels: DataFrame, rules: RuleLists) -> DataFrame:
    """Add ``price`` to special-broker labels by full ``item_label``, so ``A x2`` and ``A`` are priced separately."""
    item_label = col("item_label")
    price = (
        when(rules.names("dear_label", item_label), HIGH_TIER_PRICE)
        .when(
            rules.names("cheap_label", item_label) | (col("fragments") > 0),
            LOW_TIER_PRICE,
        )
        .otherwise(STANDARD_PRICE)
    )
    return (
        rules.with_fragments(labels, "cheap_fragment", "item_label")
        .withColumn("price", price)
        .drop("fragments")
    )


def flat_surcharge(merchant: Column, sku: Column, rules: RuleLists) -> Column:
    """Return one handling fee, regardless of quantity, for a surcharged merchant's signature SKU; else 0."""
    has_surcharge = rules.names("surcharge_merchant", merchant) & rules.names(
        "signature_sku", sku
    )
    return when(has_surcharge, HANDLING_FEE).otherwise(0)


def with_unit_surcharge(lines: DataFrame, rules: RuleLists) -> DataFrame:
    """Add ``handling``: a fee per unit per surcharge substring in the SKU; null if due but quantity is null."""
    has_surcharge = rules.names("surcharge_merchant", col("merchant")) & (
        col("fragments") > 0
    )
    fee = when(
        has_surcharge, lit(HANDLING_FEE) * col("fragments") * col("quantity")
    ).otherwise(0)
    return (
        rules.with_fragments(lines, "surcharge_fragment", "sku")
        .withColumn("handling", fee)
        .drop("fragments")
    )
