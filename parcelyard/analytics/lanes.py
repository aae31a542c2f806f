"""Compare each merchant's lane assignments across routing profiles and manual overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from parcelyard.operators import routing
from parcelyard.operators.cleaning import clean_orders, is_blank, normalize_skus
from parcelyard.operators.totals import units
from parcelyard.profiles import (
    ALL_MERCHANTS,
    PICK_LIST_ONLY,
    SHEET_KEYS,
    SINGLE_MERCHANT,
)
from parcelyard.rules import RuleLists


def compare_profiles(
    order_lines: DataFrame,
    sku_aliases: DataFrame,
    surcharge_zips: DataFrame,
    rules: RuleLists,
) -> DataFrame:
    """Count lines and units per merchant for each combination of lanes assigned by the three profiles."""
    cleaned = routing.with_zip_list_flags(clean_orders(order_lines), surcharge_zips)
    # The pick-list-only profile uses raw SKUs, so compute its lane before resolving aliases.
    cleaned = cleaned.withColumn("basic_lane", routing.lane(rules, PICK_LIST_ONLY))
    lines = routing.with_override_day(normalize_skus(cleaned, sku_aliases), order_lines)
    combinations = lines.groupBy(
        "merchant",
        routing.lane(rules, ALL_MERCHANTS).alias("multi_lane"),
        routing.lane(rules, SINGLE_MERCHANT).alias("single_lane"),
        "basic_lane",
    ).agg(count("*").alias("lines"), units())
    merchant_total = F.sum("lines").over(Window.partitionBy("merchant"))
    return combinations.withColumn("share", col("lines") / merchant_total)


def override_impact(
    order_lines: DataFrame, sku_aliases: DataFrame, rules: RuleLists
) -> DataFrame:
    """Compare manual overrides with the special routing rule per sheet, on days when overrides replace it."""
    eligible = normalize_skus(
        order_lines.where(routing.special_eligible(rules)), sku_aliases
    )
    df = routing.with_override_day(eligible, order_lines).where("override_day")
    df = df.withColumns(
        {
            "is_line": ~is_blank(df),
            "by_rule": routing.special_by_rule(rules),
            "marked": routing.marked_by_hand(),
        }
    )
    is_line = col("is_line")
    matches_rule = col("by_rule")
    is_marked = col("marked")
    sheets = df.groupBy(*SHEET_KEYS).agg(
        bool_or(is_line).alias("has_lines"),
        bool_or("has_broker_column").alias("own_column"),
        count_if(is_line & matches_rule & is_marked).alias("rule_and_mark"),
        count_if(is_line & matches_rule & ~is_marked).alias("rule_only"),
        count_if(is_line & ~matches_rule & is_marked).alias("mark_only"),
        count_if(is_line & ~matches_rule & ~is_marked).alias("neither"),
    )
    return sheets.where("has_lines").drop("has_lines")
