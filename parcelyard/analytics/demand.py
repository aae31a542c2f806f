"""SKU demand trends, best sellers and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
)

from parcelyard.functions.dates import week_start
from parcelyard.operators.calendar import with_calendar
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.groups import top_n_per_group
from parcelyard.operators.joins import join_null_safe, join_lookup
from parcelyard.operators.totals import units
from parcelyard.profiles import SHEET_KEYS
from parcelyard.scratch import staged


def rolling_demand(daily_units: DataFrame, lines: DataFrame) -> DataFrame:
    """Return daily, trailing 7-day and prior 7-day units for every SKU on every date in ``lines``."""
    # Each SKU's map has one entry per day, so the number of dates bounds its size and the windows below.
    histories = daily_units.groupBy("sku").agg(
        map_from_entries(collect_list(struct("batch_date", "units"))).alias("history")
    )
    sku_days = with_calendar(histories, lines).withColumn(
        "batch_date", explode("calendar")
    )
    units_sold = coalesce(try_element_at("history", "batch_date"), lit(0))
    date_window = Window.partitionBy("sku").orderBy(unix_date("batch_date"))
    recent = col("units_7d")
    prior = col("units_prior_7d")
    return (
        sku_days.select("sku", "batch_date", units_sold.alias("units"))
        .withColumn("units_7d", F.sum("units").over(date_window.rangeBetween(-6, 0)))
        .withColumn(
            "units_prior_7d", F.sum("units").over(date_window.rangeBetween(-13, -7))
        )
        .fillna(0, ["units_prior_7d"])
        .withColumn("growth", when(prior > 0, recent / prior))
    )


def top_skus(lines: DataFrame, count: int = 3) -> DataFrame:
    """Return the best-selling SKUs per merchant and week, with their share of the week's units."""
    week_keys = ["merchant", "week_start"]
    sales = (
        lines.where(all_not_null("sku"))
        .groupBy("merchant", week_start("batch_date").alias("week_start"), "sku")
        .agg(units())
    )
    top_sellers = top_n_per_group(sales, week_keys, [desc("units"), asc("sku")], count)
    weekly_totals = sales.groupBy(*week_keys).agg(F.sum("units").alias("all_units"))
    share = when(col("all_units") > 0, col("units") / col("all_units"))
    return top_sellers.join(weekly_totals, week_keys).select(
        *week_keys, "position", "sku", "units", share.alias("share")
    )


def bundle_candidates(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders, with their lift and an existing-bundle flag."""
    order_keys = [*SHEET_KEYS, "order_id"]
    items = (
        lines.where(all_not_null("order_id", "sku"))
        .select(*order_keys, "sku")
        .distinct()
    )
    basket_sizes = items.groupBy(*order_keys).agg(F.count("*").alias("width"))
    items = staged(
        join_null_safe(items, basket_sizes, order_keys).select(
            struct("width", *order_keys).alias("basket"), "sku"
        )
    )
    sku_stats = staged(
        items.groupBy("sku").agg(
            F.count("*").alias("orders"), F.max("basket").alias("widest")
        )
    )
    item_counts_by_size = items.groupBy("basket.width").count()
    total_orders = item_counts_by_size.agg(F.sum(col("count") / col("width"))).scalar()
    pairs = _frequent_sku_pairs(items, sku_stats)
    for side, other_side in ("ab", "ba"):
        order_counts = sku_stats.select("sku", "orders").toDF(
            f"sku_{side}", f"orders_{side}"
        )
        bundles = catalog.select("sku", lit(True)).toDF("bundle", f"starts_with_{side}")
        pairs = pairs.withColumn(
            "bundle", concat_ws(" ", f"sku_{side}", f"sku_{other_side}")
        )
        pairs = join_lookup(
            join_lookup(pairs, order_counts, f"sku_{side}"), bundles, "bundle"
        )
    lift = col("orders_both") * total_orders / col("orders_a") / col("orders_b")
    in_catalog = coalesce("starts_with_a", "starts_with_b", lit(False))
    count_cols = ("orders_both", "orders_a", "orders_b")
    return pairs.select(
        "sku_a",
        "sku_b",
        *count_cols,
        lift.alias("lift"),
        in_catalog.alias("in_catalog"),
    )


def _frequent_sku_pairs(items: DataFrame, sku_stats: DataFrame) -> DataFrame:
    """Return ``(sku_a, sku_b, orders_both)``, avoiding a quadratic self-join on a very large basket.

    If two SKUs share two baskets, the smaller one cannot be either SKU's largest. Each SKU's largest
    basket can therefore be excluded from the self-join without losing a pair. This misses at most one
    shared basket per pair (the smaller of the two largest), which a follow-up join adds to the count.
    """
    candidate_items = join_lookup(items, sku_stats, "sku").where(
        col("basket") != col("widest")
    )
    candidate_items = candidate_items.where(col("basket.width") > 1).select(
        "basket", "sku", "widest"
    )
    a, b = (
        candidate_items.toDF("basket", f"sku_{side}", f"widest_{side}") for side in "ab"
    )
    sku_to_check = when(col("widest_a") < col("widest_b"), col("sku_b")).otherwise(
        col("sku_a")
    )
    pairs = (
        a.join(b, "basket")
        .where(col("sku_a") < col("sku_b"))
        .groupBy(
            "sku_a",
            "sku_b",
            least("widest_a", "widest_b").alias("basket"),
            sku_to_check.alias("sku"),
        )
        .count()
    )
    pairs = join_null_safe(
        pairs, items.withColumn("uncounted", lit(1)), ["basket", "sku"]
    )
    orders_both = col("count") + coalesce("uncounted", lit(0))
    return pairs.select("sku_a", "sku_b", orders_both.alias("orders_both")).where(
        "orders_both >= 2"
    )
