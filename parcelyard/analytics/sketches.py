"""Approximate aggregations that use fixed-size sketches to avoid shuffling the full dataset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    xxhash64,
)

from parcelyard.functions.dates import week_start
from parcelyard.functions.text import folded, or_unknown, zip5
from parcelyard.operators.cleaning import all_not_null
from parcelyard.profiles import SHEET_KEYS

RECIPIENT_SKETCHES = "batch_date date, merchant string, lines bigint, sketch binary"

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Pre-merge sketches in this many groups, so no single task merges a sketch from every scan task.
_MERGE_GROUPS = 256


def recipient_sketches(order_lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of recipients per sheet, ignoring case, extra spaces and ZIP+4 suffixes."""
    recipient_hash = xxhash64(folded("recipient"), folded("address1"), zip5("zip"))
    return (
        order_lines.where(all_not_null("recipient", "address1", "zip"))
        .groupBy(*SHEET_KEYS)
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(recipient_hash, _REGISTER_BITS).alias("sketch"),
        )
    )


def distinct_recipients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct recipients per merchant, both weekly and overall (period ``all``)."""
    periods = array(week_start("batch_date").cast("string"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("merchant", "period")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("recipients"),
        )
    )


def cost_quantiles(labels: DataFrame) -> DataFrame:
    """Compute the exact min and max cost and approximate p50, p90 and p99 per carrier and service."""
    cost = col("cost").cast("double")
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        cost, [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    return (
        labels.where(all_not_null("cost"))
        .groupBy(or_unknown("carrier"), or_unknown("service"))
        .agg(
            count("*").alias("labels"),
            F.min(cost).alias("min_cost"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
            F.max(cost).alias("max_cost"),
        )
    )


def frequent_addresses(order_lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all addresses on at least ``min_share`` of rows, and none below half that, in a single pass.

    A frequent-items sketch with m counters overestimates by at most 3.5 N / m. The sketch is sized to keep
    that error under a quarter of ``min_share``, so a threshold at three quarters guarantees both bounds.
    """
    num_counters = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    addresses = order_lines.where(all_not_null("address1", "zip")).select(
        to_json(array(folded("address1"), zip5("zip"))).alias("item"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = addresses.groupBy("merge_group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    # Group by a constant so empty input yields no rows instead of an untyped sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"), expr(top_k_sql).alias("top")
    )
    address_parts = from_json("item", "array<string>")
    return (
        merged.select("rows", inline("top"))
        .where(col("count") >= col("rows") * min_share * 0.75)
        .select(
            address_parts[0].alias("address"),
            address_parts[1].alias("zip5"),
            col("count").alias("lines"),
        )
    )
