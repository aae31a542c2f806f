"""Audit the weight catalog against orders and billed parcels for missing or incorrect entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    levenshtein,
    lit,
    min_by,
    struct,
    trim,
    upper,
)

from parcelyard.functions.parcels import OUNCES_PER_POUND
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.groups import filter_unique_keys
from parcelyard.operators.joins import join_null_safe, join_lookup
from parcelyard.operators.percentiles import exact_percentiles
from parcelyard.operators.similarity import MAX_EDITS, near_pairs
from parcelyard.operators.totals import units
from parcelyard.operators.uploads import with_parcel_columns
from parcelyard.profiles import ORDER_KEYS
from parcelyard.scratch import staged


def catalog_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ordered SKUs missing from the catalog, each with the closest catalog SKU within two edits.

    The edit distance ignores case and leading or trailing spaces.
    """
    unmatched_lines = join_lookup(
        lines.where(all_not_null("sku")), catalog.select("sku"), "sku", "left_anti"
    )
    missing_skus = staged(
        unmatched_lines.groupBy("sku").agg(
            count("*").alias("lines"), units(), F.min("batch_date").alias("first_date")
        )
    )

    def prepare_for_matching(skus: DataFrame) -> DataFrame:
        return skus.select(
            col("sku").alias("id"),
            lit(0).alias("block"),
            upper(trim("sku")).alias("text"),
        )

    distance = levenshtein(upper(trim("probe_id")), upper(trim("target_id")), MAX_EDITS)
    best_matches = (
        near_pairs(prepare_for_matching(missing_skus), prepare_for_matching(catalog))
        .withColumn("distance", distance)
        .where(col("distance") >= 0)
        .groupBy(col("probe_id").alias("sku"))
        .agg(
            min_by("target_id", struct("distance", "target_id")).alias("suggestion"),
            F.min("distance").alias("distance"),
        )
    )
    return missing_skus.join(best_matches, "sku", "left")


def single_parcel_orders(lines: DataFrame, active_labels: DataFrame) -> DataFrame:
    """Return orders with exactly one line and one active label, the only ones whose weight can be validated."""
    lines = lines.select(*ORDER_KEYS, "row_id", "merchant", "sku", "quantity")
    labels = active_labels.select(*ORDER_KEYS, "tracking_number", "weight_oz")
    has_order_id = all_not_null("order_id")
    lines, labels = (
        filter_unique_keys(df.where(has_order_id), ORDER_KEYS) for df in (lines, labels)
    )
    return join_null_safe(lines, labels, ORDER_KEYS, "inner")


def weight_discrepancies(
    lines: DataFrame, active_labels: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return parcels whose billed weight differs from the catalog weight by over 10%, using exact arithmetic."""
    parcels = with_parcel_columns(single_parcel_orders(lines, active_labels), catalog)
    expected = col("pounds") * OUNCES_PER_POUND
    difference = col("weight_oz") - expected
    return parcels.where((expected > 0) & (F.abs(difference) * 10 > expected)).select(
        "tracking_number",
        "row_id",
        "merchant",
        "sku",
        "quantity",
        expected.cast("double").alias("expected_oz"),
        col("weight_oz").cast("double").alias("billed_oz"),
        difference.cast("double").alias("difference_oz"),
    )


def billed_unit_weights(lines: DataFrame, active_labels: DataFrame) -> DataFrame:
    """Return each SKU's ``observations`` count and its lower median pounds per unit as ``weight``."""
    parcels = single_parcel_orders(lines, active_labels).where(
        all_not_null("sku") & (col("quantity") > 0) & (col("weight_oz") > 0)
    )
    # Rounding is monotonic, so it can be applied before the median to shrink the histogram.
    pounds = col("weight_oz") / (col("quantity").cast("bigint") * OUNCES_PER_POUND)
    unit_weights = parcels.withColumn(
        "pounds", F.round(pounds, 3).cast("decimal(10,3)")
    )
    return exact_percentiles(unit_weights, ["sku"], "pounds", "observations", weight=50)
