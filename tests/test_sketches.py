"""Check that sketch estimates are within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, lit, when

from parcelyard.analytics.sketches import frequent_addresses
from parcelyard.queries.costs import approx_label_cost_quantiles
from parcelyard.queries.recipients import (
    approx_distinct_recipients,
    approx_frequent_addresses,
)
from tests.support import normalize_text, sheet_rows, read_table_rows


def read_rows_with_address(tables):
    rows = read_table_rows(tables, "order_lines")
    return [row for row in rows if None not in (row["address1"], row["zip"])]


def test_approx_distinct_recipients_within_error_bound(spark, tables):
    recipients_by_group = defaultdict(list)
    for row in read_rows_with_address(tables):
        week_start = row["batch_date"] - timedelta(row["batch_date"].weekday())
        for period in (str(week_start), "all") if row["recipient"] is not None else ():
            recipient = (
                normalize_text(row["recipient"]),
                normalize_text(row["address1"]),
                row["zip"][:5],
            )
            recipients_by_group[row["merchant"], period].append(recipient)
    results = approx_distinct_recipients(spark, tables).collect()
    assert len(results) == len(recipients_by_group)
    for merchant, period, line_count, estimate in results:
        exact_count = len(set(recipients_by_group[merchant, period]))
        assert line_count == len(recipients_by_group[merchant, period])
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_frequent_addresses_within_error_bound(spark, tables):
    exact_counts = Counter(
        (normalize_text(row["address1"]), row["zip"][:5])
        for row in read_rows_with_address(tables)
    )
    estimates = {
        row[:2]: row.lines for row in approx_frequent_addresses(spark, tables).collect()
    }
    tolerance = 0.0005 * exact_counts.total()
    assert {
        address for address, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[address] >= tolerance >= abs(estimate - exact_counts[address])
        for address, estimate in estimates.items()
    )


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    street = (
        when(id_col % 1_000 == 0, -1).when(id_col % 2_002 == 1, -2).otherwise(id_col)
    )
    df = spark.range(1_000_000).select(
        street.cast("string").alias("address1"), lit("1").alias("zip")
    )
    ((address, _, estimate),) = frequent_addresses(df).collect()
    assert address == "-1" and abs(estimate - 1_000) <= 500
    assert frequent_addresses(sheet_rows(spark, {"zip": None})).collect() == []
