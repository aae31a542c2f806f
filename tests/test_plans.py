"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, sha2, when

from parcelyard.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    join_null_safe,
    skew_safe_left_join,
)
from parcelyard.operators.labels import find_failed_orders
from parcelyard.queries.demand import sku_rolling_demand
from parcelyard.queries.orders import (
    duplicate_order_ids,
    sheet_preview,
    sheet_validation_flags,
)
from parcelyard.queries.routing import route_order_lines
from parcelyard.queries.steps import join_sku_catalog
from parcelyard.queries.totals import units_by_sku
from parcelyard.scratch import staged
from tests.support import configured

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_and_even(spark):
    """Yield a skewed DataFrame (a third of rows share a key) and one with unique keys, with lowered AQE skew thresholds."""
    id_col = col("id")
    skewed_key = when(id_col % 3 == 0, 0).otherwise(id_col)
    skewed_df = spark.range(60_000).select(
        skewed_key.alias("key"), sha2(id_col.cast("string"), 256).alias("a")
    )
    uniform_df = spark.range(60_000).select(id_col.alias("key"), id_col.alias("b"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings | NO_AUTO_BROADCAST_CONF):
        yield staged(skewed_df.repartition(8)), staged(uniform_df)


def test_skewed_partition_is_split_when_joined_to_its_aggregate(hot_and_even):
    skewed_df, _ = hot_and_even
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_partition_is_split_on_right_side_of_left_join(hot_and_even):
    skewed_df, uniform_df = hot_and_even
    joined_df = skew_safe_left_join(uniform_df, skewed_df, ["key"])
    assert joined_df.toArrow().num_rows == 79_999
    assert "skew=true" in get_physical_plan(
        joined_df
    ) and "ReusedExchange" in get_physical_plan(joined_df)


def test_routing_uses_only_broadcast_joins_and_no_python_udfs(spark, small_tables):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(route_order_lines(spark, small_tables))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}
    assert "Python" not in plan


def test_lookup_above_size_threshold_is_not_broadcast(spark, small_tables):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: 100, **NO_AUTO_BROADCAST_CONF}):
        assert "Broadcast" not in get_physical_plan(
            join_sku_catalog(spark, small_tables)
        )


def test_lines_join_failed_orders_without_shuffle(spark, awkward_warehouse):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        failed_df = find_failed_orders(
            awkward_warehouse.label_tracking, awkward_warehouse.special_tracking
        )
        joined_df = join_null_safe(
            awkward_warehouse.order_lines,
            failed_df,
            ["batch_date", "order_id"],
            "inner",
        )
        assert (
            "hashpartitioning" not in get_physical_plan(joined_df)
            and not joined_df.isEmpty()
        )


def test_units_by_sku_prunes_scan_to_three_columns(spark, small_tables):
    plan = get_physical_plan(units_by_sku(spark, small_tables))
    assert "ReadSchema: struct<batch_date:date,sku:string,quantity:string>" in plan


def test_sheet_preview_applies_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(sheet_preview(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query", [duplicate_order_ids, sheet_validation_flags, sku_rolling_demand]
)
def test_reports_do_not_rescan_unused_note_column(spark, small_tables, query):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert "note:string" not in get_physical_plan(query(spark, small_tables))
