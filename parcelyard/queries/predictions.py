"""Queries that train, save and backtest models, using the last week as the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.analytics.service import with_transit_days
from parcelyard.models import labels as label_models
from parcelyard.models.hand_marks import hand_mark_predictor, markable_lines
from parcelyard.models.predictor import first_held_out_day
from parcelyard.models.segments import destination_profiles, segment
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.labels import FAILED
from parcelyard.operators.routing import with_zip_list_flags
from parcelyard.scratch import scratch_path
from parcelyard.warehouse import Warehouse


def predict_label_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Predict postage from historical labels, to quote a parcel before buying its label."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(
        "batch_date", "cost", *label_models.PARCEL_COLUMNS, *label_models.SIZE_COLUMNS
    )
    predictions = label_models.label_cost().backtest(
        with_zip_list_flags(
            labels.where(all_not_null("cost")), warehouse.surcharge_zips
        ),
        first_held_out_day(warehouse.label_tracking),
        scratch_path(spark, "label-cost"),
        "predicted_cost",
    )
    return predictions.select(
        "tracking_number", col("cost").cast("double"), "predicted_cost"
    )


def predict_transit_days(spark: SparkSession, tables: str) -> DataFrame:
    """Predict transit days from past deliveries, to give buyers an estimated delivery date."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(
        "batch_date",
        "ship_date",
        "tracking_status",
        "tracking_at",
        *label_models.PARCEL_COLUMNS,
    )
    delivered_labels = with_transit_days(labels).where(all_not_null("transit_days"))
    predictions = label_models.transit_days().backtest(
        with_zip_list_flags(delivered_labels, warehouse.surcharge_zips),
        first_held_out_day(warehouse.label_tracking),
        scratch_path(spark, "transit-days"),
        "predicted_days",
    )
    return predictions.select("tracking_number", "transit_days", "predicted_days")


def predict_label_rejection(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the risk of the label broker rejecting an address, to rank lines for review."""
    tracking_feed = Warehouse(spark, tables).label_tracking
    predictions = label_models.rejection().backtest(
        tracking_feed.withColumn("rejected", col("status").eqNullSafe(FAILED)),
        first_held_out_day(tracking_feed),
        scratch_path(spark, "rejection"),
        "risk",
    )
    return predictions.select("feed_row_id", "rejected", "risk")


def predict_manual_override(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the likelihood of manual routing to the special broker, to suggest overrides."""
    warehouse = Warehouse(spark, tables)
    predictions = hand_mark_predictor(warehouse.rules).backtest(
        markable_lines(warehouse),
        first_held_out_day(warehouse.order_lines),
        scratch_path(spark, "hand-marks"),
        "score",
    )
    return predictions.select("row_id", "marked", "score")


def segment_destinations(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster destinations by postage, weight, distance and remoteness, to set shipping fees."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels("cost", "weight_oz", "postal_zone", "zip")
    return segment(destination_profiles(labels, warehouse.surcharge_zips))
