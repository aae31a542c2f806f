"""Predict which order lines staff manually mark for the special broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, log2

from parcelyard.models.predictor import Predictor, feature_cross
from parcelyard.operators import routing
from parcelyard.operators.uploads import with_parcel_columns
from parcelyard.rules import RuleLists
from parcelyard.warehouse import Warehouse


def markable_lines(warehouse: Warehouse) -> DataFrame:
    """Return the order lines eligible for manual marking, with parcel columns and the ``marked`` target."""
    lines = warehouse.lines.where(
        col("has_broker_column") & routing.special_eligible(warehouse.rules)
    )
    parcels = routing.with_zip_list_flags(
        with_parcel_columns(lines, warehouse.sku_catalog), warehouse.surcharge_zips
    )
    return parcels.withColumn("marked", routing.marked_by_hand())


def hand_mark_predictor(rules: RuleLists) -> Predictor:
    """Build a classifier for manual marks.

    Staff follow the special broker rule only loosely, and marking patterns vary by merchant and SKU.
    """
    matches_rule = routing.special_by_rule(rules)
    return Predictor(
        target=col("marked"),
        traits={
            "merchant": col("merchant"),
            "sku": col("sku"),
            "habit": feature_cross("merchant", "sku"),
            "rule": matches_rule,
            "obedience": feature_cross("merchant", matches_rule),
            "remote": col("remote"),
            "quantity": col("quantity"),
            "weight_class": ceil(log2("pounds")),
        },
    )
