"""Routed lines in the layouts of the two brokers. The lines keep their columns, for sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    upper,
    when,
)

from parcelyard.functions import parcels
from parcelyard.functions.dates import day_stamp
from parcelyard.functions.paths import safe_name
from parcelyard.operators.joins import join_lookup
from parcelyard.profiles import Profile

DIMENSIONS = ("length", "width", "height")

# What the label broker appends to an upload's name when it sends the tracking numbers back.
REPLY_SUFFIX = " - Tracking Numbers.xlsx"


def join_sku_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the unit ``weight`` and the dimensions of exactly this SKU; null for an unknown one."""
    return join_lookup(lines, catalog.select("sku", "weight", *DIMENSIONS), "sku")


def with_parcel_columns(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``item_label``, ``pounds`` and the dimensions of the parcel that each line becomes."""
    quantity = col("quantity")
    return join_sku_catalog(lines, catalog).withColumns(
        {
            "item_label": parcels.item_label(col("sku"), quantity),
            "pounds": parcels.parcel_weight(col("weight"), quantity),
            **{
                name: parcels.single_unit_only(col(name), quantity)
                for name in DIMENSIONS
            },
        }
    )


def with_store_alias(lines: DataFrame, store_aliases: DataFrame) -> DataFrame:
    """Add ``store_alias``: the short name for this exact spelling, else for any case, else as is."""
    exact = store_aliases.select(
        col("spelling").alias("store"), col("short_name").alias("_exact")
    )
    any_case = store_aliases.where("any_case").select(
        col("spelling").alias("_upper"), col("short_name").alias("_any_case")
    )
    lines = join_lookup(lines, exact, "store").withColumn("_upper", upper("store"))
    return (
        join_lookup(lines, any_case, "_upper")
        .withColumn("store_alias", coalesce("_exact", "_any_case", "store"))
        .drop("_exact", "_upper", "_any_case")
    )


def special_upload(routed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The special lane, with the columns of the special broker's order file."""
    return with_parcel_columns(
        routed.where(col("lane") == "special"), catalog
    ).withColumns(
        {
            "name": col("recipient"),
            "address": col("address1"),
            "postal_code": col("zip"),
            "abbreviation": col("state"),
            "weight": col("pounds"),
            "phone_num1": lit(""),
            "order_num": col("order_id"),
            "item_sku": col("item_label"),
            "item_sku2": lit(""),
        }
    )


def build_label_upload(
    routed: DataFrame, catalog: DataFrame, store_aliases: DataFrame, profile: Profile
) -> DataFrame:
    """The other lanes, with the columns of the label broker's upload file.

    A line without a SKU belongs to no upload. Only a shared run ships abroad and stamps the store
    on the label.
    """
    lines = routed.where((col("lane") != "special") & col("sku").isNotNull())
    upload = with_parcel_columns(lines, catalog).withColumn("email", lit(""))
    if not profile.shared:
        return upload.withColumn("country", lit("US"))
    return with_store_alias(upload, store_aliases).withColumns(
        {
            "country": parcels.country(col("state")),
            "rubber_stamp": parcels.rubber_stamp(col("store_alias"), col("item_label")),
        }
    )


def upload_keys(profile: Profile) -> list[str]:
    """What the lines of one upload file share, in the order in which the manifest lists them."""
    return [*profile.batch, "country", "carrier", "item_label"]


def upload_name(profile: Profile) -> Column:
    """An upload's file name without its extension."""
    parts = (
        ("item_label", "carrier", "country")
        if profile.shared
        else ("merchant", "item_label", "carrier")
    )
    return concat_ws("_", day_stamp(), *parts, lit(profile.file_mark))


def reply_name(profile: Profile) -> Column:
    """The name of the tracking file that the broker will return for an upload."""
    return concat(upload_name(profile), lit(REPLY_SUFFIX))


def stored_upload_reply_name(reply: Column) -> Column:
    """The name that the broker gives this reply if the upload's file had to be named otherwise on disk."""
    upload = left(reply, length(reply) - len(REPLY_SUFFIX))
    return when(
        reply.endswith(REPLY_SUFFIX), concat(safe_name(upload), lit(REPLY_SUFFIX))
    )


def build_label_batches(upload: DataFrame, profile: Profile) -> DataFrame:
    """One row per upload file, with the ``file_name`` of the reply to expect."""
    batches = upload.select(*upload_keys(profile)).distinct()
    return batches.withColumn("file_name", reply_name(profile))
