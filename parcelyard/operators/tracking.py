"""Join the brokers' label feeds to orders and price the shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from parcelyard.functions import pricing
from parcelyard.functions.paths import may_be_shortened, unescape_name
from parcelyard.operators.joins import broadcast_if_small, skew_safe_left_join
from parcelyard.operators.portions import left_join_by_batch
from parcelyard.operators.uploads import stored_upload_reply_name
from parcelyard.profiles import LABEL_BROKER, SHEET_KEYS, SPECIAL_BROKER, Profile
from parcelyard.rules import RuleLists

ADDRESS_COLUMNS = ("address1", "address2", "city", "state", "zip")
CONTACT_COLUMNS = ("sku", "order_id", "recipient", *ADDRESS_COLUMNS)

# Maps the columns of the common feed schema to their names after the join with order lines.
TRACKING_COLUMN_MAPPING = {
    "order_id": "trk_order_id",
    "tracking_number": "trk_number",
    "cost": "cost",
    "recipient": "trk_recipient",
    "rubber_stamp": "trk_stamp",
    **{name: f"trk_{name}" for name in ADDRESS_COLUMNS},
    "broker": "trk_broker",
    "folder": "trk_folder",
}


def filter_labels_by_manifest(
    label_feed: DataFrame, manifests: DataFrame, profile: Profile
) -> DataFrame:
    """Keep rows whose file name exactly matches a manifest entry for the same batch.

    If an upload's name was too long for the filesystem, its reply uses the shortened name, which also matches.
    """
    file_name = col("file_name")
    name_variants = array(
        file_name,
        when(
            may_be_shortened(file_name),
            unescape_name(stored_upload_reply_name(file_name)),
        ),
    )
    expected_files = manifests.select(
        *profile.batch, explode(name_variants).alias("file_name")
    )
    return label_feed.join(
        broadcast_if_small(expected_files), expected_files.columns, "left_semi"
    )


def conform_label_feed(label_feed: DataFrame) -> DataFrame:
    """Conform the label broker's feed to the common schema, keeping all rows regardless of status."""
    conformed = label_feed.withColumns(
        {"folder": col("merchant"), "broker": lit(LABEL_BROKER)}
    )
    return conformed.select("batch_date", *TRACKING_COLUMN_MAPPING)


def conform_special_feed(
    special_feed: DataFrame, rules: RuleLists, profile: Profile
) -> DataFrame:
    """Conform the special broker's feed to the common schema, with tariff prices and empty addresses."""
    if profile.shared:
        priced = pricing.with_tiered_tariff(special_feed, rules)
    else:
        priced = special_feed.withColumn("price", pricing.flat_tariff())
    conformed = priced.withColumns(
        {
            "folder": col("merchant"),
            "broker": lit(SPECIAL_BROKER),
            "cost": col("price").cast("decimal(10,2)"),
            "rubber_stamp": col("item_label"),
            **dict.fromkeys(("recipient", *ADDRESS_COLUMNS), lit("")),
        }
    )
    return conformed.select("batch_date", *TRACKING_COLUMN_MAPPING)


def conform_feeds(
    label_feed: DataFrame,
    special_feed: DataFrame,
    manifests: DataFrame,
    rules: RuleLists,
    profile: Profile,
) -> DataFrame:
    """Conform and union both feeds without deduplicating."""
    labels = conform_label_feed(
        filter_labels_by_manifest(label_feed, manifests, profile)
    )
    return labels.unionByName(conform_special_feed(special_feed, rules, profile))


def select_contact_columns(lines: DataFrame) -> DataFrame:
    """Select the product, order and address columns returned to the merchant in a single-merchant run."""
    return lines.select("row_id", *SHEET_KEYS, *CONTACT_COLUMNS)


def join_tracking(
    lines: DataFrame,
    labels: DataFrame,
    profile: Profile,
    sheet_rows: DataFrame | None = None,
) -> DataFrame:
    """Left join order lines to labels on batch and order ID.

    An order with m lines and n labels fans out to m * n rows, each with a label's full cost. The result
    is a tracking lookup for buyers and must not be summed. Billing allocates the costs instead.

    If the source ``sheet_rows`` are provided, the result is clustered by batch and ready to write.
    """
    merchant_columns = [] if profile.shared else [col("folder").alias("merchant")]
    tracking_columns = [
        col(name).alias(alias) for name, alias in TRACKING_COLUMN_MAPPING.items()
    ]
    tracking_df = labels.select(
        "batch_date", *merchant_columns, "order_id", *tracking_columns
    )
    if sheet_rows is None:
        return skew_safe_left_join(lines, tracking_df, [*profile.batch, "order_id"])
    return left_join_by_batch(lines, tracking_df, profile.batch, "order_id", sheet_rows)


def add_surcharges(
    tracked_lines: DataFrame, rules: RuleLists, profile: Profile
) -> DataFrame:
    """Add the handling surcharge to each row's cost. Null costs remain null."""
    if profile.shared:
        tracked_lines = pricing.with_unit_surcharge(tracked_lines, rules)
    else:
        tracked_lines = tracked_lines.withColumn(
            "handling", pricing.flat_surcharge(col("merchant"), col("sku"), rules)
        )
    return tracked_lines.withColumn("cost", col("cost") + col("handling")).drop(
        "handling"
    )


def build_tracked_orders(
    lines: DataFrame,
    labels: DataFrame,
    rules: RuleLists,
    profile: Profile,
    sheet_rows: DataFrame | None = None,
) -> DataFrame:
    return add_surcharges(
        join_tracking(lines, labels, profile, sheet_rows), rules, profile
    )
