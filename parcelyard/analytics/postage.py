"""Compare actual label costs against similar parcels and the surcharge ZIP lists."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from parcelyard.functions.parcels import billed_pounds
from parcelyard.functions.pricing import cents
from parcelyard.functions.text import is_us_zip
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.operators.percentiles import exact_percentiles
from parcelyard.operators.routing import with_zip_list_flags
from parcelyard.scratch import staged

PRICING_COLUMNS = ("cost", "carrier", "service", "postal_zone", "weight_oz")
PEER_GROUP_KEYS = ("carrier", "service", "postal_zone", "pounds")

MIN_PEERS = 3
SURCHARGE_THRESHOLD = Decimal("3.00")


def cost_outliers(labels: DataFrame) -> DataFrame:
    """Return labels that cost more than twice the median for their carrier, service, zone and weight."""
    parcels = _with_peer_stats(_priced_parcels(labels), ["tracking_number"])
    is_outlier = (col("peers") >= MIN_PEERS) & (col("cost") > col("median_cost") * 2)
    return parcels.where(is_outlier).select(
        "tracking_number",
        *PEER_GROUP_KEYS,
        col("cost").cast("double"),
        col("median_cost").cast("double"),
        "peers",
    )


def carrier_costs_by_area(labels: DataFrame, surcharge_zips: DataFrame) -> DataFrame:
    """Return mean USPS and UPS ground costs and the cheaper carrier per area type, zone and weight."""
    ground_parcels = _priced_parcels(labels).where(
        (col("service") == "Ground") & col("carrier").isin("USPS", "UPS")
    )
    area = (
        when(col("in_remote"), "remote").when(col("in_das"), "das").otherwise("regular")
    )

    def get_carrier_cents(carrier: str) -> Column:
        return when(col("carrier") == carrier, cents(col("cost")))

    usps = get_carrier_cents("USPS")
    ups = get_carrier_cents("UPS")
    # Compare the means by cross-multiplying, so rounding errors cannot hide a tie.
    scaled_mean_diff = F.sum(usps).cast("decimal(18,0)") * count(ups) - F.sum(ups).cast(
        "decimal(18,0)"
    ) * count(usps)
    cheaper = (
        when(scaled_mean_diff < 0, "USPS")
        .when(scaled_mean_diff > 0, "UPS")
        .when(scaled_mean_diff == 0, "tie")
    )
    return (
        with_zip_list_flags(ground_parcels, surcharge_zips)
        .groupBy(area.alias("area"), "postal_zone", "pounds")
        .agg(
            count(usps).alias("usps_labels"),
            count(ups).alias("ups_labels"),
            (avg(usps) / 100).alias("usps_mean"),
            (avg(ups) / 100).alias("ups_mean"),
            cheaper.alias("cheaper"),
        )
    )


def unlisted_surcharge_zips(labels: DataFrame, surcharge_zips: DataFrame) -> DataFrame:
    """Return unlisted ZIP codes where most UPS labels cost at least ``SURCHARGE_THRESHOLD`` over the peer median."""
    parcels = _priced_parcels(labels).where(
        (col("carrier") == "UPS") & is_us_zip("zip")
    )
    unlisted = with_zip_list_flags(parcels, surcharge_zips).where(~col("remote"))
    excess = col("cost") - col("median_cost")
    surcharge = when(excess >= SURCHARGE_THRESHOLD, cents(excess))
    zip_stats = (
        _with_peer_stats(unlisted, ["zip5"])
        .groupBy("zip5")
        .agg(
            count("*").alias("labels"),
            count(surcharge).alias("surcharged"),
            F.sum(surcharge).alias("excess_cents"),
        )
    )
    return zip_stats.where(col("surcharged") * 2 > col("labels"))


def _priced_parcels(labels: DataFrame) -> DataFrame:
    complete_labels = labels.where(all_not_null(*PRICING_COLUMNS))
    return complete_labels.withColumn("pounds", billed_pounds(col("weight_oz")))


def _with_peer_stats(parcels: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Add the number of ``peers`` and their ``median_cost``.

    The medians form a lookup table that is usually small enough for a broadcast join.
    """
    parcels = staged(parcels.select(*passthrough_cols, *PEER_GROUP_KEYS, "cost"))
    medians = staged(
        exact_percentiles(parcels, PEER_GROUP_KEYS, "cost", "peers", median_cost=50)
    )
    return join_null_safe(parcels, broadcast_if_small(medians), PEER_GROUP_KEYS)
