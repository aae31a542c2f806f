"""Suggest corrections to flagged street addresses for manual review. Orders are not modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    upper,
    when,
)

from parcelyard.functions.addresses import CITY_TOKEN, address_issue_names
from parcelyard.functions.text import folded, zip5
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe
from parcelyard.operators.labels import DELIVERED, get_latest_labels
from parcelyard.profiles import SHEET_KEYS
from parcelyard.scratch import staged

BUYER_KEY = ["buyer", "zip5"]

# A number following one of these words is a unit or road number, not a house number.
_UNIT_DESIGNATORS = "apartment|apt|bldg|box|building|dept|fl|floor|lot|no|rm|room|space|spc|ste|suite|trailer|trlr|unit"
_ROUTE_DESIGNATORS = "cr|fm|highway|hwy|interstate|loop|route|rr|rt|rte|sr|us"
_ROAD_PREFIXES = "co|county|farm|forest|market|private|ranch|range|state|township|twp"
_NUMBERED_DESIGNATOR_PATTERN = rf"(?i:(?:.*\W)?(?:{_UNIT_DESIGNATORS}|{_ROUTE_DESIGNATORS}|(?:{_ROAD_PREFIXES})\.? (?:road|rd))|avenue|ave|road|rd|street)"

# (pattern, replacement) fixes for typos and copy-paste errors, applied in this order.
_REPAIR_RULES = (
    (CITY_TOKEN, ""),
    (r"[\p{Z}\s]+", " "),
    (r"\A[^\p{L}\p{Nd}]+| \z", ""),
    (r"(?i)\Ap[.-]*o[.-]*box(\d+)\z", "PO Box $1"),
    (
        rf"\A(?!{_NUMBERED_DESIGNATOR_PATTERN}\.? \w+\z)(\p{{L}}.*[\p{{L}}.]) (\d+\p{{L}}?)\z",
        "$2 $1",
    ),
    (r"\A([\p{Nd}-]++)(?!(?i:st|nd|rd|th)\b)(\p{L}{2})", "$1 $2"),
    (r"\A(\p{Nd}+)(\p{L}) (.*)\z", "$1 $3 Unit $2"),
)


def mended(address: Column) -> Column:
    """Return the address with common formatting errors fixed, or null if it is still invalid."""
    camel_case_split = regexp_replace(address, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    text = when(address.contains(" "), address).otherwise(camel_case_split)
    for pattern, replacement in _REPAIR_RULES:
        text = regexp_replace(text, pattern, replacement)
    return get(F.filter(array(text), _is_valid_address), 0)


def propose_repairs(lines: DataFrame, label_feed: DataFrame) -> DataFrame:
    """Return one row per flagged line, with a ``proposed_address`` and its source in ``basis``.

    Buyers are keyed by name and five-character ZIP. The first basis that yields a valid address is used:

    - ``same_address``: the buyer's other orders or delivered labels match on house number and street;
    - ``usual_address``: the buyer's top-ranked address, if the line does not conflict with it;
    - ``mended``: the line's own address with common formatting errors fixed, preserving ordinals and
      unit and road numbers;
    - ``none``: there is no proposal.

    ``delivered_labels`` and ``other_lines`` count the supporting records for the first two.
    """
    issues = address_issue_names(col("address1"))
    flagged = staged(
        lines.where(size(issues) > 0).select(
            "row_id",
            *SHEET_KEYS,
            "order_id",
            array_join(issues, " ").alias("issues"),
            *_address_components(),
        )
    )
    history = staged(
        _address_history(lines, label_feed, flagged.select(*BUYER_KEY).distinct())
    )
    address_keys = [*BUYER_KEY, "house", "street"]
    candidates = join_null_safe(
        flagged, _top_ranked_address(history, address_keys, "same"), address_keys
    )
    candidates = join_null_safe(
        candidates, _top_ranked_address(history, BUYER_KEY, "usual"), BUYER_KEY
    )
    house, street = col("house"), col("street")
    matches_usual = (house == col("usual.house")) | (
        (house == "") & ((street == "") | (street == col("usual.street")))
    )
    history_match = coalesce("same", when(matches_usual, col("usual")))
    candidates = candidates.withColumn(
        "proposed_address", coalesce(history_match["address1"], mended(col("address1")))
    )
    basis = (
        when(all_not_null("same"), "same_address")
        .when(history_match.isNotNull(), "usual_address")
        .when(all_not_null("proposed_address"), "mended")
        .otherwise("none")
    )
    counts = [
        coalesce(history_match[name], lit(0)).alias(name)
        for name in ("delivered_labels", "other_lines")
    ]
    return candidates.select(
        "row_id",
        *SHEET_KEYS,
        "order_id",
        "address1",
        "issues",
        "proposed_address",
        basis.alias("basis"),
        *counts,
    )


def _is_valid_address(address: Column) -> Column:
    return size(address_issue_names(address)) == 0


def _address_components() -> list[Column]:
    """Return the buyer key, the address, its first number as ``house`` and its Latin letters as ``street``."""
    text = upper(coalesce("address1", lit("")))
    return [
        folded("recipient").alias("buyer"),
        zip5("zip").alias("zip5"),
        col("address1"),
        regexp_extract(text, r"\d+", 0).alias("house"),
        regexp_replace(text, r"\d+[A-Z]\b|\P{IsLatin}", "").alias("street"),
    ]


def _address_history(
    lines: DataFrame, label_feed: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return the given buyers' valid addresses, with order line and delivered label counts for each."""
    address_cols = ("recipient", "address1", "zip")
    labels = get_latest_labels(label_feed, "tracking_status", *address_cols)
    address_records = (
        labels.where(col("tracking_status") == DELIVERED)
        .select(*address_cols, lit(True).alias("delivered"))
        .union(lines.select(*address_cols, lit(False)))
        .where(all_not_null(*address_cols))
        .select(*_address_components(), "delivered")
    )
    return (
        join_null_safe(address_records, buyers, BUYER_KEY, "left_semi")
        .where(_is_valid_address(col("address1")))
        .groupBy(*BUYER_KEY, "address1", "house", "street")
        .agg(
            count_if("delivered").alias("delivered_labels"),
            count_if(~col("delivered")).alias("other_lines"),
        )
    )


def _top_ranked_address(
    history: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    sort_key = struct("delivered_labels", "other_lines", "address1", "house", "street")
    return history.groupBy(*keys).agg(F.max(sort_key).alias(output_col))
