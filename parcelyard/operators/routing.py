"""Choosing each line's lane, broker and carrier.

All lanes are decided by one expression after two small lookups, so the lines are read once and are
never split, shuffled or put together again. That also lets the same code run on a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    elt,
    lit,
    when,
)

from parcelyard.functions.text import zip5
from parcelyard.operators.joins import join_lookup
from parcelyard.profiles import (
    ALL_MERCHANTS,
    PRIORITY_STATES,
    SHEET_KEYS,
    SPECIAL_BROKER,
    SPECIAL_STATES,
    ManualOverrideMode,
    Profile,
)
from parcelyard.rules import RuleLists


def merge_zip_lists(lists: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ``zip5`` of any list, with ``in_<list>`` flags and its number of ``entries``."""
    entries = reduce(
        DataFrame.unionByName,
        (
            codes.select(zip5("zipcode").alias("zip5"), lit(name).alias("list"))
            for name, codes in lists.items()
        ),
    )
    flags = [bool_or(col("list") == name).alias(f"in_{name}") for name in lists]
    listed = entries.where(col("zip5").isNotNull())
    return listed.groupBy("zip5").agg(*flags, count("*").alias("entries"))


def filter_remote_zip_orders(rows: DataFrame, surcharge_zips: DataFrame) -> DataFrame:
    """The rows bound for a listed ZIP, each once, with ``zip5`` and the lists that hold it."""
    return join_lookup(
        rows.withColumn("zip5", zip5("zip")), surcharge_zips, "zip5", "inner"
    )


def with_zip_list_flags(rows: DataFrame, surcharge_zips: DataFrame) -> DataFrame:
    """Add the ``in_<list>`` flags, and ``remote`` for a ZIP on any list. None of them is null."""
    listed = surcharge_zips.drop("entries").withColumn("remote", lit(True))
    flags = [name for name in listed.columns if name != "zip5"]
    return join_lookup(rows.withColumn("zip5", zip5("zip")), listed, "zip5").fillna(
        False, flags
    )


def with_override_day(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add ``override_day``: whether any sheet of the day, even a blank one, has a broker column."""
    days = sheet_rows.where("has_broker_column").select("batch_date").distinct()
    # One row per day at most, so the calendar bounds the broadcast.
    days = broadcast(days.withColumn("override_day", lit(True)))
    return lines.join(days, "batch_date", "left").fillna(False, ["override_day"])


def special_eligible(rules: RuleLists) -> Column:
    """Only listed merchants may use the special broker, whatever their sheets mark."""
    return rules.names("special_merchant", col("merchant"))


def special_by_rule(rules: RuleLists) -> Column:
    """Some products go to the special broker everywhere, others only in a few states."""
    sku = col("sku")
    state_bound = rules.names("state_bound_sku", sku) & _state_in(SPECIAL_STATES)
    return rules.names("always_special_sku", sku) | state_bound


def marked_by_hand() -> Column:
    return col("broker").eqNullSafe(SPECIAL_BROKER)


def special_with_override(rules: RuleLists, hand_marks: ManualOverrideMode) -> Column:
    """The special rule, as far as the hand marks leave it in force."""
    by_rule = special_by_rule(rules)
    match hand_marks:
        case ManualOverrideMode.REPLACE_RULE_FOR_DAY:
            return when(col("override_day"), marked_by_hand()).otherwise(by_rule)
        case ManualOverrideMode.REPLACE_RULE_FOR_SHEET:
            return when(col("has_broker_column"), marked_by_hand()).otherwise(by_rule)
        case ManualOverrideMode.ADD_TO_RULE:
            return by_rule | marked_by_hand()
        case ManualOverrideMode.IGNORED:
            return by_rule


def is_signature_sku(rules: RuleLists, profile: Profile) -> Column:
    """Signature products always go by post."""
    return rules.names(profile.signature_list, col("sku"))


def is_priority(rules: RuleLists, profile: Profile) -> Column:
    return is_signature_sku(rules, profile) & _state_in(PRIORITY_STATES)


def lane(rules: RuleLists, profile: Profile) -> Column:
    """The name of the profile's first lane that takes the line."""
    signature = is_signature_sku(rules, profile)
    takes = {
        "special": special_eligible(rules)
        & special_with_override(rules, profile.hand_marks),
        "priority": is_priority(rules, profile),
        "signature": signature,
        "postal": col("remote") | signature,
    }
    *tried, rest = (lane.name for lane in profile.lanes)
    return coalesce(*(when(takes[name], name) for name in tried), lit(rest))


def assign_carrier(lines: DataFrame, profile: Profile) -> DataFrame:
    """Set broker, carrier and ``lane_rank`` from the lane, and leave the tracking number empty."""
    lanes = profile.lanes
    rank = array_position(lit([lane.name for lane in lanes]), col("lane")).cast("int")
    return lines.withColumns(
        {
            "lane_rank": rank,
            "broker": coalesce(
                elt(rank, *(lit(lane.broker) for lane in lanes)), "broker"
            ),
            "carrier": elt(rank, *(lit(lane.carrier) for lane in lanes)),
            "tracking_no": lit(""),
        }
    )


def route_lines(
    lines: DataFrame,
    surcharge_zips: DataFrame,
    rules: RuleLists,
    profile: Profile,
    sheet_rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``lane`` to cleaned lines, and with it what :func:`stamp_carrier` sets.

    Pass the uncleaned ``sheet_rows`` for a sheet of only blank rows to count towards override days.
    """
    known = with_zip_list_flags(lines, surcharge_zips)
    if profile.hand_marks is ManualOverrideMode.REPLACE_RULE_FOR_DAY:
        known = with_override_day(known, lines if sheet_rows is None else sheet_rows)
    return assign_carrier(
        known.select(*lines.columns, lane(rules, profile).alias("lane")), profile
    )


def explain_routing(
    lines: DataFrame, surcharge_zips: DataFrame, rules: RuleLists, sheet_rows: DataFrame
) -> DataFrame:
    """Each line's lane in a shared run, beside the outcome of every test that led to it."""
    tests = {
        "special_eligible": special_eligible(rules),
        "special_by_rule": special_by_rule(rules),
        "marked_by_hand": marked_by_hand(),
        "override_day": col("override_day"),
        "is_signature_sku": is_signature_sku(rules, ALL_MERCHANTS),
        "is_priority": is_priority(rules, ALL_MERCHANTS),
        "remote": col("remote"),
        "lane": lane(rules, ALL_MERCHANTS),
    }
    known = with_override_day(with_zip_list_flags(lines, surcharge_zips), sheet_rows)
    return known.withColumns(tests).select("row_id", *SHEET_KEYS, *tests)


def exclude_lines(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """The lines that are not among ``taken``. Equal lines are told apart by ``row_id``."""
    return lines.join(taken.select("row_id"), "row_id", "left_anti")


def _state_in(states: Sequence[str]) -> Column:
    return coalesce(col("state").isin(*states), lit(False))
