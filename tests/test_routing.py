from dataclasses import replace

import pytest

from parcelyard.operators.routing import route_lines
from parcelyard.profiles import (
    ALL_MERCHANTS,
    PICK_LIST_ONLY,
    SINGLE_MERCHANT,
    ManualOverrideMode,
)
from parcelyard.rules import RuleLists
from parcelyard.schemas import SHEET_COLUMNS
from tests.support import TUESDAY, sheet_rows, make_warehouse, values

# Each case is an order line and its expected lanes for: ALL_MERCHANTS, ALL_MERCHANTS on a day
# with a broker column, SINGLE_MERCHANT and PICK_LIST_ONLY.
CASES = [
    (("Alder", "FLASK", "FL", "33101", None), "special default special default"),
    (("Alder", "FLASK", "TX", "75001", "水"), "default special special default"),
    (("Birch", "FLASK", "FL", "33101", "水"), "default default default default"),
    (("Alder", "BRUSH", "MT", "59001", None), "special postal special postal"),
    (("Alder", "RACK蓝", "TX", "75001", None), "default default default default"),
    (("Birch", "LAMP-1", "HI", "96801", None), "priority priority postal signature"),
    (("Birch", "LAMP-3", None, "75001", None), "postal postal postal default"),
    (("Birch", "LAMP-3-XL", "AK", "99501", None), "default default default default"),
    (("Birch", "MUG", "MT", "59001-1234", None), "postal postal postal postal"),
    (("Birch", "MUG", "MA", "01026", None), "postal postal postal postal"),
    (("Birch", "MUG", "MA", "1026", None), "default default default default"),
    (("Alder", "LAMP-1", "PR", "00901", "水"), "priority special special signature"),
    (("Alder", "FLASK", "fl", "33101", "水 "), "default default default default"),
    (("Alder", None, None, None, None), "default default default default"),
]
LINES = [
    dict(zip(("merchant", "sku", "state", "zip", "broker"), line)) for line, _ in CASES
]
SHARED, OVERRIDDEN, ALONE, BASIC = map(
    list, zip(*(lanes.split() for _, lanes in CASES))
)
BLANK_ROW_WITH_BROKER_COLUMN = dict.fromkeys(SHEET_COLUMNS) | {
    "merchant": "Cedar",
    "has_broker_column": True,
}


@pytest.mark.parametrize(
    ("profile", "other_row", "lanes"),
    [
        (ALL_MERCHANTS, BLANK_ROW_WITH_BROKER_COLUMN | {"batch_date": TUESDAY}, SHARED),
        (ALL_MERCHANTS, BLANK_ROW_WITH_BROKER_COLUMN, OVERRIDDEN),
        (
            replace(ALL_MERCHANTS, hand_marks=ManualOverrideMode.IGNORED),
            BLANK_ROW_WITH_BROKER_COLUMN,
            SHARED,
        ),
        (SINGLE_MERCHANT, BLANK_ROW_WITH_BROKER_COLUMN, ALONE),
        (PICK_LIST_ONLY, BLANK_ROW_WITH_BROKER_COLUMN, BASIC),
    ],
)
def test_assigns_lanes_by_profile(spark, profile, other_row, lanes):
    warehouse = make_warehouse(spark, order_lines=sheet_rows(spark, *LINES, other_row))
    assert values(warehouse.routed_lines(profile), "lane") == lanes


def test_assigns_broker_and_carrier_by_lane(spark):
    warehouse = make_warehouse(
        spark, order_lines=sheet_rows(spark, LINES[0], LINES[2], LINES[8])
    )
    assignments = {
        profile.name: values(warehouse.routed_lines(profile), "broker", "carrier")
        for profile in (SINGLE_MERCHANT, PICK_LIST_ONLY)
    }
    assert assignments == {
        "single": [("水", "USPS"), ("pirateship", "ups"), ("pirateship", "USPS")],
        "basic": [(None, "UPS"), ("水", "UPS"), (None, "USPS")],
    }


def test_routing_is_unchanged_when_rule_lists_exceed_inline_limit(spark):
    warehouse = make_warehouse(spark, order_lines=sheet_rows(spark, *LINES))
    rules = RuleLists(warehouse.rule_lists, inline_entries=3)
    routed_df = route_lines(
        warehouse.lines, warehouse.surcharge_zips, rules, ALL_MERCHANTS
    )
    assert values(routed_df, "lane") == SHARED
