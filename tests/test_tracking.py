from datetime import timedelta
from decimal import Decimal

import pytest

from parcelyard import schemas
from parcelyard.operators.tracking import conform_feeds, build_tracked_orders
from parcelyard.plans.label_store import label_table, merge_labels
from parcelyard.profiles import ALL_MERCHANTS, SINGLE_MERCHANT
from parcelyard.rules import RuleLists
from tests.support import (
    MONDAY,
    BASE_TIME,
    TUESDAY,
    make_df,
    label_rows,
    sheet_rows,
    make_warehouse,
    values,
)

# Fields: merchant, SKU, quantity, special broker item label (None for a regular $8 label),
# expected ALL_MERCHANTS price, expected SINGLE_MERCHANT price.
SHIPMENTS = [
    ("Alder", "BRUSH", "1", "BRUSH", "1.50", "3.80"),
    ("Alder", "BRUSH", "2", "BRUSH x2", "3.00", "3.80"),
    ("Alder", "MAT-RED", "2", "MAT-RED x2", "1.50", "3.80"),
    ("Alder", "MAT-XL", "1", "MAT-XL", "4.80", "3.80"),
    ("Alder", "FLASK", "6", "FLASK x6", "4.80", "3.80"),
    ("Alder", "LAMP-1", "2", None, "8.00", "8.00"),
    ("Birch", "LAMP-1", "2", None, "9.00", "8.50"),
    ("Birch", "LAMP-3-XL", "1", None, "8.50", "8.00"),
    ("Birch", "LAMP-GLASS", "2", None, "10.00", "8.00"),
    ("Birch", "LAMP-1", "two", None, None, "8.50"),
    ("Birch", None, "two", None, "8.00", "8.00"),
]


@pytest.mark.parametrize(
    ("profile", "inline_entries"),
    [(ALL_MERCHANTS, 100), (ALL_MERCHANTS, 0), (SINGLE_MERCHANT, 100)],
)
def test_prices_shipments_by_profile(spark, profile, inline_entries):
    orders = [
        dict(zip(("merchant", "sku", "quantity"), shipment)) for shipment in SHIPMENTS
    ]
    labels = [
        {"merchant": merchant, "file_name": item_label or merchant}
        for merchant, _, _, item_label, *_ in SHIPMENTS
    ]
    special_rows = [
        (f"order-{n}", s[3], "S", MONDAY, s[0])
        for n, s in enumerate(SHIPMENTS, 1)
        if s[3]
    ]
    warehouse = make_warehouse(spark, order_lines=sheet_rows(spark, *orders))
    rules = RuleLists(warehouse.rule_lists, inline_entries)
    conformed_feeds = conform_feeds(
        label_rows(spark, *labels),
        make_df(spark, schemas.SPECIAL_TRACKING_SCHEMA, special_rows),
        make_df(
            spark,
            schemas.MANIFESTS_SCHEMA,
            [(name, MONDAY, name) for name in ("Alder", "Birch")],
        ),
        rules,
        profile,
    )
    expected_prices = [shipment[4 if profile.shared else 5] for shipment in SHIPMENTS]
    costs = values(
        build_tracked_orders(warehouse.lines, conformed_feeds, rules, profile), "cost"
    )
    assert costs == [price and Decimal(price) for price in expected_prices]


def test_merge_labels_keeps_latest_record_regardless_of_load_order(spark, tmp_path):
    refund_time = BASE_TIME + timedelta(days=1)
    older_df = label_rows(spark, {}, {"tracking_number": None})
    refund = {"tracking_number": "label-1", "status": "Refunded", "cost": None}
    newer_df = label_rows(
        spark,
        refund | {"received_at": refund_time, "batch_date": TUESDAY},
        first_row_id=0,
    )
    table = label_table(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        merge_labels(table, batch_df)
    columns = ("status", "cost", "batch_date", "received_at", "first_received_at")
    assert values(table.read(), *columns, by="status") == [
        ("Refunded", None, TUESDAY, refund_time, BASE_TIME)
    ]


def test_fragment_matching_handles_large_rule_lists(spark):
    entries = [("surcharge_fragment", f"F{number}-") for number in range(10_001)] + [
        ("other", "F")
    ]
    df = make_df(
        spark,
        "row_id int, sku string",
        enumerate(["F7-F10000-F7-", "F10001-", "", None]),
    )
    match_counts_df = RuleLists(
        make_df(spark, schemas.RULE_LISTS_SCHEMA, entries)
    ).with_fragments(df, "surcharge_fragment", "sku")
    assert values(match_counts_df, "fragments") == [2, 0, 0, 0]
