"""Test audits on small synthetic datasets with hand-calculated expected results."""

from decimal import Decimal

from pyspark.sql.functions import col

from parcelyard import schemas
from parcelyard.analytics import billing, demand, reconciliation
from parcelyard.analytics.address_repair import mended
from parcelyard.operators.cleaning import parse_cells
from parcelyard.operators.revisions import get_superseded_rows
from tests.support import (
    MONDAY,
    TUESDAY,
    to_multiset,
    make_df,
    label_rows,
    sheet_rows,
    make_warehouse,
    values,
)

FRIDAY_BEFORE = MONDAY.replace(day=1)
SUNDAY_BEFORE = MONDAY.replace(day=3)


def make_audit_warehouse(spark, orders, labels):
    return make_warehouse(
        spark,
        order_lines=sheet_rows(spark, *orders),
        label_tracking=label_rows(spark, *labels),
    )


def test_postage_is_allocated_by_quantity_using_largest_remainder(spark):
    orders = [
        *({"order_id": "a", "quantity": quantity} for quantity in ("1", "two", "4")),
        {},
        {"order_id": None},
    ]
    duplicate_label = {"order_id": "a", "tracking_number": "T", "cost": Decimal("6.00")}
    warehouse = make_audit_warehouse(
        spark, orders, [duplicate_label, duplicate_label, {"order_id": "a", "cost": 4}]
    )
    allocated_df = billing.allocate_costs(warehouse.lines, warehouse.returned_labels())
    # Splitting 1,000 cents 1:1:4 leaves two cents. The remainders tie, so the first two lines get one each.
    assert values(allocated_df, "line_cents") == [167, 167, 666, None, None]


def test_orphan_label_references_latest_prior_order_date(spark):
    sheets = [(FRIDAY_BEFORE, "Birch"), (SUNDAY_BEFORE, "Alder"), (TUESDAY, "Birch")]
    other_day_orders = [
        {"batch_date": day, "merchant": merchant, "order_id": "late"}
        for day, merchant in sheets
    ]
    labels = [
        {},
        {"order_id": "late"},
        {"order_id": "unknown"},
        {"order_id": "failed", "tracking_number": None},
    ]
    warehouse = make_audit_warehouse(spark, [{}, *other_day_orders], labels)
    orphans_df = reconciliation.orphan_labels(
        warehouse.returned_labels(), warehouse.order_lines
    )
    assert values(
        orphans_df, "order_id", "order_date", "order_merchant", by="order_id"
    ) == [("late", SUNDAY_BEFORE, "Alder"), ("unknown", None, None)]


def test_untracked_lines_report_most_likely_reason(spark):
    labels = [
        {},
        {"file_name": "stray.xlsx"},
        {"batch_date": TUESDAY},
        {"tracking_number": None},
    ]
    warehouse = make_audit_warehouse(spark, [*[{}] * 5, {"order_id": None}], labels)
    feeds = warehouse.label_tracking, warehouse.special_tracking, warehouse.manifests
    assert values(
        reconciliation.untracked_lines(warehouse.lines, *feeds), "row_id", "reason"
    ) == [
        (2, "unlisted_file"),
        (3, "other_day"),
        (4, "rejected"),
        (5, "no_label"),
        (6, "no_order_id"),
    ]


def test_malformed_order_id_is_matched_only_when_unambiguous(spark):
    orders = [
        {"order_id": order_id} for order_id in ("007", "12 ", "05", "005", "9", "A1")
    ]
    warehouse = make_audit_warehouse(
        spark,
        orders,
        [{"order_id": raw_id} for raw_id in ("7.0", "12", "5", "9", "A1.0", "7.5")],
    )
    matches_df = reconciliation.repaired_id_matches(
        warehouse.returned_labels(), warehouse.order_lines
    )
    assert values(matches_df, "order_id", "matched_order_id", by="tracking_number") == [
        ("7.0", "007"),
        ("12", "12 "),
    ]


def test_bundle_candidates_co_occur_in_at_least_two_orders(spark):
    baskets = {"1": "AAB", "2": "ABC", "3": "BC", "4": "AD", "5": "D"}
    lines_df = sheet_rows(
        spark,
        *(
            {"order_id": order, "sku": sku}
            for order in baskets
            for sku in baskets[order]
        ),
    )
    bundles_df = demand.bundle_candidates(
        lines_df, make_df(spark, schemas.SKU_CATALOG_SCHEMA, [("B A",)])
    )
    assert to_multiset(bundles_df) == to_multiset(
        [("A", "B", 2, 3, 3, 10 / 9, True), ("B", "C", 2, 3, 2, 10 / 6, False)]
    )


def test_voids_only_labels_without_a_current_parcel(spark):
    id_collision = {
        "order_id": "order-1",
        "recipient": "Other buyer",
        "address1": "9 Oak St",
    }
    address_change = {
        "order_id": "order-2",
        "recipient": "Buyer 2",
        "address1": "2 New St",
    }
    original_df = sheet_rows(
        spark, {}, {}, {"quantity": "2"}, {}, id_collision | {"merchant": "Alder"}
    )
    changes = [address_change, {"quantity": "2.0"}, {"quantity": "3"}]
    resent_df = sheet_rows(
        spark, *(change | {"revision": 2} for change in changes), first_row_id=2
    )
    purchased = [
        {"recipient": f"Buyer {row_id}", "address1": f"{row_id}  MAIN ST"}
        for row_id in range(1, 5)
    ]
    stamps = ["SHOP MUG", "SHOP MUG", "SHOP MUG x2", "SHOP MUG", None, None]
    labels = (
        row | {"zip": "75001-0001", "rubber_stamp": text}
        for row, text in zip([*purchased, id_collision, address_change], stamps)
    )
    current_df = (
        make_warehouse(spark, order_lines=original_df, resent_lines=resent_df)
        .corrected()
        .lines
    )

    superseded_df = parse_cells(get_superseded_rows(original_df, resent_df))
    to_void_df = reconciliation.labels_to_void(
        label_rows(spark, *labels), superseded_df, current_df
    )
    assert values(to_void_df, "tracking_number", "change", by="tracking_number") == [
        ("label-1", "removed"),
        ("label-2", "changed"),
        ("label-4", "changed"),
    ]


def test_address_repair_does_not_invent_house_numbers(spark):
    unrepairable = [
        "Main St Apt 4",
        "Main St Ste. 4B",
        "Main St # 4",
        "5th Avenue",
        "21stStreet",
        "County Road 12",
    ]
    unrepairable += ["State Route 9", "Old Highway 1", "Avenue 7"]
    cases = dict.fromkeys(unrepairable) | {
        "Mill Road 12": "12 Mill Road",
        "12StoneSt": "12 Stone St",
    }
    df = make_df(spark, "row_id int, address string", enumerate(cases))
    assert values(df.withColumn("mended", mended(col("address"))), "mended") == list(
        cases.values()
    )
