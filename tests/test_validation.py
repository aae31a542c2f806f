import sys
from parcelyard.operators import validation
from parcelyard.operators.cleaning import clean_orders
from parcelyard.operators.validation import build_validation_report
from parcelyard.profiles import SINGLE_MERCHANT
from tests.support import TUESDAY, to_multiset, sheet_rows, make_warehouse, values

# Synthetic addresses mapped to their expected issues. Most are intentionally malformed.
ADDRESS_CASES = {
    "12 Main St": [],
    "12-34 Main St.": [],
    "12MainSt": ["no_space"],
    "12 Main": ["no_space"],
    "": ["no_space"],
    "POBox12": ["no_space"],
    "p.o. box 12": [],
    "Hippo Box Rd": [],
    "Main St 城市": ["no_leading_number"],
    " 12 Main St": ["no_leading_number"],
    "12B Main St": ["no_space_after_number"],
    "12 Main 城-市": ["city_token"],
    "12Main 城市": ["no_space_after_number", "city_token"],
    "１２ Main St": [],
    "三 Main St": ["no_space_after_number"],
    "½ Main St": ["no_space_after_number"],
    "Rear\n12 Main St": ["no_leading_number"],
    None: ["missing_address"],
}


def test_duplicate_recipient_check_excludes_duplicate_order_ids(spark):
    ann, bob = ({"recipient": name, "address1": "1 Elm St"} for name in ("Ann", "Bob"))
    raw_df = sheet_rows(
        spark,
        {"order_id": "1", **ann},
        {"order_id": "1", "merchant": "Alder"},
        {"order_id": "2", **ann},
        {"order_id": "3", **bob},
        {"order_id": "4", **bob, "quantity": "two"},
        {"order_id": None},
        {"order_id": None, "address1": "Elm St 1"},
        {"order_id": "", "quantity": "0"},
        {"order_id": "2", "batch_date": TUESDAY, **bob},
    )
    common_issues = [(4, "duplicate_recipient"), (5, "duplicate_recipient")]
    common_issues += [(6, "duplicate_order_id"), (7, "duplicate_order_id")]
    per_day_issues = [(1, "duplicate_order_id"), (2, "duplicate_order_id")]
    per_day_issues += [(5, "bad_quantity"), (7, "no_leading_number")]
    per_sheet_issues = [(1, "duplicate_recipient"), (3, "duplicate_recipient")]
    lines_df = clean_orders(raw_df)
    assert to_multiset(
        build_validation_report(lines_df).select("row_id", "issue")
    ) == to_multiset(common_issues + per_day_issues)
    single_merchant_report_df = build_validation_report(lines_df, SINGLE_MERCHANT)
    assert to_multiset(
        single_merchant_report_df.select("row_id", "issue")
    ) == to_multiset(common_issues + per_sheet_issues)


def test_report_groups_only_duplicate_recipients(spark, monkeypatch):
    captured_dfs = []
    original_fn = validation._sharing_recipient
    monkeypatch.setattr(
        validation,
        "_sharing_recipient",
        lambda rows, by: captured_dfs.append(rows) or original_fn(rows, by),
    )
    duplicate_row = {"recipient": None, "address1": "1 Elm St"}
    lines_df = make_warehouse(
        spark, order_lines=sheet_rows(spark, duplicate_row, {}, duplicate_row, {})
    ).lines
    issues = values(validation.build_validation_report(lines_df), "row_id", "issue")
    assert issues == [(1, "duplicate_recipient"), (3, "duplicate_recipient")]
    assert values(captured_dfs[0], "row_id") == [1, 3]
