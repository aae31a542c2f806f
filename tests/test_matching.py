"""Test record linkage and fuzzy matching queries against brute-force Python implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

from parcelyard.analytics import recipients
from parcelyard.analytics.address_repair import propose_repairs
from parcelyard.queries.audits import catalog_gaps
from parcelyard.queries.orders import ADDRESS_ISSUES_SQL, CLEAN_ORDER_LINES_SQL
from parcelyard.queries.recipients import (
    duplicate_review_groups,
    link_recipients,
    near_duplicate_recipients,
    repair_flagged_addresses,
)
from parcelyard.schemas import SHEET_COLUMNS
from tests.support import (
    to_multiset,
    edit_distance,
    normalize_text,
    label_rows,
    run_sql,
    sheet_rows,
    read_table_rows,
    values,
)

PERSON_KEY_COLUMNS = ("store", "recipient", "address1", "zip")


def read_non_empty_rows(tables_dir):
    rows = read_table_rows(tables_dir, "order_lines")
    return [
        row for row in rows if any(row[column] is not None for column in SHEET_COLUMNS)
    ]


def find_connected_components(rows, get_match_keys):
    """Yield (minimum row ID, rows) for each group of rows transitively linked by shared keys."""
    rows_by_key = defaultdict(list)
    for row in rows:
        for key in get_match_keys(row):
            rows_by_key[key].append(row)
    unvisited = {row["row_id"]: row for row in rows}
    while unvisited:
        component = [unvisited.popitem()[1]]
        for row in component:
            neighbour_ids = [
                other["row_id"]
                for key in get_match_keys(row)
                for other in rows_by_key.pop(key, [])
            ]
            component.extend(
                unvisited.pop(row_id) for row_id in neighbour_ids if row_id in unvisited
            )
        yield min(row["row_id"] for row in component), component


def find_closest_earlier_lines(rows):
    blocks = defaultdict(list)
    candidates_by_line = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_id"]):
        if all(row[column] is not None for column in ("order_id", *PERSON_KEY_COLUMNS)):
            blocks[row["batch_date"], row["store"], row["zip"][:5]].append(row)
    for block in blocks.values():
        for a, b in combinations(block, 2):
            if a["order_id"] != b["order_id"] and any(
                a[column] != b[column] for column in PERSON_KEY_COLUMNS
            ):
                distance = sum(
                    edit_distance(normalize_text(a[c]), normalize_text(b[c]))
                    for c in PERSON_KEY_COLUMNS[1:3]
                )
                if distance <= 2:
                    candidates_by_line[b["row_id"], b["batch_date"]].append(
                        (distance, a["row_id"])
                    )
    return [
        (*line, *reversed(min(candidates)))
        for line, candidates in candidates_by_line.items()
    ]


def test_review_groups(spark, tables):
    def get_match_keys(row):
        keys = [(row["order_id"],), tuple(row[column] for column in PERSON_KEY_COLUMNS)]
        return [(row["batch_date"], key) for key in keys if None not in key]

    expected = [
        (
            row["row_id"],
            row["batch_date"],
            group_id,
            len(group),
            len({r["order_id"] for r in group} - {None}),
        )
        for group_id, group in find_connected_components(
            read_non_empty_rows(tables), get_match_keys
        )
        for row in group
        if len(group) > 1
    ]
    assert to_multiset(duplicate_review_groups(spark, tables)) == to_multiset(expected)


def test_households(spark, tables):
    def get_match_keys(row):
        digits = re.sub("[^0-9]", "", row["phone"] or "")
        if len(digits) == 10 and int(digits):
            yield digits
        if normalize_text(row["address1"] or "") and row["zip"]:
            yield normalize_text(row["address1"]), normalize_text(
                row["address2"] or ""
            ), row["zip"][:5]

    expected = [
        (
            row["row_id"],
            group_id,
            len(group),
            len({other["merchant"] for other in group}),
        )
        for group_id, group in find_connected_components(
            read_non_empty_rows(tables), get_match_keys
        )
        for row in group
    ]
    assert to_multiset(link_recipients(spark, tables)) == to_multiset(expected)


def test_near_duplicates(spark, tables):
    expected = find_closest_earlier_lines(read_non_empty_rows(tables))
    assert expected and to_multiset(
        near_duplicate_recipients(spark, tables)
    ) == to_multiset(expected)


def test_near_duplicates_in_single_large_block(spark):
    # Near-identical synthetic lines with few order IDs and many raw variants of each normalized value.
    rng = random.Random(0)
    changes = [
        {
            "order_id": rng.choice("aaabc"),
            "recipient": rng.choice(
                ["A|", "a|", "".join(rng.choices("ab|", k=rng.randrange(6)))]
            ),
            "address1": rng.choice(["1 Elm", "1 ELM", "|1 Elm", "1 Oak", ""]),
            "zip": rng.choice(["75001", "75001-1"]),
        }
        for _ in range(400)
    ]
    df = sheet_rows(spark, *changes)
    expected = find_closest_earlier_lines(df.toArrow().to_pylist())
    assert to_multiset(recipients.near_duplicates(df)) == to_multiset(expected)


def test_only_large_blocks_are_indexed(spark, monkeypatch):
    # Synthetic lines: one ZIP with many buyers, and ten with a few each.
    rng = random.Random(1)
    changes = [
        {
            "order_id": rng.choice("abc"),
            "recipient": "".join(rng.choices("aAb📦 ", k=rng.randrange(4))),
            "address1": rng.choice(["1 Elm", "1  ELM", "1 Elk", "22 Oak"]),
            "zip": zip_code + rng.choice(["", "-1"]),
        }
        for zip_code in ["75001"] * 260 + [f"1000{n % 10}" for n in range(120)]
    ]
    indexed_dfs = []
    original_near_pairs = recipients.near_pairs
    monkeypatch.setattr(
        recipients,
        "near_pairs",
        lambda texts_df: indexed_dfs.append(texts_df) or original_near_pairs(texts_df),
    )
    df = sheet_rows(spark, *changes)
    assert to_multiset(recipients.near_duplicates(df)) == to_multiset(
        find_closest_earlier_lines(df.toArrow().to_pylist())
    )
    assert {
        row.block.zip5 for texts_df in indexed_dfs for row in texts_df.collect()
    } == {"75001"}


def test_catalog_gaps(spark, tables):
    catalog_skus = [row["sku"] for row in read_table_rows(tables, "sku_catalog")]
    gaps_sql = f"""
        SELECT sku, count(*), coalesce(sum(quantity), 0), min(batch_date)
        FROM ({CLEAN_ORDER_LINES_SQL}) WHERE sku NOT IN (SELECT sku FROM sku_catalog) GROUP BY sku
    """
    expected = []
    for gap in run_sql(tables, gaps_sql).fetchall():
        normalized_sku = gap[0].strip(" ").upper()
        distance, sku = min(
            (edit_distance(normalized_sku, sku.strip(" ").upper()), sku)
            for sku in catalog_skus
        )
        expected.append((*gap, sku, distance) if distance <= 2 else (*gap, None, None))
    assert to_multiset(catalog_gaps(spark, tables)) == to_multiset(expected)


def test_address_repair_returns_one_row_per_flagged_line(spark, tables):
    flagged_ids = run_sql(
        tables, f"SELECT DISTINCT row_id FROM ({ADDRESS_ISSUES_SQL})"
    ).fetchall()
    repairs = repair_flagged_addresses(spark, tables).collect()
    assert to_multiset(row[:1] for row in repairs) == to_multiset(flagged_ids)
    assert all(
        (row.basis == "none") == (row.proposed_address is None) for row in repairs
    )
    assert sum(row.basis != "none" for row in repairs) > 0.75 * len(repairs)


def test_corrupted_addresses_are_recovered(spark):
    # Map corrupted variants of a fictional address to (basis with delivery history, proposal without it).
    cases = {
        "12ElmTreeRd.": ("same_address", "12 Elm Tree Rd."),
        "Elm Tree Rd 12": ("same_address", "12 Elm Tree Rd"),
        "12Elm Tree Rd 城市": ("same_address", "12 Elm Tree Rd"),
        " 12 Elm Tree Road": ("usual_address", "12 Elm Tree Road"),
        "12B Elm Tree Rd": ("same_address", "12 Elm Tree Rd Unit B"),
        "三 Elm Tree Rd": ("usual_address", None),
        None: ("usual_address", None),
    }
    lines = [
        {"recipient": name, "address1": address}
        for name in ("ann lee", "Stranger")
        for address in cases
    ]
    address_changes = [
        {"recipient": "Ann Lee", "address1": address}
        for address in ("Oak St 9", "5 Old Ln")
    ]
    delivered = {
        "recipient": "Ann Lee",
        "address1": "12 Elm Tree Rd",
        "zip": "75001-0001",
    }
    labels_df = label_rows(spark, delivered | {"tracking_status": "Delivered"})
    assert values(
        propose_repairs(sheet_rows(spark, *lines, *address_changes), labels_df),
        "basis",
        "proposed_address",
    ) == [
        *((basis, "12 Elm Tree Rd") for basis, _ in cases.values()),
        *(
            ("mended" if repaired else "none", repaired)
            for _, repaired in cases.values()
        ),
        ("mended", "9 Oak St"),
    ]
