"""Generate a small warehouse of edge-case test data.

All values are synthetic, and much of the text is deliberately malformed. Small value pools cause
frequent key collisions; a third of the rows share one order id; every nullable column has nulls;
and names contain characters that break paths and CSV files. One date is a US DST transition.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from parcelyard import schemas
from tests.support import make_arrow_table

DAYS = [date(2024, 2, 26), date(2024, 3, 3), date(2024, 3, 10), date(2024, 3, 11)]
MERCHANTS = ["Alder", "007", "A/B: 50% + [x]=*?", "商行 ", ""]
SKUS = [
    "MUG",
    "MUG",
    "MUG x2",
    "mug",
    "MUG ",
    "FLASK",
    "LAMP-GLASS",
    "RACK蓝",
    "RACK Blue",
    "3/4+%41",
    "",
    "..",
    'A,"B"\nC',
    "长" * 120,
    "📦",
    "￮",
]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "2.0",
    "10",
    " 3 ",
    "+1",
    "-1",
    "0",
    "-0.5",
    "1.7",
    "2.",
    "1e2",
    "２",
    "2\n",
    "",
    "2147483647.9",
    "2147483648",
    "000000000002",
]
TIMES = [
    "2024-03-10 02:30:00",
    "2024/03/10 06:00",
    "03/09/2024 23:59",
    "2024-03-11",
    "2024-02-30",
    "2024-03-09 24:00:00",
    "2024-3-9",
    "2024-03-09T10:00:00",
    "2024-03-09\n",
    " 2024-03-09",
    "1969-12-31 23:59:59",
    "n/a",
    "",
]
ADDRESSES = [
    "12 Main St",
    "12 Main St",
    "12  main st ",
    "12 Main Sx",
    "12MainSt",
    "P.O. Box 7",
    "Main St 12",
    "12B Main 城.市",
    "１２ Main St",
    "三 Main St",
    "½ 1 Elm",
    "12 Main",
    '12 Main,\r\n"rear\\"',
    "",
    " ",
    "#1 Elm",
]
PEOPLE = [
    "Ann Lee",
    "Ann Lee",
    "ANN  LEE",
    "Anne Lee",
    "Bo Müller",
    "李明",
    "",
    "\\",
    "a\rb",
]
ZIPS = [
    "01026",
    "01026-0001",
    "1026",
    "59001",
    "75001",
    "75001",
    "75002",
    "K1A 0B1",
    " 75001",
    "",
]
STATES = [*["TX"] * 7, "FL", "HI", "ON", "fl", ""]
FILE_NAMES = [
    "a b.xlsx",
    "a b (1).xlsx",
    "_x/y+%20&中.xlsx",
    ".h[1]*{a,b}?.xlsx",
    "名" * 150,
    "l\nb",
]


class _RowGenerator(random.Random):
    def maybe(self, pool):
        return None if self.random() < 0.08 else self.choice(pool)

    def moment(self, day: date) -> datetime:
        minutes = self.choice([0, 150, 600, 1439, 1590, 9000, 20000])
        return datetime.combine(day, time(microsecond=self.choice([0, 5]))) + timedelta(
            minutes=minutes
        )

    def order_id(self) -> str | None:
        if self.random() < 1 / 3:
            return "hot"
        return self.maybe(["", "007", "7", "7.0", "7 ", *(f"o{i}" for i in range(60))])

    def sheet_row(self, row_id: int, day: date, merchant: str) -> dict:
        row = {
            "row_id": row_id,
            "batch_date": day,
            "merchant": merchant,
            "received_at": self.moment(day),
            "has_broker_column": day == DAYS[1]
            and merchant == "007"
            and self.random() < 0.5,
        }
        if self.random() < 0.05:
            return row
        pools = {
            "order_time": TIMES,
            "ship_by": TIMES,
            "store": ["Shop", "Shop", "Shop", "big shop", "小店", ""],
            "product_name": ['12" mug, blue'],
            "sku": SKUS,
            "quantity": QUANTITIES,
            "recipient": PEOPLE,
            "phone": [
                "(000) 111-2222",
                "0001112222",
                "000-000-0000",
                "hidden",
                "00011122223",
            ],
            "address1": ADDRESSES,
            "address2": [None, None, "", "Apt 1"],
            "city": [" Town "],
            "state": STATES,
            "zip": ZIPS,
            "broker": ["水", "水 ", "", None],
            "note": [None, '"', "x\n\ny,\\", "n" * 5_000],
        }
        return (
            row
            | {"order_id": self.order_id()}
            | {name: self.maybe(pool) for name, pool in pools.items()}
        )

    def label_row(self, feed_row_id: int) -> dict:
        day = self.choice(DAYS)
        standard_name = (
            f"{day:%Y_%m_%d}_{self.choice(SKUS)}_USPS_US - Tracking Numbers.xlsx"
        )
        pools = {
            "recipient": PEOPLE,
            "tracking_number": ["", *(f"T{i}" for i in range(450))],
            "cost": [
                Decimal(cost)
                for cost in ("4.01", "4.01", "4.02", "7.01", "8.03", "-1.00", "0")
            ],
            "status": ["Purchased"] * 6 + ["Refunded", "Error"],
            "ship_date": DAYS,
            "weight_oz": [
                Decimal(weight) for weight in ("16", "16", "17.6", "17.61", "0", "0.04")
            ],
            "postal_zone": [1, 1, 1, 0],
            "package_length": [Decimal(3), Decimal(-2)],
            "tracking_status": [
                "Delivered",
                "Delivered",
                "In Transit",
                "Not Scanned",
                "Returned",
            ],
            "address1": ADDRESSES,
            "state": STATES,
            "zip": ZIPS,
            "carrier": ["USPS", "UPS", "UPS", "UPS", "unknown", "all"],
            "service": ["Ground", "Ground", "Ground", "Express"],
            "rubber_stamp": SKUS,
        }
        timestamp_cols = ("label_created_at", "estimated_delivery_at", "tracking_at")
        return {
            "feed_row_id": feed_row_id,
            "batch_date": day,
            "merchant": self.choice([None, None, *MERCHANTS]),
            "file_name": self.choice(
                [standard_name, *(f"{name}{day}" for name in FILE_NAMES)]
            ),
            "received_at": self.moment(day),
            "order_id": self.order_id(),
            **{name: self.maybe([self.moment(day)]) for name in timestamp_cols},
            **{name: self.maybe(pool) for name, pool in pools.items()},
        }

    def special_row(self) -> tuple:
        day = self.choice(DAYS[1:])
        tracking_number = self.maybe([f"S{i}" for i in range(30)])
        merchant = self.choice([None, *MERCHANTS])
        return (
            self.order_id(),
            self.maybe(SKUS),
            tracking_number,
            day,
            merchant,
            self.moment(day),
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    gen = _RowGenerator(seed)
    row_ids = gen.sample(range(-50, 10**6), 700)
    orders = [
        gen.sheet_row(row_ids.pop(), gen.choice(DAYS), gen.choice(MERCHANTS))
        for _ in range(520)
    ]
    orders += [
        row | {"row_id": row_ids.pop(), "order_id": f"twin{row['row_id']}{suffix}"}
        for row in orders[:8]
        for suffix in "ab"
    ]
    blank_row = {
        "received_at": datetime(2024, 3, 1),
        "has_broker_column": True,
        "merchant": "Blank",
    }
    orders += [
        {**blank_row, "row_id": row_ids.pop(), "batch_date": day}
        for day in (DAYS[0], date(2024, 3, 1))
    ]
    revisions = [
        (DAYS[1], "007", 2),
        (DAYS[1], "007", 4),
        (DAYS[2], "", 3),
        (DAYS[2], "New", 2),
    ]
    resent_rows = [
        gen.sheet_row(row_ids.pop(), day, merchant)
        | {"revision": revision, "has_broker_column": False}
        for day, merchant, revision in revisions * 8
    ]
    unchanged_rows = [
        row for row in orders if (row["batch_date"], row["merchant"]) == (DAYS[2], "")
    ]
    resent_rows += [
        row | {"row_id": row_ids.pop(), "revision": 3} for row in unchanged_rows
    ]
    labels = [gen.label_row(feed_row_id) for feed_row_id in gen.sample(range(999), 500)]
    for row in labels[:40]:
        row.update(
            zip=gen.choice(["99901", "99902-1"]),
            cost=Decimal(gen.choice(["7.02", "9", "4"])),
        )
    special_rows = [gen.special_row() for _ in range(60)]
    # Single-line, single-label orders with billed weights at and just beyond +/-10% of a 16 oz mug.
    for i, ounces in enumerate(["14.39", "14.4", "17.6", "17.61"], 1_000):
        order_key = {"batch_date": DAYS[3], "order_id": f"alone{i}"}
        orders.append(
            orders[0]
            | order_key
            | {"row_id": row_ids.pop(), "sku": "MUG", "quantity": "1"}
        )
        label = {"feed_row_id": i, "tracking_number": f"T{i}", "status": "Purchased"}
        labels.append(labels[-1] | order_key | label | {"weight_oz": Decimal(ounces)})
    # Labels that match the original lines of sheets that were later revised.
    superseded = [
        row
        for row in orders
        if any((row["batch_date"], row["merchant"]) == sheet[:2] for sheet in revisions)
    ]
    for i, line in enumerate(superseded, 2_000):
        shared_fields = {
            name: line.get(name)
            for name in ("batch_date", "order_id", "recipient", "address1", "zip")
        }
        stamp = gen.choice([None, f"SHOP {line.get('sku')}"])
        label = {
            "feed_row_id": i,
            "tracking_number": f"T{i}",
            "merchant": None,
            "rubber_stamp": stamp,
        }
        labels.append(labels[-1] | shared_fields | label)
    rules = {
        "special_merchant": ["Alder", "007", "007", ""],
        "surcharge_merchant": ["Alder", "商行 "],
        "state_bound_sku": ["MUG"],
        "always_special_sku": ["FLASK", "RACK蓝"],
        "signature_sku": ["LAMP-GLASS", "RACK Blue"],
        "basic_signature_sku": ["RACK蓝"],
        "cheap_label": ["FLASK"],
        "cheap_fragment": ["MUG", "."],
        "dear_label": ["MUG x2"],
        "surcharge_fragment": ["LAMP", "GLASS", "%"],
    }
    catalog = [
        ("MUG", 1, 4, 4, Decimal("4.125")),
        ("MUG x2", Decimal("2.001")),
        ("FLASK ", 2, 1, None, 1),
        ("RACK Blue", None, 1, 1, 1),
        ("MUG FLASK", 3),
        ("", 0),
        ('A,"B"\nD', Decimal("9999999.999")),
    ]
    tables = {
        "order_lines": (schemas.ORDER_LINES_SCHEMA, orders),
        "resent_lines": (schemas.RESENT_LINES_SCHEMA, resent_rows),
        "label_tracking": (schemas.LABEL_TRACKING_SCHEMA, labels),
        "special_tracking": (
            schemas.SPECIAL_TRACKING_SCHEMA,
            special_rows + special_rows[:5],
        ),
        "manifests": (
            schemas.MANIFESTS_SCHEMA,
            [
                (f"{name}{day}", day, gen.choice([None, *MERCHANTS]))
                for day in (*DAYS[1:], date(2024, 4, 1))
                for name in (*FILE_NAMES[:1], *FILE_NAMES[2:], "never.xlsx")
            ],
        ),
        "sku_catalog": (schemas.SKU_CATALOG_SCHEMA, catalog),
        "remote_zips": (
            schemas.ZIP_LIST_SCHEMA,
            [("01026",), ("01026-9",), (None,), ("K1A 0",), ("",)],
        ),
        "das_zips": (
            schemas.ZIP_LIST_SCHEMA,
            [("01026",), ("59001",), ("59001",), ("750",), (" ",)],
        ),
        "rule_lists": (
            schemas.RULE_LISTS_SCHEMA,
            [(name, entry) for name, entries in rules.items() for entry in entries],
        ),
        "sku_aliases": (
            schemas.SKU_ALIASES_SCHEMA,
            [("RACK蓝", "RACK Blue"), ("RACK Blue", "RACK蓝")],
        ),
        "store_aliases": (
            schemas.STORE_ALIASES_SCHEMA,
            [("BIG SHOP", "bs", True), ("小店", "XD", False), ("SHOP", "never", False)],
        ),
    }
    for name, (schema, rows) in tables.items():
        table = make_arrow_table(schema, rows)
        output_cols = [column for column in table.column_names if column != "extra"]
        pq.write_table(table.select(output_cols), folder / f"{name}.parquet")
