"""Helpers for building small test tables and comparing results as multisets of rows."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard import schemas
from parcelyard.warehouse import Warehouse

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
BASE_TIME = datetime(2024, 3, 4, 8)

# All merchants, products, people and addresses in the tests are fictional.
RULES = {
    "special_merchant": ["Alder"],
    "surcharge_merchant": ["Birch"],
    "state_bound_sku": ["FLASK"],
    "always_special_sku": ["BRUSH", "RACK蓝"],
    "signature_sku": ["LAMP-1", "LAMP-3"],
    "basic_signature_sku": ["LAMP-1"],
    "cheap_label": ["BRUSH"],
    "cheap_fragment": ["MAT"],
    "dear_label": ["FLASK x6", "MAT-XL"],
    "surcharge_fragment": ["LAMP", "GLASS"],
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def sheet_rows(
    spark: SparkSession, *changes: Mapping, first_row_id: int = 1
) -> DataFrame:
    """Build one order row per dict of overrides, starting from valid, distinct defaults."""
    rows = [
        {
            "row_id": row_id,
            "batch_date": MONDAY,
            "merchant": "Birch",
            "received_at": BASE_TIME,
            "has_broker_column": False,
            "order_id": f"order-{row_id}",
            "order_time": "2024-03-03 10:00:00",
            "store": "Shop",
            "sku": "MUG",
            "quantity": "1",
            "recipient": f"Buyer {row_id}",
            "address1": f"{row_id} Main St",
            "state": "TX",
            "zip": "75001",
            **overrides,
        }
        for row_id, overrides in enumerate(changes, first_row_id)
    ]
    has_revision = any("revision" in overrides for overrides in changes)
    return make_df(
        spark,
        schemas.RESENT_LINES_SCHEMA if has_revision else schemas.ORDER_LINES_SCHEMA,
        rows,
    )


def label_rows(
    spark: SparkSession, *changes: Mapping, first_row_id: int = 1
) -> DataFrame:
    """Build one purchased label per dict of overrides, for the order with the same row ID."""
    rows = [
        {
            "feed_row_id": row_id,
            "batch_date": MONDAY,
            "file_name": "reply.xlsx",
            "received_at": BASE_TIME,
            "tracking_number": f"label-{row_id}",
            "order_id": f"order-{row_id}",
            "cost": 8,
            "status": "Purchased",
            "carrier": "USPS",
            **overrides,
        }
        for row_id, overrides in enumerate(changes, first_row_id)
    ]
    return make_df(spark, schemas.LABEL_TRACKING_SCHEMA, rows)


def make_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Build a warehouse from the given tables, default lookup tables and Monday's manifest."""
    rule_rows = [(name, entry) for name, entries in RULES.items() for entry in entries]
    lookups = {
        "rule_lists": make_df(spark, schemas.RULE_LISTS_SCHEMA, rule_rows),
        "sku_aliases": make_df(
            spark, schemas.SKU_ALIASES_SCHEMA, [("RACK蓝", "RACK Blue")]
        ),
        "store_aliases": make_df(
            spark,
            schemas.STORE_ALIASES_SCHEMA,
            [("BIG SHOP", "BS", True), ("小店", "xd", False)],
        ),
        "sku_catalog": make_df(
            spark, schemas.SKU_CATALOG_SCHEMA, [("FLASK", 2, 10, 4, 4), ("MUG", 1)]
        ),
        "remote_zips": make_df(
            spark, schemas.ZIP_LIST_SCHEMA, [("01026",), ("59001",), (None,)]
        ),
        "das_zips": make_df(spark, schemas.ZIP_LIST_SCHEMA, [("59001-0007",)]),
        "manifests": make_df(spark, schemas.MANIFESTS_SCHEMA, [("reply.xlsx", MONDAY)]),
    }
    return Warehouse(spark, **{**lookups, **tables})


def values(df: DataFrame, *columns: str, by: str = "row_id") -> list:
    """Collect column values sorted by ``by``: tuples for multiple columns, scalars for one."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[by])
    selected = [tuple(row[name] for name in columns) for row in sorted_rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, rounding floats to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def run_sql(tables_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(statement)


def assert_equals_sql(result_df: DataFrame, tables_dir: str, statement: str) -> None:
    expected = run_sql(tables_dir, statement)
    assert result_df.columns == expected.columns
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def write_csv(path: Path, records: Iterable[Sequence], encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(records)


def write_export(path: Path, *rows: Mapping) -> None:
    headers = list(schemas.LABEL_EXPORT_HEADERS.values())
    write_csv(
        path, [headers, *([row.get(header) for header in headers] for row in rows)]
    )


def read_file_contents(directory: Path, pattern: str = "*") -> dict[Path, bytes]:
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.glob(pattern)
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the mtime of every file under the directory, for checking that none was modified."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def normalize_text(text: str) -> str:
    return " ".join(filter(None, text.upper().split(" ")))


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
