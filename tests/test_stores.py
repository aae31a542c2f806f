from datetime import timedelta

from parcelyard.plans.catalog_store import catalog_table, insert_missing_skus
from parcelyard.plans.statements import write_statements
from parcelyard.schemas import SKU_CATALOG_SCHEMA
from tests.support import (
    MONDAY,
    make_df,
    label_rows,
    sheet_rows,
    make_warehouse,
    values,
)


def test_catalog_inserts_new_skus_without_updating_existing(spark, tmp_path):
    table = catalog_table(spark, str(tmp_path))
    insert_missing_skus(
        table, make_df(spark, SKU_CATALOG_SCHEMA, [("A", None)]), "catalog"
    )
    insert_missing_skus(
        table, make_df(spark, SKU_CATALOG_SCHEMA, [("A", 1), ("B", 2)]), "labels"
    )
    insert_missing_skus(
        table, make_df(spark, SKU_CATALOG_SCHEMA, [("B", 3), ("C", 4)]), "labels"
    )
    assert values(table.read(), "sku", "weight", "origin", by="sku") == [
        ("A", None, "catalog"),
        ("B", 2, "labels"),
        ("C", 4, "labels"),
    ]


def test_rebilling_a_week_updates_later_running_totals(spark, tmp_path):
    orders_df = sheet_rows(
        spark, {"sku": "LAMP-1", "quantity": "2"}, {"batch_date": MONDAY + timedelta(7)}
    )
    warehouse = make_warehouse(spark, order_lines=orders_df)
    write_statements(warehouse, str(tmp_path))
    warehouse_with_labels = warehouse.with_tables(label_tracking=label_rows(spark, {}))
    statements_df = write_statements(
        warehouse_with_labels, str(tmp_path), weeks=[MONDAY + timedelta(6)]
    ).read()
    metric_columns = ("lines", "postage_cents", "surcharge_cents", "running_cents")
    assert values(statements_df, *metric_columns, by="week_start") == [
        (1, 800, 100, 900),
        (1, 0, 0, 900),
    ]
