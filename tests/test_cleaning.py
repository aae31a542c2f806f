from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from parcelyard import schemas
from parcelyard.functions.text import folded, phone_key
from parcelyard.operators.cleaning import clean_orders, union_merchants
from parcelyard.scratch import staged
from tests.support import make_df, sheet_rows, values

NULL_CELLS = dict.fromkeys(schemas.SHEET_COLUMNS)


def test_quantity_parsing_accepts_plain_numbers_and_truncates_toward_zero(spark):
    valid = {
        "2": 2,
        " 2.0 ": 2,
        "+3": 3,
        "1.9": 1,
        "-1.9": -1,
        "0": 0,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        "2.",
        ".5",
        "1e2",
        "2件",
        "２",
        "\t2",
        "2\n",
        "1,000",
        "2147483648",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    lines_df = clean_orders(sheet_rows(spark, *({"quantity": cell} for cell in cases)))
    assert values(lines_df, "quantity") == list(cases.values())


@pytest.mark.usefixtures("as_if_huge")
def test_timestamp_parsing_requires_valid_value_and_supported_format(spark):
    valid = {
        "2024-03-10 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "2024/02/29 23:59": datetime(2024, 2, 29, 23, 59),
        "03/04/2024 05:06": datetime(2024, 3, 4, 5, 6),
        "2024-03-04": datetime(2024, 3, 4),
    }
    out_of_range = [
        "2023/02/29 10:00",
        "13/01/2024 10:00",
        "2024-03-04 23:59:60",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2024-03-04 05:06",
        "2024/03/04",
        "2024-03-04 05:06:07Z",
        "2024-03-04 ",
        "45352.6",
    ]
    cases = valid | dict.fromkeys(out_of_range + unsupported_formats)
    lines_df = clean_orders(sheet_rows(spark, *({"ship_by": cell} for cell in cases)))
    assert values(lines_df, "ship_by") == list(cases.values())


def test_drops_rows_only_when_all_cells_are_null(spark):
    gift_rows = (NULL_CELLS | {"extra": [("gift", cell)]} for cell in ("yes", None))
    df = sheet_rows(spark, NULL_CELLS, NULL_CELLS | {"note": ""}, *gift_rows)
    assert values(clean_orders(df), "row_id") == [2, 3]


def test_sku_alias_is_applied_once_and_requires_exact_match(spark):
    aliases_df = make_df(spark, schemas.SKU_ALIASES_SCHEMA, [("a", "b"), ("b", "c")])
    df = sheet_rows(spark, *({"sku": sku} for sku in ("a", "b", "A", "a ", None)))
    assert values(clean_orders(df, aliases_df), "sku") == ["b", "c", "A", "a ", None]


def to_sheet_df(df, merchant):
    return df.select(lit(merchant).alias("merchant"), struct("*").alias("cells"))


def test_union_of_different_schemas_casts_cells_to_string(spark):
    numeric_df = make_df(
        spark,
        "`订单号` double, `邮编` int",
        [(6.1e15, 1026), (7, 10260001), (7.5, None)],
    )
    string_df = make_df(
        spark, "`订单号` string, `承运中介` string, gift int", [("007", None, 1)]
    )
    union_df = union_merchants(
        [to_sheet_df(numeric_df, "Alder"), to_sheet_df(string_df, "Birch")],
        ["Birch", "Alder"],
    )
    assert values(
        union_df,
        "merchant_rank",
        "order_id",
        "zip",
        "has_broker_column",
        "extra",
        by="order_id",
    ) == [
        (1, "007", None, True, {"gift": "1"}),
        (2, "6100000000000000", "01026", False, None),
        (2, "7", "010260001", False, None),
        (2, "7.5", None, False, None),
    ]


def test_cleans_dataframe_with_all_columns_renamed(spark):
    schema = ", ".join(
        f"`{header}` string" for header in schemas.SHEET_HEADERS.values()
    )
    df = union_merchants(
        [to_sheet_df(staged(make_df(spark, schema, [{"型号": "a"}, {}])), "Alder")],
        ["Alder"],
    )
    aliases_df = make_df(spark, schemas.SKU_ALIASES_SCHEMA, [("a", "b")])
    assert values(clean_orders(df, aliases_df), "sku", by="sku") == ["b"]


def test_comparison_keys(spark):
    # The phone numbers are fictional.
    texts = [
        "  große   Str ",
        "a  b",
        "(000) 111-2222",
        "000-000-0000",
        "1 000 111 2222",
    ]
    df = make_df(spark, "row_id int, text string", enumerate(texts))
    keys_df = df.withColumns(
        {"folded": folded(col("text")), "phone": phone_key("text")}
    )
    assert values(keys_df, "folded")[:2] == ["GROSSE STR", "A  B"]
    assert values(keys_df, "phone") == [None, None, "0001112222", None, None]
