"""Clean raw spreadsheet rows into order lines."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from parcelyard.functions.casts import (
    cast_quantity,
    number_as_text,
    number_as_zip,
    parse_time,
)
from parcelyard.operators.joins import join_lookup
from parcelyard.schemas import SHEET_COLUMNS, SHEET_HEADERS
from parcelyard.scratch import staged


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(isnotnull, columns))


def is_blank(df: DataFrame) -> Column:
    """Return whether every cell in the row is null. Empty strings do not count as null."""
    all_null = coalesce(*SHEET_COLUMNS).isNull()
    return (
        all_null & isnull(array_max(map_values("extra")))
        if "extra" in df.columns
        else all_null
    )


def drop_blank_rows(df: DataFrame) -> DataFrame:
    # Use explode instead of a filter: constraint propagation would expand a filter for every combination
    # of the 16 columns' original names and aliases, so query planning would hang on renamed columns.
    explode_non_blank = explode(when(~is_blank(df), lit([True])))
    return df.withColumn("_kept", explode_non_blank).drop("_kept")


def select_non_blank_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the non-blank rows, for callers that read the result more than once.

    A row with an order ID cannot be blank. The few without one get the full check once and are staged.
    """
    missing_id_df = staged(
        drop_blank_rows(df.where(isnull("order_id"))).select(*columns)
    )
    return df.where(all_not_null("order_id")).select(*columns).union(missing_id_df)


def normalize_skus(lines: DataFrame, sku_aliases: DataFrame) -> DataFrame:
    """Replace SKUs that exactly match an alias with the catalog SKU. Aliases are not resolved recursively."""
    aliases = sku_aliases.select(
        col("spelling").alias("sku"), col("sku").alias("_catalog_sku")
    )
    return (
        join_lookup(lines, aliases, "sku")
        .withColumn("sku", coalesce("_catalog_sku", "sku"))
        .drop("_catalog_sku")
    )


def parse_cells(df: DataFrame, sku_aliases: DataFrame | None = None) -> DataFrame:
    """Parse the quantity and timestamp columns, and resolve SKU aliases if provided.

    Whitespace and case are preserved, and order IDs and ZIP codes remain strings.
    """
    lines = df.withColumns(
        {
            "quantity": cast_quantity(col("quantity")),
            "order_time": parse_time(col("order_time")),
            "ship_by": parse_time(col("ship_by")),
        }
    )
    return lines if sku_aliases is None else normalize_skus(lines, sku_aliases)


def clean_orders(df: DataFrame, sku_aliases: DataFrame | None = None) -> DataFrame:
    """Convert batch or streaming sheet rows to order lines, preserving duplicates and additional columns."""
    return parse_cells(drop_blank_rows(df), sku_aliases)


def merchant_rank(merchants: Sequence[str]) -> Column:
    """Return the 1-based position of the row's merchant in ``merchants``, or 0 if it is not listed."""
    return array_position(lit(list(merchants)).cast("array<string>"), col("merchant"))


def union_merchants(sheets: Iterable[DataFrame], merchants: Sequence[str]) -> DataFrame:
    """Union sheets with different schemas, flattening each ``cells`` struct (keyed by header) to string columns.

    Requires a ``merchant`` column and adds its position in ``merchants`` as ``merchant_rank``. Missing
    columns are filled with null, and cells under unknown headers go into the ``extra`` map.
    """
    union_df = reduce(DataFrame.unionByName, map(_cells_as_text, sheets))
    return union_df.withColumn("merchant_rank", merchant_rank(merchants))


def _cells_as_text(sheet: DataFrame) -> DataFrame:
    string_cols = {
        field.name: _as_text(field) for field in sheet.schema["cells"].dataType
    }
    has_broker_column = lit(SHEET_HEADERS["broker"] in string_cols)
    cells = {
        name: string_cols.pop(header, lit(None).cast("string"))
        for name, header in SHEET_HEADERS.items()
    }
    extra = (
        map_from_arrays(lit(list(string_cols)), array(*string_cols.values()))
        if string_cols
        else lit(None)
    )
    columns = {
        "has_broker_column": has_broker_column,
        **cells,
        "extra": extra.cast("map<string,string>"),
    }
    return sheet.withColumns(columns).drop("cells")


def _as_text(field: StructField) -> Column:
    cell = col("cells")[field.name]
    if isinstance(field.dataType, NumericType):
        return (
            number_as_zip(cell)
            if field.name == SHEET_HEADERS["zip"]
            else number_as_text(cell)
        )
    if isinstance(field.dataType, TimestampNTZType | TimestampType):
        return substring_index(cell.cast("string"), ".", 1)
    return cell.cast("string")
