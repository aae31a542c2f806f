"""Reader for Parquet order sheets in ``<root>/batch_date=<yyyy-MM-dd>/merchant=<merchant>/``.

Schemas vary by merchant, and some send ids and ZIP codes as numeric types. When a sheet spans
multiple files, they are ordered by file name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from parcelyard.filesystem import escape_glob
from parcelyard.functions.paths import partition_value, path_segment
from parcelyard.operators.cleaning import union_merchants
from parcelyard.operators.joins import join_lookup
from parcelyard.profiles import SHEET_KEYS
from parcelyard.scratch import staged
from parcelyard.sinks.file_task import describe_parquet
from parcelyard.sources.folders import FILE_URI, FileSet, fast_file_listing
from parcelyard.sources.sheets import MissingSheetsError


def read_typed_sheets(
    spark: SparkSession,
    root: str,
    merchants: Sequence[str],
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read the given merchants' sheets, add ``line_no`` and combine them with ``union_merchants``.

    Missing sheets are skipped; ``MissingSheetsError`` is raised if none are found. Parquet footers are
    read on the executors, then files that share a schema are read in a single scan.
    """
    partition_glob = f"{root}/batch_date={'*' if days is None else '{' + ','.join(map(str, days)) + '}'}"
    day, merchant = (
        partition_value(path_segment(col("uri"), depth)) for depth in (3, 2)
    )
    files = (
        FileSet(spark, partition_glob, "*.parquet")
        .listing()
        .where(merchant.isin(list(merchants)))
    )
    files = files.repartition(spark.sparkContext.defaultParallelism)
    files = files.mapInArrow(
        describe_parquet, "uri string, layout string, data_rows bigint"
    )
    files = files.withColumns({"batch_date": day.cast("date"), "merchant": merchant})
    row_offset = F.sum("data_rows").over(
        Window.partitionBy(*SHEET_KEYS).orderBy("uri")
    ) - col("data_rows")
    files = staged(files.withColumn("rows_before", row_offset))
    uri_groups = [
        uris for _, uris in files.groupBy("layout").agg(collect_list("uri")).collect()
    ]
    if not uri_groups:
        raise MissingSheetsError(
            f"No order sheet for these days and merchants under {root}."
        )

    def read_file_group(uris: list[str]) -> DataFrame:
        with fast_file_listing(spark):
            df = spark.read.parquet(
                *(escape_glob(unquote(uri)) for uri in uris), recursiveFileLookup=True
            )
        quoted_cols = (f"`{name.replace('`', '``')}`" for name in df.columns)
        df = df.select(
            struct(*quoted_cols).alias("cells"),
            col(FILE_URI).alias("uri"),
            "_metadata.row_index",
        )
        df = join_lookup(
            df, files.select("uri", *SHEET_KEYS, "rows_before"), "uri", "inner"
        )
        return df.select(
            *SHEET_KEYS,
            (col("rows_before") + col("row_index") + 1).alias("line_no"),
            "cells",
        )

    return union_merchants(map(read_file_group, uri_groups), merchants)
