"""Readers for spreadsheet-exported CSV files: UTF-8, quotes escaped by doubling, multiline cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    least,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from parcelyard.operators.joins import join_lookup
from parcelyard.schemas import string_columns_ddl
from parcelyard.scratch import staged
from parcelyard.sources.folders import FileSet

# The spreadsheet column limit. The parser allocates extra capacity only according to the header width.
_MAX_SPREADSHEET_COLUMNS = 16_384


def read_csv(
    files: FileSet, headers: Mapping[str, str], keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV files written by this library as strings. Their leading columns must match ``headers``.

    Empty cells are read as null. With ``keep_empty_text``, quoted empty cells are read as empty strings.
    """
    schema = ", ".join(f"`{header}` string" for header in headers.values())
    rows = files.scan(
        _build_csv_reader(files, len(headers), keep_empty_text).option("header", True),
        schema,
    )
    return rows.toDF(*headers, *rows.columns[len(headers) :])


def read_by_header(
    files: FileSet, headers: Mapping[str, str], keep_empty_text: bool = False
) -> DataFrame:
    """Read columns by header name as strings. Raise ``ValueError`` if any file is missing one."""
    parsed_csv = MixedCsv(files, keep_empty_text)
    missing = missing_headers(headers.values())
    if (
        invalid_file := parsed_csv.files.select("uri", missing.alias("missing"))
        .where(size("missing") > 0)
        .first()
    ):
        raise ValueError(
            f"{invalid_file.uri} lacks the columns {', '.join(invalid_file.missing)}"
        )
    return parsed_csv.rows(parsed_csv.files, headers).select(*headers)


def missing_headers(required_headers: Iterable[str]) -> Column:
    """Return the required headers missing from a file's ``header`` (all of them for an empty file)."""
    return array_except(lit(list(required_headers)), "header")


class MixedCsv:
    """Reads CSV files whose columns differ from file to file.

    Spark resolves CSV columns by position when reading multiple files. To resolve them by name, the
    files are parsed once into arrays of cells, and each row is joined to its file's column indices.

    ``files`` has one row per file, including empty files, with its ``uri``, ``header`` cells and
    ``data_rows`` count. Empty lines produce no rows but count toward ``data_rows`` and row positions.
    """

    def __init__(self, files: FileSet, keep_empty_text: bool = False):
        lines = files.lines()
        shapes = staged(_infer_file_shapes(lines))
        width, has_empty_lines, has_multiline_header = shapes.agg(
            F.max("width"), bool_or("has_gaps"), bool_or("tall_header")
        ).first()
        cell_columns = [f"cell{index}" for index in range(width or 1)]
        rows = files.scan(
            _build_csv_reader(files, len(cell_columns), keep_empty_text),
            string_columns_ddl(cell_columns),
        )
        rows = rows.select(
            "uri", "row", array(*cell_columns).alias("cells"), lit(0).alias("gap")
        )
        self._cells = (
            _strip_carriage_returns(staged(rows), shapes)
            if has_multiline_header
            else staged(rows)
        )
        if has_empty_lines:
            affected_files = shapes.where("has_gaps").select("uri")
            records, lines = (
                join_lookup(df, affected_files, "uri", "left_semi")
                for df in (self._cells, lines)
            )
            renumbered_records = staged(_count_empty_lines(records, lines))
            self._cells = join_lookup(
                self._cells, affected_files, "uri", "left_anti"
            ).unionByName(renumbered_records)
        file_stats = self._cells.groupBy("uri").agg(
            F.min("row").alias("header_row"),
            (F.max(col("row") + col("gap")) - F.min("row")).alias("data_rows"),
        )
        headers = join_lookup(self._cells, staged(file_stats), "uri", "inner").where(
            col("row") == col("header_row")
        )
        self.files = staged(
            files.listing()
            .join(headers, "uri", "left")
            .select(
                "uri",
                _deduplicate_header(coalesce("cells", array())).alias("header"),
                "header_row",
                "data_rows",
            )
        )

    def rows(self, files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        """Return the data rows for a subset of ``self.files``, including any columns added to that subset.

        ``position`` is the 1-based row number within the file. Missing columns are null, and values
        under unrecognized headers go into the ``extra`` map in the file's column order.
        """
        known_headers = lit(list(headers.values()))
        layouts = files.withColumns(
            {
                "known_at": transform(known_headers, _header_index),
                "unknown": array_except(array_compact("header"), known_headers),
            }
        ).withColumn("unknown_at", transform("unknown", _header_index))
        rows = join_lookup(self._cells, layouts.drop("header"), "uri", "inner")
        known_columns = {
            name: get("cells", col("known_at")[index])
            for index, name in enumerate(headers)
        }
        extra_map = map_from_arrays(
            "unknown", transform("unknown_at", lambda index: get("cells", index))
        )
        return (
            rows.withColumns(known_columns)
            .withColumn("extra", when(size("unknown") > 0, extra_map))
            .withColumn("position", col("row") - col("header_row"))
            .where(col("position") > 0)
        )


def _build_csv_reader(
    files: FileSet, width: int, keep_empty_text: bool
) -> DataFrameReader:
    # The parser reallocates both buffers for every file, and the defaults are sized for a few large files.
    buffer_options = {
        "inputBufferSize": 16_384,
        "maxColumns": width + _MAX_SPREADSHEET_COLUMNS,
    }
    null_value = "\0" if keep_empty_text else ""
    return files.spark.read.format("csv").options(
        multiLine=True, escape='"', nullValue=null_value, **buffer_options
    )


def _infer_file_shapes(lines: DataFrame) -> DataFrame:
    """Return an upper bound on each file's header ``width``, with flags for empty lines and multiline headers."""

    def count_char(char: str) -> Column:
        return octet_length("value") - octet_length(replace("value", lit(char)))

    header_candidate_row = when((col("block") == 0) & (col("value") != ""), col("row"))
    comma_count, quote_count = (
        min_by(count_char(char), header_candidate_row) for char in ',"'
    )
    # An odd quote count means a header cell continues on the next line. Such files come from
    # spreadsheets, and the carriage return left on their empty lines makes the parser count them.
    has_multiline_header = quote_count % 2 == 1
    extra_width = when(
        has_multiline_header,
        least(F.sum(count_char(",")), lit(_MAX_SPREADSHEET_COLUMNS)),
    ).otherwise(0)
    has_empty_lines = bool_or(col("value") == "") & ~has_multiline_header
    return lines.groupBy("uri").agg(
        (comma_count + extra_width + 1).alias("width"),
        has_empty_lines.alias("has_gaps"),
        has_multiline_header.alias("tall_header"),
    )


def _strip_carriage_returns(records: DataFrame, shapes: DataFrame) -> DataFrame:
    """Strip the trailing carriage return from each record in files with a multiline header.

    The parser detects the line separator from the first line break, which is a bare LF inside a cell.
    """
    last_index = array_max(
        transform("cells", lambda cell, index: when(cell.isNotNull(), index))
    )

    def clean_cell(cell: Column, index: Column) -> Column:
        return when(
            index == col("last"), nullif(regexp_replace(cell, r"\r\z", ""), lit(""))
        ).otherwise(cell)

    rows = join_lookup(records, shapes, "uri").withColumn(
        "last", when(col("tall_header"), last_index)
    )
    return rows.withColumn("cells", transform("cells", clean_cell)).select(
        records.columns
    )


def _count_empty_lines(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Set ``gap`` to the number of empty lines after each record, and offset ``row`` by those before it.

    The parser skips empty lines, so they are located by joining raw lines to records on a running count
    of non-empty lines. Empty lines inside a cell never match, because no record ends just before them.
    """
    line_window, record_window = (
        Window.partitionBy("uri").orderBy(*order)
        for order in (["block", "row"], ["row"])
    )
    lines = lines.withColumn("filled", count_if(col("value") != "").over(line_window))
    empty_line_counts = (
        lines.where(col("value") == "")
        .groupBy("uri", "filled")
        .agg(count("*").alias("gap"))
    )
    record_line_count = 1 + regexp_count(array_join("cells", ","), lit(r"[\r\n]+"))
    records = records.drop("gap").withColumn(
        "filled", F.sum(record_line_count).over(record_window)
    )
    records = records.join(empty_line_counts, ["uri", "filled"], "left").fillna(
        0, ["gap"]
    )
    adjusted_row = col("row") + F.sum("gap").over(record_window) - col("gap")
    return records.select("uri", adjusted_row.alias("row"), "cells", "gap")


def _deduplicate_header(header: Column) -> Column:
    """Suffix repeated header names with their 1-based column number, leaving the first occurrence as is."""

    def suffix_duplicate(name: Column, index: Column) -> Column:
        is_duplicate = array_position(header, name) <= index
        return when(is_duplicate, format_string("%s (%d)", name, index + 1)).otherwise(
            name
        )

    return transform(header, suffix_duplicate)


def _header_index(header: Column) -> Column:
    """Return the 0-based column index of this header in the file, or -1 if it is missing."""
    return (array_position("header", header) - 1).cast("int")
