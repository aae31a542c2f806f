"""Writers for files with explicit names and ordered rows, for users and brokers.

File names matter: the label broker names its response after the upload, and the manifest expects that
name. Spark's writers generate their own names, so Spark only groups, sorts and formats the lines
here, and each task writes the files in its partition directly.

A file that exceeds the per-task row limit is sorted and formatted in parallel as part files. A single
task then concatenates their bytes, so the name and content do not depend on how the file was split.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    map_keys,
    posexplode,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from parcelyard.filesystem import qualify_path
from parcelyard.functions.paths import safe_name
from parcelyard.operators.groups import (
    Groups,
    Order,
    OversizedGroups,
    split_by_group_size,
)
from parcelyard.operators.joins import join_null_safe, broadcast_if_small, key_hash
from parcelyard.scratch import scratch_folder, scratch_scope, staged
from parcelyard.session import SMALL_FILES_SETTINGS, preferring
from parcelyard.sinks.file_task import join_pieces, store_lines

_PART_FOLDER_FORMAT = "%07d/"


@dataclass(frozen=True)
class FileSpec:
    """Describes one file per distinct ``keys`` value, named ``stem``, with a ``line`` per row sorted by ``order``.

    Pass a column as ``header`` to vary it per file. Writing large files scans the rows several times,
    so set ``costly`` to stage rows that are expensive to recompute. Set ``arranged`` if each file's rows
    are already contiguous and sorted within one partition, and numbered from 1 in ``seq``.
    """

    rows: DataFrame
    keys: Sequence[str]
    stem: Column
    order: Order
    line: Column
    header: str | Column = ""
    extension: str = ".txt"
    costly: bool = False
    arranged: bool = False


def csv_files(
    rows: DataFrame,
    keys: Sequence[str],
    stem: Column,
    order: Order,
    headers: Mapping[str, str],
) -> FileSpec:
    """Build a CSV file spec for the columns in ``headers``. Nulls are written as empty cells.

    All strings are quoted. This is several times faster than ``to_csv``, which scans each character
    to decide whether to quote, and it distinguishes empty strings from nulls.
    """
    types = dict(rows.dtypes)
    cells = ", ".join(_csv_cell(name, types[name]) for name in headers)
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow(headers.values())
    line = F.expr(f"concat_ws(',', {cells})")
    return FileSpec(rows, keys, stem, order, line, header_buffer.getvalue(), ".csv")


def with_extra_columns(spec: FileSpec) -> FileSpec:
    """Append a column to each CSV file for every key in the ``extra`` maps of that file's rows."""
    extra_headers = spec.rows.select(
        *spec.keys, posexplode(map_keys("extra")).alias("place", "header")
    )
    if extra_headers.isEmpty():
        return spec
    positions = extra_headers.groupBy(*spec.keys, "header").agg(
        F.min("place").alias("place")
    )
    sorted_headers = sort_array(collect_list(struct("place", "header")))["header"]
    layouts = broadcast_if_small(
        staged(positions.groupBy(*spec.keys).agg(sorted_headers.alias("_unknown")))
    )
    cells = F.expr(
        f"transform(_unknown, name -> {_csv_cell('try_element_at(extra, name)', 'string')})"
    )
    header_cells = F.expr(f"transform(_unknown, name -> {_csv_cell('name', 'string')})")
    return replace(
        spec,
        rows=join_null_safe(spec.rows, layouts, spec.keys),
        line=concat_ws(",", spec.line, cells),
        header=concat(
            concat_ws(",", lit(spec.header.removesuffix("\n")), header_cells), lit("\n")
        ),
    )


def _csv_cell(expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"""coalesce('"' || replace({expr}, '"', '""') || '"', '')"""
    return f"coalesce(cast({expr} AS string), '')"


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that tasks use to open the folder."""
    return quote(qualify_path(spark, path), safe=":/@")


class FileTree:
    """Writes files under ``root/<subfolders>``, overwriting existing files with the same name.

    Like the file stem, ``subfolders`` may depend only on the file's key columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, subfolders: Sequence[Column] = ()
    ):
        self._spark = spark
        self._root_uri = folder_uri(spark, root)
        self._subfolders = subfolders
        self._safe_stem = safe_name(col("_stem"))

    def write(
        self, spec: FileSpec, leaf_folder: str | None = None, known_to_fit: bool = False
    ) -> None:
        """Write the files described by ``spec``, under ``leaf_folder`` if given.

        Set ``known_to_fit`` to skip the size check when no file exceeds the per-task row limit.
        """
        path = concat(
            concat_ws("/", *self._subfolders, lit(leaf_folder), self._safe_stem),
            lit(spec.extension),
        )
        if known_to_fit or spec.arranged:
            size_splits = [(spec.rows, Groups(spec.keys))]
        else:
            size_splits = split_by_group_size(
                staged(spec.rows) if spec.costly else spec.rows, spec.keys
            )
        for rows, groups in size_splits:
            if isinstance(groups, OversizedGroups):
                self._write_in_pieces(replace(spec, rows=rows), path, groups)
            else:
                self._write_whole(replace(spec, rows=rows), path)

    def _write_whole(self, spec: FileSpec, path: Column) -> None:
        """Write each file in one task. Paths and headers are expensive, so compute them only on its first row."""
        if spec.arranged:
            rows, is_first = spec.rows, col("seq") == 1
        else:
            window = Window.partitionBy("_hash", *spec.keys).orderBy(*spec.order)
            rows = spec.rows.withColumn("_hash", key_hash(spec.keys)).withColumn(
                "_seq", row_number().over(window)
            )
            rows = rows.sortWithinPartitions("_hash", *spec.keys, *spec.order)
            is_first = col("_seq") == 1
        columns = [when(is_first, path).alias("path"), _line_with_newline(spec)]
        if isinstance(shared_header := spec.header, Column):
            columns = [*columns, when(is_first, spec.header).alias("header")]
            shared_header = ""
        task = partial(store_lines, self._root_uri, shared_header.encode())
        self._run(
            rows.withColumn("_stem", when(is_first, spec.stem))
            .select(columns)
            .mapInArrow(task, "path string")
        )

    @scratch_scope()
    def _write_in_pieces(
        self, spec: FileSpec, path: Column, groups: OversizedGroups
    ) -> None:
        parts_uri = folder_uri(self._spark, scratch_folder(self._spark, "pieces").path)
        sliced_rows = groups.sliced(spec.rows, spec.order).withColumn(
            "_stem", spec.stem
        )
        part_path = concat(format_string(_PART_FOLDER_FORMAT, "_slice"), path)
        lines = sliced_rows.select(part_path.alias("path"), _line_with_newline(spec))
        parts = lines.mapInArrow(
            partial(store_lines, parts_uri, b""), "path string"
        ).toDF("piece")
        target_path = substr("piece", lit(len(_PART_FOLDER_FORMAT % 0) + 1))
        parts = parts.groupBy(target_path.alias("path")).agg(
            sort_array(collect_list("piece")).alias("pieces")
        )
        headers = spec.rows.select(
            *spec.keys, lit(spec.header).alias("header")
        ).distinct()
        headers = headers.withColumn("_stem", spec.stem).select(
            path.alias("path"), "header"
        )
        concat_inputs = parts.join(headers, "path").repartition(groups.slices, "path")
        self._run(
            concat_inputs.mapInArrow(
                partial(join_pieces, parts_uri, self._root_uri), "path string"
            )
        )

    def _run(self, df: DataFrame) -> None:
        with preferring(self._spark, SMALL_FILES_SETTINGS):
            df.write.format("noop").mode("append").save()


def _line_with_newline(spec: FileSpec) -> Column:
    return concat(spec.line, lit("\n")).alias("line")
