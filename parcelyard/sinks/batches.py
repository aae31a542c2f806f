"""Output storage and run tracking for batch jobs.

::

    <folder>/batch_date=2024-03-01/part-*.parquet            batch rows
    <folder>/batch_date=2024-03-01/_files/<kind>/<name>.csv  files generated from those rows
    <folder>/_runs/log/                                      start and final status of each batch run
    <folder>/_runs/revisions/                                sheet revisions used by each run

Generated files are stored inside their source partition, so overwriting a batch also removes its old
files. This prevents labels from being purchased by mistake from an earlier run's stale upload file.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from parcelyard.filesystem import exists
from parcelyard.functions.paths import partition_folder, partition_value, path_segment
from parcelyard.operators.groups import all_groups_within_limit, rows_per_task
from parcelyard.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    estimate_size_bytes,
)
from parcelyard.profiles import SHEET_KEYS
from parcelyard.schemas import REVISIONS_SCHEMA
from parcelyard.scratch import staged
from parcelyard.session import SMALL_FILES_SETTINGS, preferring
from parcelyard.sinks.files import FileSpec, FileTree
from parcelyard.sinks.tables import PartitionedTable, distinct_days
from parcelyard.sources.csv_files import read_csv
from parcelyard.sources.folders import (
    FileSet,
    Schema,
    to_nullable_struct,
    empty_dataframe,
)

log = logging.getLogger(__name__)

FileSpecFactory = Callable[[DataFrame], Iterable[tuple[str, FileSpec]]]
ProgressCallback = Callable[[str], None]

# Final run statuses: full output, all files for a subset of merchants, or output without broker files.
FINISHED = "finished"
SOME_MERCHANTS = "some_merchants"
PREVIEW = "preview"

_RUN_FIELD = StructField("run", LongType())
_BYTES_PER_SHEET_ROW = 256


def log_progress(kind: str) -> None:
    log.info("Writing %s", kind)


class BatchOutput:
    """Stores rows and files by batch, with a durable log of which batches are complete."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, batch: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.batch = batch
        self._schema = to_nullable_struct(schema)
        self._table = PartitionedTable(
            spark, folder, StructType([*self._schema, _RUN_FIELD]), batch
        )

    def replace(
        self,
        sheet_rows: DataFrame,
        rows: DataFrame,
        file_spec_factory: FileSpecFactory | None = None,
        on_progress: ProgressCallback = log_progress,
        clustered: bool = False,
        retain_condition: Column | None = None,
        final_status: str = FINISHED,
        prepartitioned: bool = False,
    ) -> None:
        """Overwrite the batches in ``sheet_rows`` with ``rows`` and their generated files.

        Batches are marked unfinished for the whole write. Files are generated from the stored rows,
        so the rows are computed once and need no executor caching. ``on_progress`` is called with each
        file kind before it is written. Existing rows matching ``retain_condition`` are preserved, even
        if the write is interrupted. Set ``prepartitioned`` if each batch already occupies as few
        partitions as it needs, which skips the shuffle even for a small run.
        """
        self._table.recover()
        run_id = time.time_ns()
        table_exists = self._table.exists()
        # For small runs, opening files costs more than shuffling rows, so minimize the file count.
        is_small_run = (
            estimate_size_bytes(sheet_rows)
            < rows_per_task(self.spark) * _BYTES_PER_SHEET_ROW
        )
        batches = self._record(
            sheet_rows.select(*self.batch).distinct(), run_id, "started"
        )
        if retain_condition is not None and table_exists:
            rows = (
                self._rows_of(batches)
                .where(retain_condition)
                .unionByName(rows, allowMissingColumns=True)
            )
            self._table.merge(lambda _: rows.withColumn("run", lit(run_id)))
        else:
            self._table.replace(
                rows.withColumn("run", lit(run_id)),
                clustered=prepartitioned or (clustered and not is_small_run),
            )
        if table_exists:
            self._empty_what_is_left(batches, run_id)
        if file_spec_factory:
            stored_rows = self._rows_of(batches)
            has_small_files = is_small_run and "merchant" in self.batch
            self._write_files(
                staged(stored_rows) if has_small_files else stored_rows,
                file_spec_factory,
                on_progress,
            )
        if "revision" in sheet_rows.columns:
            self.note(
                "revisions",
                sheet_rows.select(
                    *SHEET_KEYS, "revision", lit(run_id).alias("run")
                ).distinct(),
            )
        self._record(batches, run_id, final_status)

    def finished(self, *extra_statuses: str) -> DataFrame:
        """Return the batches whose latest run ended with ``FINISHED`` or one of ``extra_statuses``."""
        return self._latest_runs(FINISHED, *extra_statuses).drop("run")

    def revisions(self) -> DataFrame:
        """Return each sheet's ``revision`` for finished batches that were run on corrected sheets."""
        used_revisions = self.noted("revisions", f"{REVISIONS_SCHEMA}, run bigint")
        return used_revisions.join(
            self._latest_runs(FINISHED), [*self.batch, "run"], "left_semi"
        ).drop("run")

    def note(self, log_name: str, rows: DataFrame) -> None:
        """Append rows to a metadata log that is preserved across reruns."""
        rows.write.mode("append").parquet(f"{self.folder}/_runs/{log_name}")

    def noted(self, log_name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/_runs/{log_name}"
        return (
            self.spark.read.schema(schema).parquet(path)
            if exists(self.spark, path)
            else empty_dataframe(self.spark, schema)
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._table.read(days).drop("run")

    def read_csv(self, kind: str, headers: Mapping[str, str]) -> DataFrame:
        """Read CSV files of the given kind as strings, with each row's batch keys and file position."""
        return self._with_batch(
            read_csv(self._files(kind), headers, keep_empty_text=True)
        )

    def read_lines(self, kind: str) -> DataFrame:
        """Read text files of the given kind into ``value``, with each line's batch keys and file position."""
        return self._with_batch(self._files(kind).lines())

    def _latest_runs(self, *statuses: str) -> DataFrame:
        key_schema = StructType([self._schema[key] for key in self.batch])
        run_log = self.noted("log", f"{key_schema.toDDL()}, run bigint, state string")
        latest_matching_run = F.max(when(col("state").isin(*statuses), col("run")))
        runs = run_log.groupBy(*self.batch).agg(
            F.max("run").alias("run"), latest_matching_run.alias("ended")
        )
        return runs.where(col("run") == col("ended")).drop("ended")

    def _record(self, batches: DataFrame, run_id: int, status: str) -> DataFrame:
        path = f"{self.folder}/_runs/log/run={run_id}/state={status}"
        batches.write.parquet(path)
        return self.spark.read.schema(batches.schema).parquet(path)

    def _rows_of(self, batches: DataFrame) -> DataFrame:
        pruned_rows = self._table.read(distinct_days(batches))
        return join_null_safe(
            pruned_rows, broadcast_if_small(batches), self.batch, "left_semi"
        )

    def _empty_what_is_left(self, batches: DataFrame, run_id: int) -> None:
        """Clear stale rows from batches for which this run produced no output."""
        stale_rows = self._rows_of(batches).where(col("run") != run_id)
        if not stale_rows.isEmpty():
            self._table.replace(
                empty_dataframe(self.spark, self._table.schema), covering=stale_rows
            )

    def _write_files(
        self,
        rows: DataFrame,
        file_spec_factory: FileSpecFactory,
        on_progress: ProgressCallback,
    ) -> None:
        batches_within_limit = all_groups_within_limit(rows, self.batch)
        tree = FileTree(
            self.spark, self.folder, [partition_folder(key) for key in self.batch]
        )

        @inheritable_thread_target(self.spark)
        def write(kind: str, spec: FileSpec) -> None:
            on_progress(kind)
            tree.write(spec, f"_files/{kind}", known_to_fit=batches_within_limit)

        with preferring(self.spark, SMALL_FILES_SETTINGS), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(copy_context().run, write, *output)
                for output in file_spec_factory(rows)
            ]
            for future in futures:
                future.result()

    def _files(self, kind: str) -> FileSet:
        partition_glob = "/".join(f"{key}=*" for key in self.batch)
        return FileSet(self.spark, f"{self.folder}/{partition_glob}/_files/{kind}")

    def _with_batch(self, rows: DataFrame) -> DataFrame:
        # Path segments from the end: file name, kind, "_files", then the batch partition folders.
        for depth, key in enumerate(reversed(self.batch), start=4):
            value = partition_value(path_segment(col("uri"), depth))
            rows = rows.withColumn(key, value.cast(self._schema[key].dataType))
        return rows
