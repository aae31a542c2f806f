"""Parquet tables updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from parcelyard.filesystem import exists, expand_glob, read_flag, write_flag
from parcelyard.functions.dates import is_on_days
from parcelyard.functions.paths import partition_folder
from parcelyard.operators.joins import join_null_safe
from parcelyard.session import SMALL_FILES_SETTINGS, preferring
from parcelyard.sources.folders import (
    Schema,
    to_nullable_struct,
    empty_dataframe,
    fast_file_listing,
)

_JOURNAL = "_merge/rows"
_PENDING = "_merge/pending"


def distinct_days(rows: DataFrame, date_column: str = "batch_date") -> list[date]:
    """Collect the sorted distinct dates for partition filters. One entry per day keeps the result small."""
    return sorted(row[0] for row in rows.select(date_column).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A plain partitioned Parquet table, readable by any tool. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._folders("*"))

    def days(self, holding: str = "") -> list[date]:
        """List partition dates from folder names, optionally only those containing the subfolder ``holding``."""
        folders = self._folders(f"*/{holding}")
        return [
            date.fromisoformat(path.removesuffix(f"/{holding}").split("=")[-1])
            for path in folders
        ]

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the stored rows, if any. With ``days``, other partitions are pruned before file listing."""
        folders = self._folders(
            "*" if days is None else f"{{{','.join(map(str, days))}}}"
        )
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with fast_file_listing(self.spark):
            rows = reader.parquet(*([self.path] if days is None else folders))
        # Partition values are never null here, but Spark stores empty strings as null.
        string_keys = [
            key for key in self.partition_by if dict(rows.dtypes)[key] == "string"
        ]
        return self._conformed(rows.fillna("", string_keys) if string_keys else rows)

    def replace(
        self,
        rows: DataFrame,
        covering: DataFrame | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions unchanged.

        ``covering`` identifies all partitions that were recomputed. Any of them with no new rows is
        overwritten with an empty result. Set ``clustered`` to skip the shuffle when the rows are
        already clustered by the partition columns.
        """
        rows = self._conformed(rows)
        if covering is not None and self.exists():
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            truncate = inheritable_thread_target(self.spark)(
                lambda folder: empty_df.write.parquet(folder, "overwrite")
            )
            with ThreadPoolExecutor() as pool:
                list(pool.map(truncate, self._folders_left_empty(rows, covering)))
        if not clustered:
            # Rebalancing compacts a small partition into one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.partitionBy(*self.partition_by).option(
            "compression", "zstd"
        )
        with preferring(rows.sparkSession, SMALL_FILES_SETTINGS):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)

    def merge(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the stored rows, overwrite the resulting partitions and return the new rows.

        The new partitions are derived from the ones they replace, so a failure mid-write could lose
        both. They are written to a journal first, which :meth:`recover` replays after a failure.
        """
        self.recover()
        self._conformed(transform(self.read())).write.mode("overwrite").parquet(
            f"{self.path}/{_JOURNAL}"
        )
        write_flag(self.spark, f"{self.path}/{_PENDING}", True)
        return self._apply_journal()

    def recover(self) -> None:
        """Replay the journal if the last merge was interrupted."""
        if read_flag(self.spark, f"{self.path}/{_PENDING}"):
            self._apply_journal()

    def upsert(self, rows: DataFrame, merge_keys: Sequence[str]) -> None:
        """Upsert rows by ``merge_keys``. The table must be partitioned by a single date column."""
        (date_column,) = self.partition_by

        def apply_upsert(existing_rows: DataFrame) -> DataFrame:
            affected_rows = existing_rows.where(
                is_on_days(distinct_days(rows, date_column), date_column)
            )
            unmatched_rows = join_null_safe(
                affected_rows, rows.select(*merge_keys), merge_keys, "left_anti"
            )
            return unmatched_rows.unionByName(self._conformed(rows))

        self.merge(apply_upsert)

    def _apply_journal(self) -> DataFrame:
        journal_rows = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{_JOURNAL}"
        )
        self.replace(journal_rows)
        write_flag(self.spark, f"{self.path}/{_PENDING}", False)
        return journal_rows

    def _folders(self, pattern: str) -> list[str]:
        return expand_glob(self.spark, f"{self.path}/{self.partition_by[0]}={pattern}")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(to_nullable_struct(self.schema))

    def _folders_left_empty(self, rows: DataFrame, covering: DataFrame) -> list[str]:
        keys = self.partition_by
        empty_partitions = (
            covering.select(*keys).distinct().subtract(rows.select(*keys).distinct())
        )
        names = empty_partitions.select(
            concat_ws("/", *map(partition_folder, keys))
        ).collect()
        folders = (f"{self.path}/{name}" for (name,) in names)
        return [folder for folder in folders if exists(self.spark, folder)]
