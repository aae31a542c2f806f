"""Utilities for reading directories that may be missing or contain thousands of small files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from parcelyard.filesystem import expand_glob, input_uris
from parcelyard.session import preferring

Schema = StructType | str

# Source file of each row. Filtering on this column alone lets Spark prune files from the scan.
FILE_URI = "_metadata.file_path"

_PARALLEL_LISTING_THRESHOLD = 256


def to_nullable_struct(schema: Schema) -> StructType:
    """Return the schema with every column nullable, matching how Spark reads files."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = lit(None).cast(to_nullable_struct(schema)).alias("row")
    return spark.range(1).limit(0).select(null_struct).select("row.*")


def fast_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune file listing to avoid a job per day (a few dozen merchants) or a task per directory."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{prefix}.threshold": _PARALLEL_LISTING_THRESHOLD,
        f"{prefix}.parallelism": spark.sparkContext.defaultParallelism,
    }
    return preferring(spark, settings)


def day_folders_glob(root: str, days: Sequence[date] | None = None) -> str:
    """Build a glob for the ``yyyy_MM_dd`` directories under ``root``, optionally limited to ``days``."""
    if days is None:
        return f"{root}/[0-9][0-9][0-9][0-9]_[0-9][0-9]_[0-9][0-9]"
    return f"{root}/{{{','.join(f'{day:%Y_%m_%d}' for day in days) or 'none'}}}"


@dataclass(frozen=True)
class FileSet:
    """A possibly empty set of files matching ``names`` at any depth under the ``folders`` glob.

    ``wanted`` is an optional predicate on ``FILE_URI`` that filters the files further.
    """

    spark: SparkSession
    folders: str
    names: str = "*"
    wanted: Column | None = None

    def scan(self, reader: DataFrameReader, schema: Schema) -> DataFrame:
        """Read all files in a single scan, adding ``uri``, ``block`` and ``row`` columns.

        Rows within a file are ordered by ``block``, and ``row`` is consecutive within each block.
        """
        schema = to_nullable_struct(schema)
        paths = expand_glob(self.spark, self.folders)
        if not paths:
            metadata_schema = StructType.fromDDL("uri string, block bigint, row bigint")
            return empty_dataframe(self.spark, StructType([*schema, *metadata_schema]))
        return self._only_wanted(self._load(reader, schema, paths)).select(
            "*",
            col(FILE_URI).alias("uri"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
        )

    def lines(self) -> DataFrame:
        """Read text files with :meth:`scan`, returning each line in the ``value`` column."""
        return self.scan(self.spark.read.format("text"), "value string")

    def listing(self) -> DataFrame:
        """List the ``uri`` of every file, including zero-byte files, without opening any."""
        paths = expand_glob(self.spark, self.folders)
        uris = (
            input_uris(
                self._load(self.spark.read.format("text"), "value string", paths)
            )
            if paths
            else []
        )
        files = self.spark.createDataFrame(
            pa.table({"file_path": pa.array(uris, pa.string())})
        )
        files = self._only_wanted(files.withColumn("_metadata", struct("file_path")))
        return files.select(col("file_path").alias("uri"))

    def _load(
        self, reader: DataFrameReader, schema: Schema, paths: list[str]
    ) -> DataFrame:
        with fast_file_listing(self.spark):
            return reader.load(
                paths,
                schema=schema,
                pathGlobFilter=self.names,
                recursiveFileLookup=True,
            )

    def _only_wanted(self, df: DataFrame) -> DataFrame:
        return df if self.wanted is None else df.where(self.wanted)
