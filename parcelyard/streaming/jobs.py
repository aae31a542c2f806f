"""Shared streaming components: sources, job lifecycle and a persistent log of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelyard.scratch import persisted
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.sources.folders import Schema, to_nullable_struct


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from ``folder``, splitting any backlog into bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables under ``folder``."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files every ``interval``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


def build_upsert_writer(
    updates: DataFrame, table: PartitionedTable, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into ``table``, rewriting only changed days."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(batch_df):
            table.upsert(batch_df, key_cols)

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)


class ArrivalLog:
    """A log of streamed rows, partitioned by shipping day and ``arrival`` (the micro-batch id).

    Replaces the state store of a stream-stream join. Rows can be retained indefinitely without using
    executor resources, each micro-batch reads only the affected days, and the join runs as a batch
    join whose skewed keys Spark can split.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        schema = to_nullable_struct(schema).add("arrival", "long")
        self._table = PartitionedTable(spark, path, schema, ["batch_date", "arrival"])

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a replay after a restart overwrites its own partitions."""
        self._table.replace(batch_df.withColumn("arrival", lit(batch_id)))

    def days_of(self, batch_id: int) -> list[date]:
        """Return the days that have rows in the given micro-batch."""
        return self._table.days(holding=f"arrival={batch_id}")

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._table.read(days)
