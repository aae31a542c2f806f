"""Spark session setup and tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Let AQE split skewed join partitions caused by a hot order ID or address.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sheets can arrive arbitrarily late, so demand window state is never evicted. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default codegen cache is too small to retain one shipping run's classes for the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes longer than processing a small daily batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Stop AQE from coalescing a small write into one task when per-file overhead dominates its cost.
SMALL_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Avoid another shuffle when both sides are already co-partitioned on a subset of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(
    app_name: str = "parcelyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned Spark session. The default settings affect performance, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
