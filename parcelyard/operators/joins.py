"""Join helpers that handle data skew in the join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

BROADCAST_THRESHOLD_KEY = "spark.parcelyard.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def key_hash(keys: Iterable[str]) -> Column:
    """Return a hash of the keys to use as a leading sort key. This only affects performance.

    Spark sorts fastest when the 8-byte prefix of the first key distinguishes rows. Dates make poor
    sort prefixes, as do order IDs and tracking numbers, which share long common prefixes.
    """
    return xxhash64(*keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size estimated from the source files is within the threshold.

    A DataFrame of larger or unknown size falls back to a shuffle join, where adaptive query
    execution (AQE) splits skewed partitions.
    """
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    return broadcast(df) if estimate_size_bytes(df) <= threshold else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``.

    Joining an aggregate back to its rows replaces a window function without sending a whole group
    to one task: the aggregate is partially computed before the shuffle, and AQE splits skewed join
    partitions. AQE only does so when both sides come directly from a shuffle. Plain equality would
    reuse the aggregate's partitioning and lose this optimization; null-safe equality does not.

    If null keys must not match, filter them out of ``right_df``.
    """
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Keys of different types would hash differently: {', '.join(mismatched_keys)}"
        )
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        key_hash(keys) == key_hash(key_aliases.values()),
        *(expr(f"{key} <=> {alias}") for key, alias in key_aliases.items()),
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table that has at most one row per key. Null keys never match."""
    right_df = broadcast_if_small(lookup_df.withColumnRenamed(key, "_entry"))
    return df.join(right_df, col(key) == col("_entry"), how).drop("_entry")


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left outer join that tolerates skew on either side. Null keys never match.

    Spark can split skewed partitions on both sides of an inner join, but only on the left side of
    a left outer join. Matched rows therefore come from an inner join, and unmatched rows from an
    anti join that reuses the left side's shuffle.
    """
    right_df = right_df.dropna(subset=list(keys))
    matched = join_null_safe(left_df, right_df, keys, "inner")
    unmatched = join_null_safe(
        left_df, right_df.select(*keys).distinct(), keys, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
