"""Skew-tolerant ranking and aggregation within groups.

A window function processes each group in a single task. That is fastest for small groups, but does not
scale under skew, such as one merchant holding a third of the data. These functions estimate group
sizes first and range-partition the oversized groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from parcelyard.operators.joins import join_null_safe, broadcast_if_small, key_hash
from parcelyard.scratch import persisted, staged

ROWS_PER_TASK = "spark.parcelyard.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
_SAMPLES_AT_LIMIT = 1_000

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Groups:
    """Operations on groups that each fit in one task. Supplied by :func:`apply_per_group`, which adds ``_hash``."""

    keys: Sequence[str]

    def beside(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join ``lookup_df`` on the non-null keys, reusing the shuffle that the windows require."""
        return df.join(
            lookup_df.withColumn("_hash", key_hash(self.keys)),
            ["_hash", *self.keys],
            "left",
        )

    def total(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        """Add each group's aggregate to all of its rows."""
        return df.withColumn(output_col, aggregate.over(self._window))

    def number(self, df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
        """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
        row_number = F.row_number().over(self._window.orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint"))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy("_hash", *self.keys)


@dataclass(frozen=True)
class OversizedGroups(Groups):
    """Operations on groups too large for one task, spread across ``slices`` partitions in total."""

    slices: int

    def sliced(self, df: DataFrame, order_by: Order) -> DataFrame:
        """Range-partition and sort the rows, adding the partition ID, which follows sort order, as ``_slice``."""
        return (
            df.repartitionByRange(self.slices, *self.keys, *order_by)
            .sortWithinPartitions(*self.keys, *order_by)
            .withColumn("_slice", spark_partition_id())
        )

    def beside(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return join_null_safe(df, lookup_df.dropna(subset=self.keys), self.keys)

    def total(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        # Stage the input because it is read twice and may be expensive to recompute.
        df = staged(df)
        totals = staged(df.groupBy(*self.keys).agg(aggregate.alias(output_col)))
        return join_null_safe(df, broadcast_if_small(totals), self.keys)

    def number(self, df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
        # Range boundaries are nondeterministic across evaluations, so stage the partitioned rows
        # before both counting and numbering them.
        indexed_df = staged(
            self.sliced(df, order_by).withColumn(
                "_place", monotonically_increasing_id()
            )
        )
        slice_keys = [*self.keys, "_slice"]
        slice_stats = indexed_df.groupBy(*slice_keys).agg(
            count("*").alias("_rows"), F.max("_place").alias("_last_place")
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        offsets = staged(
            slice_stats.select(
                *slice_keys, (running_count - col("_last_place")).alias("_shift")
            )
        )
        return (
            join_null_safe(indexed_df, broadcast_if_small(offsets), slice_keys)
            .withColumn(output_col, col("_place") + col("_shift"))
            .drop("_slice", "_place", "_shift")
        )


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def all_groups_within_limit(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group's estimated size is within the rows-per-task limit."""
    return _find_oversized_groups(df, keys).isEmpty()


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> list[tuple[DataFrame, Groups]]:
    """Split ``df`` into the rows of normal-sized groups and, if there are any, those of oversized groups.

    Size estimation reads only the key columns. Pass ``sized_like`` to estimate from a cheaper DataFrame
    instead, using whichever of the keys it has. Its groups must be at least as large as those of ``df``.
    """
    sizing_df = df if sized_like is None else sized_like
    sizing_keys = [key for key in keys if key in sizing_df.columns]
    with persisted(_find_oversized_groups(sizing_df, sizing_keys)) as sizes:
        oversized_row_count = sizes.agg(F.sum("_size")).first()[0]
        if not oversized_row_count:
            return [(df, Groups(keys))]
        hot_keys_df = broadcast_if_small(staged(sizes.select(*sizing_keys)))
    # Target half the limit per partition, because range boundaries are only estimates.
    num_partitions = math.ceil(2 * oversized_row_count / rows_per_task(df.sparkSession))
    return [
        (join_null_safe(df, hot_keys_df, sizing_keys, "left_anti"), Groups(keys)),
        (
            join_null_safe(df, hot_keys_df, sizing_keys, "left_semi"),
            OversizedGroups(keys, num_partitions),
        ),
    ]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, written against the :class:`Groups` interface, to normal and oversized groups."""
    parts = split_by_group_size(
        df.withColumn("_hash", key_hash(keys)), keys, sized_like
    )
    return reduce(DataFrame.unionByName, (transform(*part) for part in parts)).drop(
        "_hash"
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a skew-tolerant ``row_number`` within each group. ``order_by`` must not produce ties."""
    return apply_per_group(
        df,
        keys,
        lambda part, groups: groups.number(part, output_col, order_by),
        sized_like,
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit within each task before the shuffle, so a hot key shuffles
    only ``n`` rows per task.
    """
    window = Window.partitionBy(key_hash(keys), *keys).orderBy(*order_by)
    return df.withColumn(output_col, F.row_number().over(window)).where(
        col(output_col) <= n
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs exactly once. All rows with a duplicate key are dropped."""
    value_cols = [name for name in df.columns if name not in keys]
    groups = df.groupBy(key_hash(keys), *keys).agg(
        count("*").alias("_copies"), first(struct(*value_cols)).alias("_row")
    )
    return groups.where(col("_copies") == 1).select(*keys, "_row.*").select(*df.columns)


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return find_groups_over_limit(df, keys, rows_per_task(df.sparkSession))


def find_groups_over_limit(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys and estimated ``_size`` of the groups with more than ``limit`` rows.

    Sizes are only used to choose between equivalent plans, so a sample accurate to a few percent is
    enough. Sampling also avoids shuffling the long tail of small groups.
    """
    scale = max(limit // _SAMPLES_AT_LIMIT, 1)
    sizes = (
        df.select(*keys)
        .sample(1 / scale, seed=0)
        .groupBy(*keys)
        .agg((count("*") * scale).alias("_size"))
    )
    return sizes.where(col("_size") > limit)
