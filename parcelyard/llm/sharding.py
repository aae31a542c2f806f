"""Size-balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling.

Groups are assigned to the least-loaded shard in descending size order (Graham, "Bounds on
multiprocessing timing anomalies", 1969). Groups of equal size are interchangeable, so the heap only
needs the group count per size. B bytes yield fewer than sqrt(2 B) distinct sizes regardless of the
number of groups, and the result is identical to assigning the groups one at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from parcelyard.llm.corpus import (
    digest,
    doc_id,
    with_row_index,
    unused_column_name,
    text_or_empty,
)
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.scratch import keeping_only_result, staged

ROW_OVERHEAD_BYTES = 8


def shard_documents(
    docs: DataFrame, shards: int, together: Column | None = None
) -> DataFrame:
    """Add ``size`` (text bytes plus 8), a zero-based ``shard``, and a contiguous zero-based ``slot`` per shard.

    Rows with the same ``together`` key (the text by default) share a shard; null is treated as an empty
    string. Shard sizes differ by at most the size of the largest group. With fewer groups than shards,
    the trailing shards stay empty. Ties go to the lower shard id. Slots are ordered by a hash of id and
    text, which shuffles each shard independently of partitioning. Duplicate rows get consecutive slots.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    group_key = digest(
        text_or_empty()
        if together is None
        else coalesce(together.cast("string"), lit(""))
    )
    row_key = struct(
        xxhash64(doc_id(), text_or_empty()).alias("order"), group_key.alias("group")
    )
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    assignments = _assign_shard_slots(
        docs.select(row_key.alias("key"), size.alias("size")).select("key.*", "size"),
        shards,
    )

    join_keys = [unused_column_name(docs, name) for name in ("order", "group")]
    df = docs.withColumns(
        {join_keys[0]: row_key["order"], join_keys[1]: row_key["group"], "size": size}
    )
    df = df.drop("shard", "slot").join(
        assignments.toDF(*join_keys, "shard", "slot"), join_keys
    )
    duplicate_offset = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) - 1
    )
    return df.withColumn("slot", col("slot") + duplicate_offset).drop(*join_keys)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot within each part."""
    part = floor(col("slot") / rows_per_file)
    df = sharded_df.withColumn("part", part).repartition("shard", "part")
    df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Assign ``count`` equal-size groups, updating the ``(load, shard)`` heap. Return the count per shard."""
    assigned: Counter[int] = Counter()
    if count > len(heap):
        # Bulk-assign the groups that fit entirely below the water-filling level to avoid heap operations.
        cumulative_loads = accumulate(sorted(load for load, _ in heap))
        fill_level = min(
            (load + count * size) // num_shards
            for num_shards, load in enumerate(cumulative_loads, 1)
        )
        assigned = +Counter(
            {shard: (fill_level - load) // size for load, shard in heap}
        )
        heap[:] = sorted((load + assigned[shard] * size, shard) for load, shard in heap)
    for _ in range(count - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned[shard] += 1
    return assigned


@keeping_only_result
def _assign_shard_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Return the ``shard`` and first ``slot`` for each distinct (``order``, ``group``) pair."""
    rows = staged(rows)
    groups = staged(
        rows.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .withColumn("order", xxhash64("group"))
    )
    size_counts = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    quotas = size_counts.mapInArrow(
        partial(_quotas, shards), "size bigint, shards array<int>, ends array<bigint>"
    )
    groups = join_null_safe(
        with_row_index(groups, "size", "order", "group", "turn"),
        broadcast_if_small(staged(quotas)),
        ["size"],
    )
    shard = get("shards", F.size(F.filter("ends", lambda end: end <= col("turn"))))
    rows = staged(
        join_null_safe(
            rows.drop("size"), groups.select("group", shard.alias("shard")), ["group"]
        )
    )
    slots = with_row_index(rows, "shard", "order", "group", "slot")
    return slots.groupBy("order", "group", "shard").agg(F.min("slot").alias("slot"))


def _quotas(shards: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the assigned shards and their cumulative group counts."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        quotas = [
            assign_to_least_loaded(heap, *size_and_count)
            for size_and_count in zip(
                batch["size"].to_pylist(), batch["count"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "size": batch["size"],
                "shards": pa.array(
                    [list(quota) for quota in quotas], pa.list_(pa.int32())
                ),
                "ends": pa.array(
                    [list(accumulate(quota.values())) for quota in quotas],
                    pa.list_(pa.int64()),
                ),
            }
        )
