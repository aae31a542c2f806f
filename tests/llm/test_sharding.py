import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from parcelyard.llm.queries import balanced_shards
from parcelyard.llm.sharding import (
    assign_to_least_loaded,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, configured, make_df, read_table_rows


def compute_greedy_shard_loads(sizes, num_shards: int) -> Counter:
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


def assert_valid_schedule(rows, get_group_key, num_shards: int) -> None:
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    shard_loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[get_group_key(row)] += row.size
        shards_by_group[get_group_key(row)].add(row.shard)
        shard_loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert shard_loads == compute_greedy_shard_loads(group_sizes.values(), num_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_batch_assignment_matches_sequential_greedy_assignment():
    rng = random.Random(4)
    for num_shards in [1, 2, 5, 24] * 50:
        counts = Counter(
            {int(3000 ** rng.random()): int(300 ** rng.random()) for _ in range(6)}
        )
        heap, shard_loads = [(0, shard) for shard in range(num_shards)], Counter()
        for size in sorted(counts, reverse=True):
            shard_loads += {
                shard: num_assigned * size
                for shard, num_assigned in assign_to_least_loaded(
                    heap, size, counts[size]
                ).items()
            }
        assert shard_loads == compute_greedy_shard_loads(counts.elements(), num_shards)


@pytest.mark.usefixtures("as_if_huge")
def test_sharding_handles_edge_cases_and_skew_regardless_of_partitioning(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot"] * 200,
        *(f"{number:03}" for number in range(300)),
        "long " * 500_000,
    ]
    rows = [*enumerate(texts), (3, "a"), (3, "other"), (None, "hot"), (None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumn("slot", lit("replaced"))
    sharded_df = shard_documents(docs_df, 5)
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_valid_schedule(sharded_rows, lambda row: row.text or "", 5)
    assert_conflicting_columns_preserved(sharded_df)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        write_shards(
            shard_documents(docs_df.select("doc_id", "text").repartition(7), 5),
            str(tmp_path / "out"),
            100,
        )
    columns = ["doc_id", "text", "shard", "slot"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).select(columns)
    ) == to_multiset(sharded_df.select(columns))


def test_supports_custom_grouping_expression(spark):
    rows = shard_documents(
        documents(spark, ["same"] * 30), 24, together=col("doc_id") % 4
    ).collect()
    assert_valid_schedule(rows, lambda row: row.doc_id % 4, 24)


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(documents(spark, []), 3).collect() == []


def test_balanced_shards_match_reference_on_sample_corpus(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_tables, "documents")
    }
    rows = balanced_shards(spark, medium_tables).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_valid_schedule(rows, lambda row: texts[row.doc_id], 24)
