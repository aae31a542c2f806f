import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc_nulls_last,
    lit,
    md5,
    substring,
)

from parcelyard.operators.components import connected_components
from parcelyard.operators.groups import (
    ROWS_PER_TASK,
    split_by_group_size,
    apply_per_group,
)
from parcelyard.operators.joins import skew_safe_left_join
from parcelyard.operators.percentiles import exact_percentiles
from parcelyard.operators.similarity import near_pairs
from tests.support import to_multiset, configured, edit_distance, make_df

SCHEMA = "row_id long, key string, value int"


def generate_skewed_rows(num_rows=400):
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 4 + list("abcdefgh")
    return [
        (row_id, rng.choice(keys), rng.choice([None, 1, 1, 1, 2, row_id]))
        for row_id in range(num_rows)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


@pytest.mark.parametrize("rows_per_task", [1_000, 40])
def test_row_numbers_and_totals_are_independent_of_group_slicing(spark, rows_per_task):
    def add_row_number_and_size(df, groups):
        numbered_df = groups.number(df, "number", [desc_nulls_last("value"), "row_id"])
        return groups.total(numbered_df, "size", count("*"))

    expected = [
        (*row, row_number, len(group))
        for group in group_by_key(generate_skewed_rows()).values()
        for row_number, row in enumerate(
            sorted(group, key=lambda r: (r[2] is None, -(r[2] or 0))), 1
        )
    ]
    with configured(spark, {ROWS_PER_TASK: rows_per_task}):
        actual_df = apply_per_group(
            make_df(spark, SCHEMA, generate_skewed_rows()),
            ["key"],
            add_row_number_and_size,
        )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_slices_do_not_exceed_rows_per_task(spark):
    with configured(spark, {ROWS_PER_TASK: 40}):
        (regular_df, _), (skewed_df, groups) = split_by_group_size(
            make_df(spark, SCHEMA, generate_skewed_rows()), ["key"]
        )
    assert {row.key for row in regular_df.collect()} == set("abcdefgh")
    slice_sizes = (
        groups.sliced(skewed_df, ["value", "row_id"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) <= 40


def test_exact_percentiles_use_nearest_rank(spark):
    expected = []
    for key, group in group_by_key(generate_skewed_rows()).items():
        sorted_values = sorted(value for *_, value in group if value is not None)
        ranks = [-(-len(sorted_values) * percent // 100) for percent in (50, 95)]
        expected.append(
            (key, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
        )
    actual_df = exact_percentiles(
        make_df(spark, SCHEMA, generate_skewed_rows()),
        ["key"],
        "value",
        "n",
        a=50,
        b=95,
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_skew_safe_left_join_matches_standard_left_join(spark):
    left_df = make_df(spark, SCHEMA, generate_skewed_rows(60))
    right_df = make_df(
        spark, "key string, n int", [("hot", 1), ("hot", 1), (None, 2), ("z", 3)]
    )
    expected_df = left_df.join(right_df, "key", "left").select(*left_df.columns, "n")
    assert to_multiset(skew_safe_left_join(left_df, right_df, ["key"])) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_per_batch):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1_000, node) for node in range(500, 700)]
    edges_df = make_df(
        spark,
        "a long, b long",
        [*chain, *star, (-5, -6), (-6, -5), (-9, -9), (-8, None)],
    )
    nodes_by_component = defaultdict(list)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        for node, component in connected_components(edges_df).collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-6, -5],
        list(range(201)),
        [*range(500, 700), 1_000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def make_single_block_df(spark, texts):
    return make_df(spark, "id int, text string", enumerate(texts)).withColumn(
        "block", lit(0)
    )


@pytest.mark.parametrize("sides", [1, 2])
def test_repeated_bucket_splitting_preserves_all_near_pairs(spark, sides):
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices("ab📦", k=rng.randrange(10))) for _ in range(260)}
    )
    expected_pairs = {
        (i, j)
        for i, a in enumerate(texts)
        for j, b in enumerate(texts)
        if i != j and edit_distance(a, b) <= 2
    }
    assert len(expected_pairs) > 1_000
    assert expected_pairs <= set(
        to_multiset(
            near_pairs(*[make_single_block_df(spark, texts)] * sides, bucket_targets=1)
        )
    )


def test_shared_address_does_not_trigger_all_pairs_comparison(spark):
    # Comparing all pairs in this block would take 900 million comparisons.
    name = substring(md5((col("id") % 29_999).cast("string")), 1, 14)
    buyers_df = spark.range(30_000).withColumns(
        {"block": lit(0), "text": concat(name, lit("|100 CARGO WAY"))}
    )
    assert to_multiset(near_pairs(buyers_df)) == to_multiset([(0, 29_999), (29_999, 0)])
