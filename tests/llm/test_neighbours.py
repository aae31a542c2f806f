import math

import numpy as np
import pytest

from parcelyard.llm.kd_tree import KdTree
from parcelyard.llm.neighbours import chi_square_quantile, nearest_neighbours, recall
from parcelyard.llm.queries import embedding_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df, read_table_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def find_neighbours_by_brute_force(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query_vector = vectors[query_id]
        candidates = (
            (math.dist(query_vector, v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query_vector)
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def test_chi_square_quantiles_match_reference_values():
    assert [
        round(chi_square_quantile(*case), 2)
        for case in [(0.95, 2), (0.5, 6), (0.99, 16)]
    ] == [5.99, 5.35, 32.0]


def test_kd_tree_yields_each_point_once_in_distance_order():
    rng = np.random.default_rng(12)
    points = np.concatenate([rng.normal(size=(2000, 4)), np.ones((1000, 4))])
    query = rng.normal(size=4)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_points=8).nearest_first(query))
    )
    assert sorted(indices) == list(range(3000)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(np.linalg.norm(points[indices] - query, axis=1))


def test_recall_stays_high_with_many_cells(spark):
    rng = np.random.default_rng(13)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(4000, 48)) + rng.normal(size=(20, 48)).repeat(200, 0)
            ).tolist()
        )
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), cell_rows=300, sample_rows=1000
    )
    assert (
        recall(
            neighbours_df,
            make_df(
                spark,
                NEIGHBOUR_SCHEMA,
                find_neighbours_by_brute_force(vectors, range(0, 4000, 50)),
            ),
        )
        >= 0.98
    )
    for row in neighbours_df.collect():
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


@pytest.mark.usefixtures("as_if_huge")
def test_full_confidence_is_exact_with_duplicates_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(14)
    vectors = dict(
        enumerate(
            [
                *[[1.0, 2.0, 3.0]] * 150,
                *rng.integers(1, 6, (300, 3)).astype(float).tolist(),
            ]
        )
    )
    vectors |= {500: [1.0, 1.0], 501: [2.0, 1.0], 510: [7.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, -math.inf, 3.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, vectors[0]),
        *((-10 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), confidence=1, cell_rows=40
    )
    assert to_multiset(neighbours_df) == to_multiset(
        find_neighbours_by_brute_force(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0]
        )
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_df(spark, VECTOR_SCHEMA, []),
            make_df(spark, VECTOR_SCHEMA, [(1, [1.0])]),
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, medium_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_tables, "embeddings")
    }
    expected = find_neighbours_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    neighbours_df = embedding_neighbours(spark, medium_tables)
    assert (
        neighbours_df.count() == len(expected)
        and recall(neighbours_df, make_df(spark, NEIGHBOUR_SCHEMA, expected)) >= 0.95
    )
