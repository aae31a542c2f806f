"""Approximate nearest neighbour search using low-dimensional Gaussian random projections.

The ratio of squared projected distance to squared true distance follows a chi-square distribution. The
search therefore scans a kd-tree in order of projected distance, computes each point's true distance,
and stops once a chi-square test shows that any nearer point would very likely have been seen already
(Sun, Wang, Qin, Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index", 2014).

The top levels of the tree partition the points into cells, and each cell's task builds its subtree. A query
searches its own cell first. The resulting distance bound determines which other cells must be probed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from parcelyard.llm.kd_tree import KdTree, KdPartitioner, l2_norms
from parcelyard.llm.tasks import to_list_array, lengths_to_offsets, shared
from parcelyard.operators.groups import top_n_per_group
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.scratch import keeping_only_result, staged

_RESULT_SCHEMA = "row bigint, query_id bigint, vec_id bigint, score double"
_CELL_KEYS = ["size", "cell"]
_PART_KEYS = [*_CELL_KEYS, "part"]
_SAMPLE_PER_CELL = 16
_QUERIES_PER_TASK = 4096
_INITIAL_BATCH_SIZE = 32


@keeping_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.99,
    dimensions: int = 16,
    cell_rows: int = 1 << 14,
    sample_rows: int = 1 << 16,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top k matches, by exact Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id, ties go to the smaller
    id, and all candidates are returned if there are fewer than k. Each true neighbour is found with a
    probability of at least ``confidence``; at 1 the search is exact.

    Rows are skipped if the id is null, or if the vector is null, empty, zero or has a null or non-finite
    component. Only vectors of equal length are compared. Duplicate rows count once.

    The partitioner is fitted on at most ``sample_rows`` points, but every row is indexed. A skewed cell with
    more than ``cell_rows`` rows, for example from copies of one vector, is split and searched in parts.
    """
    spark = vectors.sparkSession
    search = _KnnSearch(k, math.sqrt(chi_square_quantile(confidence, dimensions)))
    points = _project_rows(vectors, dimensions)
    queries = _project_rows(
        queries.select("vec_id", "embedding").distinct(), dimensions
    )
    partitioner = shared(
        spark, _fit_partitioner(points, dimensions, cell_rows, sample_rows)
    )
    cell_id = arrow_udf(
        lambda points: pa.array(partitioner.value.boxes_of(_to_matrix(points))),
        "bigint",
    )("point")
    find_nearby_cells = arrow_udf(
        lambda *query: search.cells_in_reach(partitioner.value, *query), "array<bigint>"
    )

    points, queries = points.withColumn("cell", cell_id), queries.withColumn(
        "home", cell_id
    )
    cells = broadcast_if_small(
        staged(
            points.groupBy(*_CELL_KEYS).agg(
                ceil(F.count("*") / cell_rows).alias("parts")
            )
        )
    )
    points = points.join(cells, _CELL_KEYS).withColumn("part", pmod("lot", "parts"))

    def probe_cells(cell_queries: DataFrame) -> DataFrame:
        probes = cell_queries.join(cells, _CELL_KEYS).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        return _search_parts(points, staged(probes), search)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(candidates, ["row"], ["score", "vec_id"], k, "rank")

    local_matches = staged(
        select_top_k(
            probe_cells(
                queries.withColumns({"cell": col("home"), "bound": lit(math.inf)})
            )
        )
    )
    bounds = local_matches.where(col("rank") == k).select(
        "row", col("score").alias("bound")
    )
    queries = join_null_safe(queries, broadcast_if_small(bounds), ["row"]).fillna(
        math.inf, "bound"
    )
    cross_cell_queries = queries.withColumn(
        "cell", explode(array_remove(find_nearby_cells("point", "bound"), col("home")))
    )
    return select_top_k(
        probe_cells(cross_cell_queries).unionByName(local_matches.drop("rank"))
    ).select("query_id", "rank", "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if ``exact`` is empty."""
    missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact.count(), 1)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``. The degrees of freedom must be even."""
    if degrees_of_freedom < 2 or degrees_of_freedom % 2:
        raise ValueError("The number of dimensions must be even.")
    if probability >= 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees_of_freedom // 2)
        )
        low, high = (
            (low, 2 * half_mid)
            if 1 - tail_prob >= probability
            else (2 * half_mid, high)
        )
    return high


def _project_rows(df: DataFrame, dimensions: int) -> DataFrame:
    """Return the valid rows, staged with a projected ``point``, a ``row`` id and the content hash ``lot``."""
    df = df.select(
        col("vec_id").cast("bigint").alias("vec_id"), col("embedding").alias("vector")
    ).dropna()
    derived_cols = {
        "point": arrow_udf(
            lambda vectors: _project(vectors, dimensions), "array<double>"
        )("vector"),
        "size": F.size("vector"),
        "lot": xxhash64("vec_id", "vector"),
        "row": monotonically_increasing_id(),
    }
    return staged(df.withColumns(derived_cols)).where(F.size("point") > 0)


def _fit_partitioner(
    points: DataFrame, dimensions: int, cell_rows: int, sample_rows: int
) -> KdPartitioner:
    count = points.count()
    # Target a cell size well under the limit, because sample medians only approximately halve the points.
    depth = min(
        3 * count // (2 * cell_rows), sample_rows // (2 * _SAMPLE_PER_CELL)
    ).bit_length()
    sampled_points = (
        points.where(pmod("lot", lit(count // sample_rows + 1)) == 0)
        .orderBy("lot")
        .limit(sample_rows)
    )
    sample = sampled_points.select("point").toArrow()["point"].combine_chunks()
    return KdPartitioner(sample.flatten().to_numpy().reshape(-1, dimensions), depth)


def _search_parts(
    points: DataFrame, probes: DataFrame, search: _KnnSearch
) -> DataFrame:
    """Search each part of a cell with the queries routed to it, split into blocks of bounded size."""
    blocks = probes.groupBy(*_PART_KEYS).agg(
        ceil(F.count("*") / _QUERIES_PER_TASK).alias("blocks")
    )
    blocks = broadcast_if_small(staged(blocks))
    probes = probes.join(blocks, _PART_KEYS).withColumn(
        "block", pmod(xxhash64("row"), "blocks")
    )
    points = points.join(blocks, _PART_KEYS).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )

    def group_by_task(df: DataFrame, *columns: str):
        return df.select(
            concat_ws("/", *_PART_KEYS, "block").alias("task"), *columns
        ).groupBy("task")

    common_cols = ("vec_id", "vector", "point")
    tasks = group_by_task(points, *common_cols, "lot").cogroup(
        group_by_task(probes, *common_cols, "row", "bound")
    )
    return tasks.applyInArrow(
        lambda points, probes: search.part(points, probes), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _KnnSearch:
    """k-NN search that stops once projected distance exceeds ``stretch`` times the current k-th true distance."""

    k: int
    stretch: float

    def reach(self, point: np.ndarray, bound: float) -> float:
        """Return the projected search radius around ``point`` for vectors within true distance ``bound``."""
        # Add a tolerance because projections of equal vectors can differ by floating-point rounding.
        return (
            math.inf
            if math.isinf(self.stretch)
            else self.stretch * bound + 1e-9 * np.abs(point).max()
        )

    def cells_in_reach(
        self, partitioner: KdPartitioner, points: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        cells = [
            np.flatnonzero(partitioner.distances(point) <= self.reach(point, bound))
            for point, bound in zip(_to_matrix(points), bounds.to_numpy())
        ]
        return pa.array(cells, pa.list_(pa.int64()))

    def part(self, points: pa.Table, probes: pa.Table) -> pa.Table:
        points = points.take(np.unique(points["lot"].to_numpy(), return_index=True)[1])
        ids = points["vec_id"].to_numpy()
        vectors = _to_matrix(points["vector"])
        tree = KdTree(_to_matrix(points["point"]))
        results = []
        for probe in probes.to_pylist():
            point = np.array(probe["point"])
            vector = np.array(probe["vector"], float)
            bound = probe["bound"]
            best_ids, scores = ids[:0], np.empty(0)
            for batch, projected_distances in _growing_batches(
                tree.nearest_first(point)
            ):
                if projected_distances[0] > self.reach(point, bound):
                    break
                distances = l2_norms(vectors[batch] - vector)
                is_candidate = (distances <= bound) & (ids[batch] != probe["vec_id"])
                best_ids, scores = np.concatenate(
                    [best_ids, ids[batch[is_candidate]]]
                ), np.concatenate([scores, distances[is_candidate]])
                top_k = np.lexsort((best_ids, scores))[: self.k]
                best_ids, scores = best_ids[top_k], scores[top_k]
                bound = scores[-1] if len(best_ids) == self.k else bound
            results += [
                (probe["row"], probe["vec_id"], *hit)
                for hit in zip(best_ids.tolist(), scores.tolist())
            ]
        columns = np.array(
            results,
            [("row", "i8"), ("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")],
        )
        return pa.table({name: columns[name] for name in columns.dtype.names})


def _growing_batches(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split chunks into batches so the stopping test runs whenever the number of points seen grows by about 50%."""
    num_seen = 0
    for indices, distances in chunks:
        while size := min(len(indices), _INITIAL_BATCH_SIZE + num_seen // 2):
            yield indices[:size], distances[:size]
            indices = indices[size:]
            distances = distances[size:]
            num_seen = num_seen + size


def _project(vectors: pa.Array, dimensions: int) -> pa.Array:
    """Return each vector's random projection, or an empty list if it is invalid. Null components are read as NaN."""
    sizes = vectors.value_lengths().to_numpy()
    points = np.empty((len(vectors), dimensions))
    valid_mask = np.zeros(len(vectors), bool)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = _to_matrix(vectors.take(rows))
        valid_mask[rows] = is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(
            axis=1
        )
        points[rows[is_valid]] = matrix[is_valid] @ np.random.RandomState(
            size
        ).standard_normal((size, dimensions))
    return to_list_array(
        lengths_to_offsets(valid_mask * dimensions), points[valid_mask].ravel()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
