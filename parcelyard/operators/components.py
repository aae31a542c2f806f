"""Group rows that are transitively linked by shared keys.

Implements connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each iteration ranks the nodes by a newly seeded hash and merges
every node into its minimum-rank neighbour, or into a node of even lower rank that a task can reach
within its partition of the edges. The graph shrinks by a constant factor per iteration regardless of
topology, and fully contracted components drop out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from parcelyard.operators.component_task import offer_targets
from parcelyard.operators.groups import rows_per_task
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.scratch import staged


def link_rows(df: DataFrame, first_key: str, second_key: str) -> DataFrame:
    """Replace the two key columns with a ``component`` ID shared by all transitively linked rows.

    Each key value is one node, identified by its minimum ``row_id``, and each row is an edge between
    its two keys. A hot key therefore costs one aggregation rather than a pairwise self-join.
    Null keys do not link rows.
    """
    edges = df
    for key, endpoint in ((first_key, "a"), (second_key, "b")):
        nodes = (
            df.where(col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("row_id").alias(endpoint))
        )
        edges = join_null_safe(edges, nodes, [key]).drop(key)
    edges = staged(edges)
    initial_components = edges.withColumn(
        "component", coalesce("a", "b", "row_id")
    ).drop("a", "b")
    return _remap_nodes(initial_components, "component", connected_components(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by the bigint edges ``(a, b)``.

    Each component is identified by one of its own nodes.
    """
    mappings = []
    edges = staged(_distinct_edges(edges))
    while num_edges := edges.count():
        # Larger partitions let each task contract more of the graph per iteration.
        num_partitions = math.ceil(num_edges / rows_per_task(edges.sparkSession))
        mapping = staged(
            _merge_targets(edges.coalesce(num_partitions), seed=len(mappings))
        )
        mappings.append(mapping)
        edges = staged(
            _distinct_edges(
                _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
            )
        )
    if not mappings:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    # Compose the mappings in reverse order to keep every join as small as possible.
    components = mappings.pop()
    while mappings:
        components = _remap_nodes(mappings.pop(), "component", components)
    return components


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-rank node that any single task found it connected to."""
    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = ranked_edges.mapInArrow(
        offer_targets, "node bigint, offer bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("component"))


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined_df = join_null_safe(df, broadcast_if_small(targets), [column])
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")
