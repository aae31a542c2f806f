"""Near-duplicate document detection using circulant MinHash and exact Jaccard similarity.

1. Exact duplicates are collapsed into one node, so the number of copies does not affect the search.
2. Nodes with a matching signature band share an LSH bucket. Each member is compared with the bucket's
   first node on their full shingle sets, and the resulting edges form connected components.
3. A bucket whose other members still span several components may contain more edges. It may also be
   huge when dissimilar documents share a passage, so its members are not compared pairwise. They are
   rebucketed by their rarest shingles, which loses no edges (prefix and position filters: Xiao, Wang,
   Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
4. In each prefix bucket, a few pivots are compared with the members of other components and then
   removed. This repeats, with more pivots each iteration, until no bucket spans two components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from parcelyard.llm.corpus import (
    listed,
    per_text,
    valid_utf8_text,
    row_key,
    unused_column_name,
)
from parcelyard.llm.minhash import (
    SKETCH_SCHEMA,
    CirculantMinHash,
    shingle_hashes,
    shingle_set,
)
from parcelyard.llm.tasks import (
    SMALL_SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    shared,
)
from parcelyard.operators.components import connected_components
from parcelyard.operators.joins import join_null_safe, broadcast_if_small, join_lookup
from parcelyard.scratch import keeping_only_result, staged

_FIRST_PIVOTS, _PIVOT_GROWTH = 4, 16


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is ``kept``.
    A text without words matches nothing. Duplicate rows each get the same result. A document with a null
    id is matched normally, but supplies the component id and is kept only if all ids in its component are null.
    """
    groups = _find_duplicate_groups(docs, percent, minhash)
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, deduplicated by id and text."""
    key_counts = (
        _find_duplicate_groups(docs, percent, minhash).groupBy("key", "kept").count()
    )
    duplicate_keys = staged(key_counts.where(~col("kept") | (col("count") > 1)))
    key_col = unused_column_name(docs, "key")
    exact_duplicates = listed(docs, duplicate_keys.where("kept")).withColumn(
        key_col, row_key()
    )
    return listed(docs, duplicate_keys, "left_anti").union(
        exact_duplicates.dropDuplicates([key_col]).drop(key_col)
    )


@keeping_only_result
def _find_duplicate_groups(
    docs: DataFrame, percent: int, minhash: CirculantMinHash
) -> DataFrame:
    hasher = shared(docs.sparkSession, minhash)
    sketch = per_text(
        lambda texts: hasher.value.sketch(texts),
        SKETCH_SCHEMA,
        slice_bytes=SMALL_SLICE_BYTES,
    )
    sketches = staged(
        docs.select(row_key(), sketch.alias("sketch")).select("key", "sketch.*")
    )
    nodes = staged(
        sketches.where(col("n_shingles") > 0)
        .groupBy("key.digest")
        .agg(F.min("key.doc_id").alias("doc_id"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _band_buckets(nodes)
    candidates = join_null_safe(
        nodes, broadcast_if_small(members.select("node")), ["node"], "left_semi"
    )
    candidates = staged(
        candidates.select(struct("doc_id", "digest").alias("key"), "node")
    )
    texts = join_lookup(
        docs.select(row_key(), valid_utf8_text()), candidates, "key", "inner"
    )
    edge_finder = _EdgeFinder(
        staged(texts.select("node", "text").distinct()), percent, minhash.width
    )

    node_components = _with_component(nodes, edge_finder.components(members))
    component_ids = node_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    digest_components = join_null_safe(
        node_components, component_ids, ["component"]
    ).select("digest", "component_id")
    joined = join_null_safe(
        sketches.withColumn("digest", col("key.digest")), digest_components, ["digest"]
    )
    component_id = coalesce("component_id", "key.doc_id")
    is_canonical = component_id.eqNullSafe(col("key.doc_id"))
    return joined.select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _band_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, pivot`` for the members of every LSH bucket with more than one node."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    buckets = staged(buckets.where(col("members") > 1).drop("members"))
    return staged(join_lookup(members, buckets, "bucket", "inner"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it has no edges."""
    return join_lookup(df, components, "node").withColumn(
        "component", coalesce("component", "node")
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds similarity edges among ``texts``, the ``(node, text)`` rows of all nodes that share a band."""

    texts: DataFrame
    percent: int
    width: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for every node with at least one edge."""
        members = members.where(col("node") != col("pivot"))
        components = staged(connected_components(self._verified(members)))
        members = _with_component(members, components)
        buckets = members.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("mixed")
        )
        members = self._prefix_buckets(
            staged(
                join_null_safe(members, buckets.where("mixed"), ["bucket"], "left_semi")
            )
        )
        num_pivots = _FIRST_PIVOTS
        while not (
            members := staged(
                self._undecided(_with_component(members, components), num_pivots)
            )
        ).isEmpty():
            edges = staged(self._verified(self._pivot_pairs(members)))
            if not edges.isEmpty():
                components = staged(connected_components(edges.union(components)))
            members = members.where(~col("is_pivot")).select(
                "bucket", "node", "size", "rest"
            )
            num_pivots *= _PIVOT_GROWTH
        return components

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(pivot, node)`` pairs whose exact Jaccard similarity meets the threshold, as ``(a, b)``."""
        # Shuffle only the texts these pairs need, and never broadcast the texts themselves.
        pairs = broadcast_if_small(staged(pairs.select("pivot", "node").distinct()))
        pivots = self.texts.toDF("pivot", "pivot_text").join(
            pairs, "pivot", "left_semi"
        )
        pairs = self.texts.join(pairs, "node").join(pivots, "pivot")
        meets_threshold = partial(_meets_jaccard_threshold, self.percent, self.width)
        is_similar = arrow_udf(
            lambda pivots, others: meets_threshold(pivots, others), "boolean"
        )
        text_cols = (col(name).cast("binary") for name in ("pivot_text", "text"))
        return pairs.where(is_similar(*text_cols)).select(
            col("pivot").alias("a"), col("node").alias("b")
        )

    def _prefix_buckets(self, members: DataFrame) -> DataFrame:
        """Assign each node a ``bucket`` per prefix shingle: one that could be the rarest it shares with a match.

        ``size`` is the node's shingle count; ``rest`` is the suffix length from this shingle to the most frequent.
        """
        texts = self.texts.join(
            broadcast_if_small(members.select("node")), "node", "left_semi"
        )
        hashes = per_text(
            partial(_hash_lists, self.width),
            "array<bigint>",
            slice_bytes=SMALL_SLICE_BYTES,
        )
        shingle_sets = staged(texts.select("node", hashes.alias("set")))
        shingles = shingle_sets.select(
            "node", size("set").cast("bigint").alias("size"), "set"
        )
        shingles = shingles.select("node", "size", explode("set").alias("bucket"))
        shared_shingles = staged(
            shingles.groupBy("bucket").count().where(col("count") > 1)
        )
        suffix_len = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "bucket")
        )
        ranked = join_lookup(shingles, shared_shingles, "bucket", "inner").withColumn(
            "rest", suffix_len.cast("bigint")
        )
        return staged(
            ranked.where(100 * col("rest") >= self.percent * col("size")).drop("count")
        )

    def _undecided(self, members: DataFrame, pivots: int) -> DataFrame:
        """Return the members that could still merge two components, flagging the next pivots with ``is_pivot``.

        A bucket's pivots are its top member by ``rest / size``, plus about ``pivots`` outside its largest component.
        """
        pivot_priority = struct((col("rest") / col("size")).alias("share"), "node")
        component_stats = members.groupBy("bucket", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            F.max(pivot_priority).alias("typical"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("size").alias("least_size"),
            F.max("typical")["node"].alias("typical"),
        )
        members = join_null_safe(
            members, bucket_stats.where(col("outsiders") > 0), ["bucket"], "inner"
        )
        hash_fraction = pmod(xxhash64("node"), lit(1 << 40)) / (1 << 40)
        is_sampled = (col("component") != col("largest")) & (
            hash_fraction * col("outsiders") < pivots
        )
        candidates = members.where(self._within_reach(col("rest"), col("least_size")))
        is_pivot = is_sampled | (col("node") == col("typical"))
        return candidates.select(
            "bucket", "node", "size", "rest", "component", is_pivot.alias("is_pivot")
        )

    def _pivot_pairs(self, members: DataFrame) -> DataFrame:
        member_struct = struct("node", "size", "rest", "component")
        pivots = members.where("is_pivot").select(
            "bucket", member_struct.alias("other")
        )
        pairs = members.join(broadcast_if_small(pivots), "bucket").where(
            (col("component") != col("other.component"))
            & self._within_reach(least("rest", "other.rest"), col("other.size"))
            & (~col("is_pivot") | (col("node") > col("other.node")))
        )
        return pairs.select(col("other.node").alias("pivot"), "node")

    def _within_reach(self, overlap: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (col("size") + other_size - overlap)


def _meets_jaccard_threshold(
    percent: int, width: int, pivots: pa.Array, others: pa.Array
) -> pa.Array:
    get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))
    results = []
    for pivot, other in zip(pivots, others):
        a = get_shingles(pivot.as_py())
        b = get_shingles(other.as_py())
        overlap = len(a & b)
        results.append(100 * overlap >= percent * (len(a) + len(b) - overlap))
    return pa.array(results, pa.bool_())


def _hash_lists(width: int, texts: pa.Array) -> pa.Array:
    shingle_sets = shingle_hashes(texts, width)
    return to_list_array(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets).view(np.int64),
    )
