"""Similarity join that finds strings within edit distance 2 without comparing all pairs.

If a string is split into three segments, two edits leave at least one segment intact, at nearly the
same position in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore
only compared within buckets keyed by a shared segment. If a bucket is oversized, for example when
thousands of buyers use one forwarder's address, the shared segment is removed from all its strings.
This preserves their edit distance, so the remainder can be split recursively until the bucket is
small enough or the strings are too short to split. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from parcelyard.operators.joins import broadcast_if_small
from parcelyard.scratch import staged

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# Buckets with more targets than this are split again to bound the comparisons per probe.
MAX_TARGETS_PER_BUCKET = 32


def near_pairs(
    probes: DataFrame,
    targets: DataFrame | None = None,
    bucket_targets: int = MAX_TARGETS_PER_BUCKET,
) -> DataFrame:
    """Return distinct ``(probe_id, target_id)`` pairs in the same block and within edit distance 2.

    Both inputs have the columns ``id``, ``block`` and ``text``. If ``targets`` is omitted, the probes
    are self-joined and each pair is returned in both orders. The result may include a few false
    positives, so callers must verify the actual distance. Deduplicate the strings in each block
    first, since duplicates all match each other.
    """
    if targets is not None:
        return _search_buckets(
            _bucket_by_length(probes, targets, -MAX_EDITS), bucket_targets
        ).distinct()
    # In a self-join, each string only needs to probe strings of equal or shorter length.
    pairs = _search_buckets(_bucket_by_length(probes, probes, 0), bucket_targets)
    reversed_pair = struct(
        col("target_id").alias("probe_id"), col("probe_id").alias("target_id")
    )
    return pairs.select(
        inline(array(struct("probe_id", "target_id"), reversed_pair))
    ).distinct()


def _search_buckets(entries: DataFrame, bucket_targets: int) -> DataFrame:
    entries = _split_buckets(entries)
    splittable_targets = entries.where(
        ~col("is_probe") & (length("text") >= NUM_SEGMENTS)
    )
    bucket_sizes = splittable_targets.groupBy("bucket").count()
    oversized_buckets = staged(
        bucket_sizes.where(col("count") > bucket_targets).select("bucket")
    )
    if oversized_buckets.isEmpty():
        return _match_within_buckets(entries)
    oversized_buckets = broadcast_if_small(oversized_buckets)
    sub_bucket_pairs = _search_buckets(
        staged(entries.join(oversized_buckets, "bucket", "left_semi")), bucket_targets
    )
    return _match_within_buckets(
        entries.join(oversized_buckets, "bucket", "left_anti")
    ).union(sub_bucket_pairs)


def _bucket_by_length(
    probes: DataFrame, targets: DataFrame, min_length_diff: int
) -> DataFrame:
    """Bucket by block and target length. ``surplus`` is the string's length minus the target length."""
    length_diffs = lit(list(range(min_length_diff, MAX_EDITS + 1)))
    entries = probes.withColumns(
        {"is_probe": lit(True), "surplus": explode(length_diffs)}
    )
    entries = entries.unionByName(
        targets.withColumns({"is_probe": lit(False), "surplus": lit(0)})
    )
    target_length = length("text") - col("surplus")
    return entries.where(target_length >= 0).select(
        "id",
        "is_probe",
        "surplus",
        "text",
        xxhash64("block", target_length).alias("bucket"),
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per segment, and remove that segment from its text."""
    segment_positions = [
        struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
        for segment in range(NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
    ]
    text, segment, shift, length_diff = map(col, ("text", "piece", "shift", "surplus"))
    # At least one intact segment has no more edits on either side than it has segments on that side.
    is_valid_shift = when(
        col("is_probe"), F.abs(length_diff - shift) <= MAX_EDITS - segment
    ).otherwise(shift == 0)
    target_length = length(text) - length_diff
    start = (target_length * segment / NUM_SEGMENTS).cast("int") + shift
    end = (target_length * (segment + 1) / NUM_SEGMENTS).cast("int") + shift
    return (
        entries.select("*", inline(array(*segment_positions)))
        .where(is_valid_shift & (start >= 0) & (end <= length(text)))
        .select(
            "id",
            "is_probe",
            "surplus",
            concat(left(text, start), substr(text, end + 1)).alias("text"),
            xxhash64("bucket", segment, substr(text, start + 1, end - start)).alias(
                "bucket"
            ),
        )
    )


def _match_within_buckets(entries: DataFrame) -> DataFrame:
    probes, targets = (
        entries.where(col("is_probe") == (side == "probe"))
        .select("bucket", "id", "text")
        .toDF("bucket", f"{side}_id", f"{side}_text")
        for side in ("probe", "target")
    )
    within_max_edits = levenshtein("probe_text", "target_text", MAX_EDITS) >= 0
    ids_differ = col("probe_id") != col("target_id")
    return (
        probes.join(targets, "bucket")
        .where(ids_differ & within_max_edits)
        .select("probe_id", "target_id")
    )
