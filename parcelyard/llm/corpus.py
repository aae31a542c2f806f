"""Document table conventions and helpers shared by all corpus operators.

A document has a ``doc_id`` and a ``text``; null text is treated as empty. Neither has to be unique.
Other columns pass through unchanged, unless a result column of the same name overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from parcelyard.llm.tasks import SLICE_BYTES, release_memory, slices
from parcelyard.operators.joins import broadcast_if_small

FOLDS = 5


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a text for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def fold() -> Column:
    """Return the document's fold, 0 to 4, determined only by its ID."""
    return crc32(doc_id().cast("string")) % FOLDS


def row_key() -> Column:
    """Return a composite key that distinguishes documents even when their IDs are null or duplicated."""
    return struct(doc_id(), digest(text_or_empty()).alias("digest")).alias("key")


def listed(docs: DataFrame, keys_df: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep documents whose :func:`row_key` matches a ``key`` in ``keys_df``, or drop them with ``left_anti``."""
    key_col = unused_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(keys_df.select(col("key").alias(key_col))),
        row_key() == col(key_col),
        how,
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def per_text(
    function: Callable[[pa.Array], pa.Array],
    schema: str,
    text: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of about ``slice_bytes``, never splitting a text."""

    def apply_in_slices(texts):
        results = pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slices(texts, slice_bytes)]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_slices, schema)(
        valid_utf8_text() if text is None else text
    )


def with_row_index(
    df: DataFrame, key_col: str, hash_col: str, tiebreak_col: str, index_col: str
) -> DataFrame:
    """Add a zero-based row index per non-null key, ordered by the bigint ``hash_col`` and then ``tiebreak_col``.

    The hash's leading bits split each key into about as many buckets as there are shuffle partitions. Rows are
    numbered within their bucket and offset by the sizes of earlier buckets, so no task processes a whole key.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("cell", shiftright(hash_col, 64 - n_partitions.bit_length()))
    running_count = F.sum("count").over(Window.partitionBy(key_col).orderBy("cell"))
    offsets_df = (
        df.groupBy(key_col, "cell")
        .count()
        .select(key_col, "cell", (running_count - col("count")).alias(index_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col, "cell").orderBy(hash_col, tiebreak_col)
    )
    return (
        df.join(offsets_df, [key_col, "cell"])
        .withColumn(index_col, col(index_col) + row_number - 1)
        .drop("cell")
    )
