"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py TABLES OUT

``TABLES`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the
previous stage's output, materialized as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from parcelyard.llm.corpus import read_table, unused_column_name
from parcelyard.llm.credentials import redact_secrets
from parcelyard.llm.decontamination import drop_contaminated
from parcelyard.llm.near_duplicates import drop_near_duplicates
from parcelyard.llm.packing import pack_pieces
from parcelyard.llm.queries import CONTEXT_TOKENS, toxicity_model, training_pieces
from parcelyard.scratch import apply_staged_steps
from parcelyard.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# With Spark's 64 MB default, every executor retains several buffers of that size during later stages.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8000000"


def _with_arrow_batch_size(step: Stage) -> Stage:
    """Wrap a stage to use small Arrow batches, unless the session already configures a batch size."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return step(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_size
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Drops nothing if there are no labels."""
    return toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


@_with_arrow_batch_size
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Blank texts are not deduplicated."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_size
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Drops nothing if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_size
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and credentials, adjusting ``n_chars`` by the change in text length. Keeps all rows."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_length_col = unused_column_name(docs, "before")
    masked = redact_secrets(docs.withColumn(original_length_col, length("text")))
    length_delta = zeroifnull(length("text") - col(original_length_col))
    return masked.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


@_with_arrow_batch_size
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence."""
    return pack_pieces(training_pieces(docs), CONTEXT_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. An empty table produces an empty result."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return apply_staged_steps(read_table(spark, sf_dir, "documents"), steps)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(arguments.out)
