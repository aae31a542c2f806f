"""Scratch space on shared cluster storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from parcelyard.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/parcelyard/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a folder that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    folder = TemporaryFolder(spark, scratch_path(spark, prefix))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def staged(rows: DataFrame) -> DataFrame:
    """Materialize rows in a scratch folder to truncate lineage and get accurate size statistics."""
    return _stage(rows)[0]


def apply_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, staging each result and deleting it once it is no longer needed."""
    previous_folder = None
    for step in steps:
        with ExitStack() as scope:
            rows, folder = _stage(_run_in_scope(scope, step, rows))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything staged in this scope on exit. Use for jobs that write their results elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def keeping_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to stage its result and delete its intermediate staged data."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as scope:
            return staged(_run_in_scope(scope, job, *args, **kwargs))

    return wrapper


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stage(rows: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = rows.sparkSession
    folder = scratch_folder(spark, "staged")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def _run_in_scope(
    scope: ExitStack, job: Callable[..., DataFrame], /, *args, **kwargs
) -> DataFrame:
    token = _scope.set(scope)
    try:
        return job(*args, **kwargs)
    finally:
        _scope.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="parcelyard-")
