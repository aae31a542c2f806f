"""Path utilities backed by the same Hadoop FileSystem that Spark uses."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, escaped so that Spark readers do not expand them again."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    return [
        escape_glob(path)
        for path in _java_array_to_list(
            spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
    ]


def escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def input_uris(df: DataFrame) -> list[str]:
    """Return a scan's input file URIs, including empty files, in the format used by ``_metadata``."""
    return [
        uri.replace(":///", ":/", 1)
        for uri in _java_array_to_list(df.sparkSession, df._jdf.inputFiles())
    ]


def _java_array_to_list(spark: SparkSession, java_array) -> list[str]:
    # Concatenate in the JVM, because fetching thousands of paths one by one over Py4J takes seconds.
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_flag(spark: SparkSession, path: str) -> bool:
    """Return whether the flag file is set. A missing or partially written file counts as unset."""
    filesystem, hadoop_path = _resolve(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).getLen() > 0
    )


def write_flag(spark: SparkSession, path: str, is_set: bool) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(b"1" if is_set else b"")
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary directory created by this object. The library never deletes any other directory.

    It is deleted on application exit at the latest. Raises ``FileExistsError`` if the path already exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._hadoop_path = _resolve(spark, path)
        if self._filesystem.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._hadoop_path)
        self._filesystem.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._hadoop_path)
        self._filesystem.delete(self._hadoop_path, True)
