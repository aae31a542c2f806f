"""Convert folders of legacy ARC files to WARC, deduplicating response payloads.

The files are read twice to avoid shuffling payloads. The first pass collects each response's
digest, and Spark selects the original for each set of duplicate payloads. The second pass streams
each ARC file into its WARC file, merging in the sorted list of that file's revisits.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.filesystem import qualify_path
from parcelyard.llm import warc
from parcelyard.llm.arc import ArcReader
from parcelyard.llm.tasks import SLICE_BYTES
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.scratch import keeping_only_result, staged
from parcelyard.sinks.file_task import new_file, open_uri
from parcelyard.sinks.files import folder_uri

# Maps record columns to their WARC header fields.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
RECORD_SCHEMA = (
    f"file string, number bigint, {', '.join(f'{name} string' for name in FIELDS)}, "
    "http_head string, payload_bytes bigint, payload binary"
)
REPORT_SCHEMA = (
    "source string, target string, records bigint, revisits bigint, damaged bigint"
)

_NumberedRecords = Iterator[tuple[int, warc.WarcRecord]]

# The highest of zlib's fast compression levels.
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class Folder:
    """Streaming read and write access to a folder's files from Spark tasks."""

    uri: str

    @contextmanager
    def reading(self, name: str) -> Iterator[BinaryIO]:
        """Open a file for reading, decompressing it if it is gzipped."""
        filesystem, root = open_uri(self.uri)
        with filesystem.open_input_stream(
            posixpath.join(root, name), compression=None
        ) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(b"\x1f\x8b")
                else stream
            )

    def writing(self, name: str) -> AbstractContextManager[BinaryIO]:
        """Open a file for writing. It appears under its final name only once complete."""
        filesystem, root = open_uri(self.uri)
        return new_file(filesystem, posixpath.join(root, name))


@keeping_only_result
def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    first_by: Column | None = None,
    revisit_from: int = 1,
) -> DataFrame:
    """Convert every ``NAME.arc`` or ``NAME.arc.gz`` under ``source`` to ``NAME.warc.gz`` under ``target``.

    Responses that share a payload of at least ``revisit_from`` bytes are deduplicated. The one that
    sorts first by ``first_by``, an expression over :data:`RECORD_SCHEMA`, is kept and the others become
    revisit records. By default the earliest is kept. Nulls sort last, and ties are broken by file and
    record number. The payload is everything after the HTTP headers, as transmitted, and may be empty.
    Truncated responses are never deduplicated.

    Returns one :data:`REPORT_SCHEMA` row per file, or no rows if the folder has no archives. Damaged
    files are converted as far as :class:`ArcReader` can read them. Reruns write byte-identical output.
    """
    files_df = _list_files(spark, source, "arc")
    if (
        conflict := files_df.groupBy(regexp_replace("file", r"\.gz$", ""))
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"{conflict[0]} is there both packed and unpacked, and would be converted twice."
        )
    source_folder = Folder(folder_uri(spark, source))
    target_folder = Folder(folder_uri(spark, target))
    responses_df = _records(
        files_df, partial(_read_complete_responses, source_folder), with_payload=False
    )
    revisits_df = _find_revisits(
        responses_df.where(col("payload_bytes") >= revisit_from), first_by
    )
    plan_df = files_df.unionByName(revisits_df, allowMissingColumns=True)
    return (
        plan_df.repartition(max(files_df.count(), 1), "file")
        .sortWithinPartitions("file", asc_nulls_last("number"))
        .mapInArrow(
            partial(_convert_files, source_folder, target_folder), REPORT_SCHEMA
        )
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` into :data:`RECORD_SCHEMA` rows."""
    read_records = partial(_read_warc_records, Folder(folder_uri(spark, folder)))
    return _records(_list_files(spark, folder, "warc"), read_records, with_payload=True)


def http_header(name: str) -> Column:
    """Return the value of a record's first HTTP header with this name, or null."""
    return nullif(
        regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), lit("")
    )


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
    }
    files_df = spark.read.load(folder, "binaryFile", **options)
    relative_path = substr(
        "path", lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("file"))


def _records(
    files_df: DataFrame,
    read_records: Callable[[str], _NumberedRecords],
    with_payload: bool,
) -> DataFrame:
    """Load the numbered records from ``read_records(file)`` into a DataFrame, using one task per file."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for file in (name for batch in batches for name in batch["file"].to_pylist()):
            for number, record in read_records(file):
                payload = record.payload if with_payload else b""
                fields = map(record.fields.get, FIELDS.values())
                rows.append(
                    (
                        file,
                        number,
                        *fields,
                        record.head.decode("latin-1"),
                        len(record.payload),
                        payload,
                    )
                )
                buffered_bytes += len(record.head) + len(payload) + 500
                if buffered_bytes > SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _read_complete_responses(folder: Folder, file: str) -> _NumberedRecords:
    with folder.reading(file) as stream:
        for arc_record in ArcReader(stream):
            record = warc.from_arc(arc_record, file)
            if record.fields["WARC-Type"] == "response" and not arc_record.truncated:
                yield arc_record.number, record


def _read_warc_records(folder: Folder, file: str) -> _NumberedRecords:
    with folder.reading(file) as stream:
        yield from enumerate(warc.read_records(stream, file))


def _find_revisits(responses_df: DataFrame, first_by: Column | None) -> DataFrame:
    """Return ``(file, number, original)`` for each response that duplicates an earlier one's payload."""
    rank = col("date") if first_by is None else first_by
    sort_key = struct(
        rank.isNull().alias("unranked"), rank.alias("rank"), "file", "number"
    )
    responses_df = staged(
        responses_df.select(
            "payload_digest",
            sort_key.alias("place"),
            array("record_id", "url", "date").alias("names"),
        )
    )
    originals_df = responses_df.groupBy("payload_digest").agg(
        F.min("place").alias("first"),
        min_by("names", "place").alias("original"),
        count("*").alias("copies"),
    )
    originals_df = broadcast_if_small(staged(originals_df.where(col("copies") > 1)))
    duplicates_df = join_null_safe(
        responses_df, originals_df, ["payload_digest"], "inner"
    )
    return duplicates_df.where(col("place") != col("first")).select(
        "place.file", "place.number", "original"
    )


def _convert_files(
    source: Folder, target: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each file, given its sorted revisits followed by a sentinel row with a null ``number``."""
    plan_rows = (row for batch in batches for row in batch.to_pylist())
    for file, revisits in groupby(plan_rows, itemgetter("file")):
        target_name = re.sub(r"\.arc(\.gz)?\Z", ".warc.gz", file)
        report = {"source": file, "target": target_name, "records": 0, "revisits": 0}
        with source.reading(file) as stream, target.writing(target_name) as output:
            reader, revisit = ArcReader(stream), next(revisits)
            for arc_record in reader:
                record = warc.from_arc(arc_record, file)
                if arc_record.number == revisit["number"]:
                    record, revisit = record.as_revisit(*revisit["original"]), next(
                        revisits
                    )
                    report["revisits"] += 1
                # Write one gzip member per record so that an index can reference records by offset.
                output.write(gzip.compress(record.to_bytes(), _GZIP_LEVEL, mtime=0))
                report["records"] += 1
        yield pa.RecordBatch.from_pylist([report | {"damaged": reader.damaged}])
