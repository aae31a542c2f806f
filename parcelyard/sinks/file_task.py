"""Executor-side file I/O: writing lines to named files and reading Parquet footers."""

from __future__ import annotations

import itertools
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 << 20


def open_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow URIs differ only in the S3 scheme name.
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(uri, safe=":/@%")))


@contextmanager
def new_file(filesystem: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so executor loss never leaves a partial target."""
    folder = posixpath.dirname(target)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target)


def store_lines(
    root_uri: str, header: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write ``(path, line)`` rows, already grouped by path, and yield the written paths.

    A row with a null path continues the previous file. An optional ``header`` column overrides the
    shared header per file. Task retries are idempotent.
    """
    filesystem, root = open_uri(root_uri)
    written_paths = []
    for (path, file_header), chunks in itertools.groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[:2]
    ):
        with new_file(filesystem, posixpath.join(root, path)) as stream:
            stream.write(file_header.encode() or header)
            for *_, text in chunks:
                stream.write(text)
        written_paths.append(path)
    yield pa.record_batch({"path": pa.array(written_paths, pa.string())})


def join_pieces(
    pieces_uri: str, root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's ``header`` and part files (``pieces``) into a single file at its ``path``."""
    (source_fs, parts_root), (target_fs, target_root) = open_uri(pieces_uri), open_uri(
        root_uri
    )
    for batch in batches:
        for file in batch.to_pylist():
            with new_file(
                target_fs, posixpath.join(target_root, file["path"])
            ) as stream:
                stream.write(file["header"].encode())
                for part_path in file["pieces"]:
                    with source_fs.open_input_stream(
                        posixpath.join(parts_root, part_path), compression=None
                    ) as part:
                        shutil.copyfileobj(part, stream, _COPY_BUFFER_BYTES)
        yield batch.select(["path"])


def describe_parquet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the schema string (``layout``) and row count (``data_rows``) from the footer of each ``uri``."""
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = open_uri(uri)
        footer = pq.read_metadata(path, filesystem=filesystem)
        schema_repr = repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in footer.schema
            ]
        )
        yield pa.record_batch(
            {"uri": [uri], "layout": [schema_repr], "data_rows": [footer.num_rows]}
        )


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.Buffer]]:
    """Yield the path, per-file header (if any) and concatenated lines of consecutive rows with the same path."""
    current_file = None
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        offsets = [0, *runs.run_ends.to_pylist()]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["line"]),
            pa.scalar("", batch["line"].type),
        )
        for path, start, text in zip(runs.values.to_pylist(), offsets, chunks):
            if path is not None:
                current_file = path, (
                    batch["header"][start].as_py()
                    if "header" in batch.schema.names
                    else ""
                )
            yield *current_file, text.as_buffer()
