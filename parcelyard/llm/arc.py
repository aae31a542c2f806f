"""Reader for the legacy ARC web archive format, versions 1 and 2 (Burner and Kahle, 1996)."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

# Old crawlers left spaces in URLs and content types, so parsing anchors on the date and the end of the line.
_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*?)"
)
_HEADER_SUFFIX = r" (?P<length>\d{1,15})\s*"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX, re.ASCII),
    # Version 2 adds the result code, checksum, location, offset and file name.
    2: re.compile(
        _HEADER_PREFIX + r" (?:\d+|-) \S+ \S.*? (?:\d+|-) \S+" + _HEADER_SUFFIX,
        re.ASCII,
    ),
}
VERSION_BLOCK = "filedesc:"
_MAX_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    number: int
    url: str
    ip: str
    date: datetime
    content_type: str
    content: bytes
    truncated: bool


class ArcReader:
    """Iterate over an uncompressed ARC stream, holding one record in memory at a time.

    Content is read by its declared length, so it may safely contain header-like lines. Each version block
    sets the format of the headers that follow, so concatenated files can mix versions.

    Corruption is tolerated and counted in ``damaged``: malformed lines are skipped until the next valid
    header, truncated records are flagged, and a decompression error ends iteration.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.damaged = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.damaged += 1

    def _records(self) -> Iterator[ArcRecord]:
        version, record_index, is_resyncing = 1, 0, False
        while raw_line := self._stream.readline(_MAX_HEADER_BYTES):
            if raw_line.isspace():
                continue
            line = raw_line.decode(errors="surrogateescape")
            is_version_block = line.startswith(VERSION_BLOCK)
            # A version block's header precedes its version number, so try both formats.
            candidate_versions = (2, 1) if is_version_block else (version,)
            header = next(
                filter(
                    None,
                    (HEADER_PATTERNS[v].fullmatch(line) for v in candidate_versions),
                ),
                None,
            )
            date = header and _parse_date(header["date"])
            self.damaged += not date and not is_resyncing
            if is_resyncing := not date:
                continue
            content = self._read(int(header["length"]))
            if is_version_block:
                version = 2 if content.startswith(b"2 ") else 1
            truncated = len(content) < int(header["length"])
            self.damaged += truncated
            yield ArcRecord(
                record_index,
                header["url"],
                header["ip"],
                date,
                header["type"],
                content,
                truncated,
            )
            record_index += 1

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_date(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
