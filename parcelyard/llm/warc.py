"""Read and write WARC 1.1 records (ISO 28500), and convert ARC records to WARC."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from parcelyard.llm.arc import VERSION_BLOCK, ArcRecord

HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_MEDIA_TYPE = re.compile(r"[\w.+-]+/[ -~]+", re.ASCII)
_IP_ADDRESS = re.compile(r"(?!0\.0\.0\.0)[0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+")


@dataclass(frozen=True)
class WarcRecord:
    """WARC header fields plus the content block, split into HTTP headers (if any) and payload."""

    fields: dict[str, str]
    head: bytes
    payload: bytes

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a ``revisit`` record that omits the payload and refers to the given response for it."""
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.fields | fields, self.head, b"")

    def to_bytes(self) -> bytes:
        block = self.head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": sha1(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def sha1(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def from_arc(record: ArcRecord, file: str) -> WarcRecord:
    """Convert an ARC record to a ``warcinfo`` (version block), ``response`` (HTTP) or ``resource`` record.

    The record ID is derived from the file, record number, URL and date, so it is stable across reruns.
    """
    url = quote(record.url, safe=string.punctuation, errors="surrogateescape")
    date = record.date.isoformat().replace("+00:00", "Z")
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{record.number} {url} {date}")
    fields = {"WARC-Record-ID": f"<{record_id.urn}>", "WARC-Date": date}
    if record.truncated:
        fields["WARC-Truncated"] = "unspecified"
    if url.startswith(VERSION_BLOCK):
        version = b" ".join(record.content.partition(b"\n")[0].split())
        info = b"format: WARC File Format 1.1\r\nsource: %b\r\narc-version: %b\r\n" % (
            url.encode(),
            version,
        )
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return WarcRecord(fields, b"", info)
    if url.lower().startswith(("http:", "https:")) and record.content.startswith(
        b"HTTP/"
    ):
        warc_type = "response"
        content_type = HTTP_RESPONSE
    else:
        mime_match = _MEDIA_TYPE.fullmatch(record.content_type)
        warc_type = "resource"
        content_type = record.content_type if mime_match else "application/octet-stream"
    head, payload = _split_http_block(record.content, content_type)
    fields |= {
        "WARC-Type": warc_type,
        "WARC-Target-URI": url,
        "Content-Type": content_type,
    }
    if _IP_ADDRESS.fullmatch(record.ip):
        fields["WARC-IP-Address"] = record.ip
    return WarcRecord(fields | {"WARC-Payload-Digest": sha1(payload)}, head, payload)


def read_records(stream: BinaryIO, file: str) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on a length or SHA-1 digest mismatch."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file}: expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name] = value.strip()
        length = int(fields["Content-Length"])
        digest = fields.get("WARC-Block-Digest", "")
        block = stream.read(length)
        if len(block) < length or (
            digest.startswith("sha1:") and digest != sha1(block)
        ):
            raise ValueError(
                f"{file}: record {fields.get('WARC-Record-ID')} is damaged"
            )
        yield WarcRecord(
            fields, *_split_http_block(block, fields.get("Content-Type", ""))
        )


def _split_http_block(block: bytes, content_type: str) -> tuple[bytes, bytes]:
    if not content_type.startswith("application/http"):
        return b"", block
    blank_line = _END_OF_HEAD.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]
