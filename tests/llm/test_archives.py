import base64
import gzip
import hashlib
import zlib
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from parcelyard.llm.arc import ArcReader
from parcelyard.llm.archives import convert_archives, http_header, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"


def record(
    url: str,
    content: bytes,
    version: int = 1,
    date: str = "19990102030405",
    kind: str = "text/html",
):
    v2_fields = " 200 0123abcd - 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode("latin-1")
        + content
        + b"\n"
    )


def build_arc_file(version: int, *records: bytes) -> bytes:
    version_block = f"{version} 0 Some Crawler\nURL IP-address and so on\n\n".encode()
    return record(
        "filedesc://old.arc", version_block, version, kind="text/plain"
    ) + b"".join(records)


def run_arc_conversion(spark, tmp_path, files: dict[str, bytes], **options):
    source = tmp_path / "old crawl"
    target = tmp_path / "new crawl"
    source.mkdir(exist_ok=True)
    target.mkdir(exist_ok=True)
    for name, content in files.items():
        (source / name).parent.mkdir(exist_ok=True)
        (source / name).write_bytes(content)
    report = convert_archives(spark, str(source), str(target), **options).collect()
    return sorted(map(tuple, report)), sorted(read_warc(spark, str(target)).collect())


def test_reader_parses_headers_in_mixed_version_file():
    nested_record = record("http://inner.example/", b"not a record")
    v1_file = build_arc_file(
        1,
        record(
            "http://a.example/x y",
            nested_record,
            kind="text/html; charset=x",
            date="19961231",
        ),
    )
    reader = ArcReader(
        BytesIO(v1_file + build_arc_file(2, record("http://b.example/", b"", 2)))
    )
    actual = [
        (item.url, item.content_type, item.content, f"{item.date:%F %T}")
        for item in reader
    ][1::2]
    assert actual == [
        (
            "http://a.example/x y",
            "text/html; charset=x",
            nested_record,
            "1996-12-31 00:00:00",
        ),
        ("http://b.example/", "text/html", b"", "1999-01-02 03:04:05"),
    ]
    assert reader.damaged == 0


def test_corrupt_records_do_not_affect_valid_records():
    valid = record("http://a.example/", b"fine")
    bad_date = record("http://b.example/", b"lost", date="19991399")
    truncated = (
        b"http://c.example/ 192.0.2.7 19990102030405 text/html 999999999999\ncut"
    )
    reader = ArcReader(
        BytesIO(
            build_arc_file(1, b"junk\nmore junk\n", valid, bad_date, valid, truncated)
        )
    )
    assert [(item.content, item.truncated) for item in reader][1:] == [
        (b"fine", False)
    ] * 2 + [(b"cut", True)]
    assert reader.damaged == 3


def test_conversion_preserves_and_deduplicates_payloads(spark, tmp_path):
    page = b"<p>\xff\x00\r\n\r\nWARC/1.1\r\n</p>"
    large_payload = b"long " * 2_000_000
    files = {
        "a.arc": build_arc_file(
            1,
            record(
                "http://late.example/caf\xe9 x",
                HTTP_HEADERS + page,
                date="20050101000000",
            ),
            record("dns:late.example", b"192.0.2.7", kind="text/dns"),
            record("http://empty.example/", HTTP_HEADERS),
            record("http://empty.example/", HTTP_HEADERS),
        ),
        "more/b +%.arc.gz": gzip.compress(
            build_arc_file(2, record("http://early.example/", HTTP_HEADERS + page, 2))
        )
        + gzip.compress(record("http://huge.example/", HTTP_HEADERS + large_payload, 2))
        + b"broken tail",
        "notes.txt": b"no archive",
    }
    report, rows = run_arc_conversion(spark, tmp_path, files)
    assert report == [
        ("a.arc", "a.warc.gz", 5, 1, 0),
        ("more/b +%.arc.gz", "more/b +%.warc.gz", 3, 0, 1),
    ]
    expected_types = [
        "warcinfo",
        "revisit",
        "resource",
        "response",
        "response",
        "warcinfo",
        "response",
        "response",
    ]
    assert [row.record_type for row in rows] == expected_types
    assert len({row.record_id for row in rows}) == len(rows)
    revisit, original = rows[1], rows[6]
    assert (revisit.url, revisit.date) == (
        "http://late.example/caf%E9%20x",
        "2005-01-01T00:00:00Z",
    )
    assert (revisit.refers_to, revisit.http_head, revisit.payload) == (
        original.record_id,
        HTTP_HEADERS.decode(),
        b"",
    )
    digest = f"sha1:{base64.b32encode(hashlib.sha1(page).digest()).decode()}"
    assert revisit.payload_digest == original.payload_digest == digest
    assert (original.payload, rows[7].payload) == (page, large_payload)

    warc_bytes = (tmp_path / "new crawl/a.warc.gz").read_bytes()
    assert zlib.decompressobj(31).decompress(warc_bytes).count(b"WARC/1.1") == 1
    run_arc_conversion(spark, tmp_path, files)
    assert (tmp_path / "new crawl/a.warc.gz").read_bytes() == warc_bytes


@pytest.mark.usefixtures("as_if_huge")
def test_first_by_selects_which_duplicate_is_kept(spark, tmp_path):
    headers = [
        b"HTTP/1.1 200 OK\n\n",
        *(b"HTTP/1.1 200 OK\nrank: %d\n\n" % (n % 50) for n in range(1, 100)),
    ]
    files = {
        "a.arc": build_arc_file(
            1, *(record("http://a.example/", header) for header in headers)
        )
    }
    _, rows = run_arc_conversion(
        spark, tmp_path, files, first_by=http_header("Rank").cast("int"), revisit_from=0
    )
    (response,) = [row for row in rows if row.record_type == "response"]
    assert response.number == 51
    assert [row.refers_to for row in rows if row.record_type == "revisit"] == [
        response.record_id
    ] * 99


def test_empty_input_produces_no_records(spark, tmp_path):
    assert run_arc_conversion(spark, tmp_path, {}) == ([], [])


def test_conversion_rejects_output_path_collision(spark, tmp_path):
    with pytest.raises(ValueError, match="converted twice"):
        run_arc_conversion(
            spark,
            tmp_path,
            {"a.arc": build_arc_file(1), "a.arc.gz": gzip.compress(build_arc_file(1))},
        )


def test_read_warc_raises_on_block_digest_mismatch(spark, tmp_path):
    run_arc_conversion(
        spark,
        tmp_path,
        {
            "a.arc": build_arc_file(
                1, record("http://a.example/", HTTP_HEADERS + b"truth")
            )
        },
    )
    path = tmp_path / "new crawl/a.warc.gz"
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"truth", b"fraud"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(path.parent)).collect()
