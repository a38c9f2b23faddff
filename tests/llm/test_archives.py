"""Tests for ARC to WARC conversion using synthetic crawl files."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from fleetweave.llm.web.archives import (
    ConversionSettings,
    convert_arc_files,
    read_warc_files,
    resolve_revisits,
)
from fleetweave.llm.web.formats import (
    Record,
    arc_records,
    to_warc_date,
    encode_warc_member,
    warc_records,
)
from tests.llm.support import records

LONG, SHORT = b"x" * 100, b"y" * 99
# Synthetic payload that mimics record delimiters and headers.
HEADER_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 192.0.2.1 19970101000000 text/html 3\n\xff"


def arc_record(version, url, block, date="19961104142103", content_type="text/html"):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(version, captures):
    version_block = (
        f"{version} 0 Invented Crawler\nURL IP-address Archive-date\n\n".encode()
    )
    parts = [
        arc_record(
            version, "filedesc://crawl.arc", version_block, content_type="text/plain"
        )
    ]
    for capture_id, payload in captures:
        id_header = "" if capture_id is None else f"x-capture: {capture_id}\r\n"
        headers = f"HTTP/1.0 200 OK\r\n{id_header}\r\n".encode()
        parts.append(
            arc_record(
                version, f"http://a.example/page {capture_id}", headers + payload
            )
        )
    return parts


@pytest.mark.parametrize("version", [1, 2])
def test_parses_arc_headers_by_version_and_blocks_by_length(version):
    content = b"".join(arc_file(version, [(1, HEADER_LIKE_PAYLOAD), (2, b"")]))
    _, first, second = arc_records(io.BytesIO(content))
    assert (first.payload, second.payload) == (HEADER_LIKE_PAYLOAD, b"")
    assert (first.fields["url"], first.fields["ip"]) == (
        "http://a.example/page 1",
        "192.0.2.7",
    )
    assert first.fields.get("result_code") == {1: None, 2: "200"}[version]


def test_to_warc_date_handles_variable_precision():
    assert to_warc_date("19961104142103") == "1996-11-04T14:21:03Z"
    assert to_warc_date("199611041421") == "1996-11-04T14:21:00Z"
    assert to_warc_date("19961104142103250") == "1996-11-04T14:21:03.250Z"


def test_detects_corrupt_warc_block():
    record = gzip.decompress(
        encode_warc_member(Record({"WARC-Record-ID": "<urn:x>"}, b"hello"), 1)
    )
    assert record.endswith(b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    with pytest.raises(ValueError, match="damaged"):
        list(warc_records(io.BytesIO(record.replace(b"hello", b"jello"))))


def test_conversion_deduplicates_payloads_without_data_loss(spark, tmp_path):
    v1_captures = [
        (7, LONG),
        (None, LONG),
        (8, SHORT),
        (9, HEADER_LIKE_PAYLOAD),
        (10, b""),
        (11, b"z" * 5_000_000),
    ]
    v2_captures = [
        (3, LONG),
        (3, LONG),
        (4, SHORT),
        *[(i, LONG) for i in range(100, 400)],
    ]
    source = tmp_path / "old crawls"
    (source / "1997").mkdir(parents=True)
    (source / "crawl.arc").write_bytes(b"".join(arc_file(1, v1_captures)))
    (source / "1997/crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc_file(2, v2_captures)))
    )
    settings = ConversionSettings(id_header="X-Capture")
    path = convert_arc_files(spark, str(source), str(tmp_path / "warc"), settings)

    rows = records(resolve_revisits(read_warc_files(spark, path)))
    captures = [row for row in rows if row["record_type"] != "warcinfo"]
    assert len({row["record_id"] for row in rows}) == len(rows) == len(captures) + 2
    actual = [(row["capture_id"], row["payload"]) for row in captures]
    assert sorted(actual, key=hash) == sorted(v1_captures + v2_captures, key=hash)
    for row in captures:
        assert row["payload_digest"] == hashlib.sha256(row["payload"]).hexdigest()
        assert (row["payload_bytes"], row["date"]) == (
            len(row["payload"]),
            "1996-11-04T14:21:03Z",
        )
        assert (
            row["original_capture_id"]
            == {"revisit": 3, "response": None}[row["record_type"]]
        )
    response_ids = [
        row["capture_id"] for row in captures if row["record_type"] == "response"
    ]
    assert sorted(response_ids) == [3, 4, 8, 9, 10, 11]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(path).glob("*.warc.gz")
    )
    assert content.count(LONG) == 1
    assert (
        content.count(b"WARC-Refers-To-Target-URI: http://a.example/page%203\r\n")
        == 303
    )


def test_converts_non_http_and_truncated_records(spark, tmp_path):
    file_header, page = arc_file(1, [(1, LONG)])
    listing = arc_record(
        1, "ftp://a.example/list", b"one\n\ntwo", content_type="text/plain"
    )
    (tmp_path / "cut.arc").write_bytes(file_header + listing + page[:-11])
    path = convert_arc_files(spark, str(tmp_path), str(tmp_path / "warc"))
    rows = records(read_warc_files(spark, path))
    actual = [(row["record_type"], row["payload"]) for row in rows[1:]]
    assert actual == [("resource", b"one\n\ntwo"), ("response", LONG[:90])]
    assert b"WARC-Truncated" in gzip.decompress(
        next(Path(path).glob("*.gz")).read_bytes()
    )


def test_corrupt_file_raises_with_filename_and_writes_no_manifest(spark, tmp_path):
    (tmp_path / "bad.arc").write_bytes(b"".join(arc_file(1, [])) + b"no header line\n")
    with pytest.raises(PythonException, match="bad.arc: Not an ARC header"):
        convert_arc_files(spark, str(tmp_path), str(tmp_path / "warc"))
    assert not list(tmp_path.rglob("_manifest.json"))


def test_empty_input_directory(spark, tmp_path):
    path = convert_arc_files(spark, str(tmp_path), str(tmp_path / "warc"))
    assert resolve_revisits(read_warc_files(spark, path)).count() == 0
