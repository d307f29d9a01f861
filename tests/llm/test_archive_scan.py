"""Tests for indexing existing archives. All records, valid and corrupt, are synthetic."""

import gzip
import random

import pytest

from tastemill.llm import jobs, warc
from tastemill.sources.lake import Tree
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import PAGE_SCHEMA, make_edge_case_pages
from tests.support import assert_same_rows, collect_rows

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nServer:caf\xe9\r\n\r\n"


def record(kind: str, url: str | None, block: bytes) -> bytes:
    uri_header = f"WARC-Target-URI: <{url}>\r\n" if url else ""
    return (
        f"WARC/1.0\r\nwarc-type:{kind}\r\n{uri_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


PAGE = record("response", "http://example.com/a", HTTP_HEAD + b"one\r\n\r\ntwo")


def test_scan_matches_captures_reported_by_writer(spark, tmp_path):
    captures = warc.write_records(
        create_local_df(spark, make_edge_case_pages(), PAGE_SCHEMA), str(tmp_path)
    )
    assert_same_rows(warc.scan_captures(spark, str(tmp_path)), collect_rows(captures))


def test_indexes_and_searches_third_party_archives(spark, tmp_path):
    random_payload = random.Random(0).randbytes(3 << 20)
    records = [
        record("warcinfo", None, b"software: made up"),
        record("request", "http://example.com/a", b"GET /a HTTP/1.1\r\n\r\n"),
        record("response", "http://img.example.com/b", HTTP_HEAD + random_payload),
        PAGE,
        record("revisit", "http://example.com/c", b""),
        record("response", "http://example.org/", HTTP_HEAD),
    ]
    (tmp_path / "archives/day=1").mkdir(parents=True)
    (tmp_path / "archives/day=1/a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "archives/empty.warc.gz").touch()
    (tmp_path / "archives/notes.txt").write_text("no archive")
    assert jobs.index_archives(spark, str(tmp_path)).count() == 4
    result_df = jobs.fetch_site(spark, "example.com", str(tmp_path)).select(
        "url", "page_id", "payload_bytes", "payload"
    )
    assert sorted(collect_rows(result_df)) == [
        ("http://example.com/a", None, 10, b"one\r\n\r\ntwo"),
        ("http://example.com/c", None, None, None),
        ("http://img.example.com/b", None, len(random_payload), random_payload),
    ]


def test_directory_without_archives_has_no_captures(spark, tmp_path):
    assert jobs.index_archives(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "content, complaint",
    [
        (gzip.compress(PAGE) + gzip.compress(PAGE)[:-3], "ends within"),
        (gzip.compress(PAGE + PAGE), "not one record"),
        (PAGE, "header check"),
    ],
    ids=["cut off", "compressed as a whole", "not compressed"],
)
def test_archive_without_range_read_support_raises_with_filename(
    tmp_path, content, complaint
):
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match=f"a.warc.gz.*{complaint}"):
        list(warc._scan_archive(Tree.at(str(tmp_path)), "a.warc.gz"))
