"""Tests for archives and their index: round trips, WARC format compatibility and block pruning in lookups."""

import base64
import gzip
import hashlib
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tastemill.llm import capture_index, warc
from tastemill.llm.capture_index import (
    find_candidate_range,
    lookup_captures,
    page_prefix,
    site_prefixes,
)
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    PAGE_SCHEMA,
    make_edge_case_pages,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

HOSTS = ("example.net", "www.example.net", "blog.example.net", "examples.net", "a.org")
PAGES = [
    *make_edge_case_pages(),
    *(
        (100 + n, f"https://{HOSTS[n % 5]}/page/{n}", f"<p>{n % 70}</p>")
        for n in range(150)
    ),
    *((300 + n, "https://hot.example.com/", f"<p>version {n}</p>") for n in range(80)),
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl with blank")
    pages = with_conflicting_columns(create_local_df(spark, PAGES, PAGE_SCHEMA))
    captures = warc.write_records(pages, str(crawl_dir / "archives"), file_bytes=10_000)
    capture_index.build_index(
        captures, str(crawl_dir / "index"), block_lines=7, shards=6
    )
    return SimpleNamespace(
        pages=pages,
        captures=captures,
        archives=crawl_dir / "archives",
        index=crawl_dir / "index",
    )


def test_all_pages_round_trip_through_index(crawl):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        max_page_id = max(
            (key for key, _, other in PAGES if (other or "") == (html or "") and key),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == max_page_id
            else ("revisit", max_page_id, None)
        )
        return page_id, len(payload), digest, *record_fields

    captures = lookup_captures(
        crawl.pages.select(page_prefix(F.col("url")).alias("prefix")), str(crawl.index)
    )
    records = warc.read_records(captures, str(crawl.archives))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(
        records.select(*columns), [build_expected_row(*page) for page in PAGES]
    )


def test_files_are_valid_warc_and_revisits_reference_responses(crawl):
    files = list(crawl.archives.glob("*.warc.gz"))
    headers = []
    for remaining in (gzip.decompress(path.read_bytes()) for path in files):
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    responses = {
        header["WARC-Record-ID"]: header
        for header in headers
        if header["WARC-Type"] == "response"
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(files) > 3 and len(headers) == len(PAGES) and len(revisits) == 83
    assert all(
        responses[r["WARC-Refers-To"]]["WARC-Payload-Digest"]
        == r["WARC-Payload-Digest"]
        for r in revisits
    )


def test_site_lookup_matches_only_host_and_subdomains(spark, crawl):
    prefixes = spark.range(1).select(
        F.explode(site_prefixes(F.lit("Example.net"))).alias("prefix")
    )
    expected = [
        (url,) for _, url, _ in PAGES if re.search(r"[/.]example\.net/", url or "")
    ]
    assert_same_rows(
        lookup_captures(prefixes, str(crawl.index)).select("url"), expected
    )
    unmatched_prefixes = create_local_df(
        spark, [("!",), ("net,example)/nowhere ",), ("zzz",), (None,)], "prefix string"
    )
    assert collect_rows(lookup_captures(unmatched_prefixes, str(crawl.index))) == []


def test_block_index_is_sparse_and_hot_url_spans_shards(crawl):
    block_indexes = [
        path.read_bytes().splitlines() for path in crawl.index.glob("*.idx")
    ]
    assert sum(map(len, block_indexes)) <= len(PAGES) / 7 + 6
    assert (
        sum(
            any(line.startswith(b"com,example,hot)/ ") for line in lines)
            for lines in block_indexes
        )
        > 1
    )


def test_candidate_range_prunes_blocks_by_prefix():
    first_keys = [b"b 1", b"d 1", b"d 5", b"f 1"]
    candidates = {
        prefix: list(find_candidate_range(first_keys, prefix))
        for prefix in (b"a ", b"c ", b"d ", b"g ", b"")
    }
    assert candidates == {
        b"a ": [],
        b"c ": [0],
        b"d ": [0, 1, 2],
        b"g ": [3],
        b"": [0, 1, 2, 3],
    }


def test_url_keys(spark):
    expected_keys = {
        "https://me@WWW.Shop.example.com:443/A?b=1#top": "com,example,shop)/a?b=1",
        "http://example.com": "com,example)/",
        "example.com:8080/x y": "com,example):8080/xy",
        "": ")/",
    }
    urls = create_local_df(spark, zip(expected_keys), "url string")
    assert (
        dict(collect_rows(urls.select("url", capture_index.url_key(F.col("url")))))
        == expected_keys
    )


def test_payloads_below_size_threshold_are_not_deduplicated(crawl, tmp_path):
    captures = warc.write_records(crawl.pages, str(tmp_path), revisit_from_bytes=10)
    assert captures.where("record_type = 'revisit'").count() == 2


def test_corrupt_payload_raises_digest_mismatch(spark, tmp_path):
    warc.write_records(
        create_local_df(spark, [(1, "u", "<p>true</p>")], PAGE_SCHEMA), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # The record is deliberately corrupted for this test.
    length = path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"true", b"fake"))
    )
    location_df = create_local_df(
        spark, [(path.name, 0, length)], "file string, offset long, length long"
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_records(location_df, str(tmp_path)).collect()
