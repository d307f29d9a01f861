"""Write pages to WARC 1.1 archives with payload deduplication, and read individual records back.

Each record is a separate gzip member, so it can be fetched by ``file, offset, length`` alone.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.llm.byte_ranges import create, read_range
from tastemill.operators.relational import join_aggregates, spread
from tastemill.sources.lake import Tree, list_files
from tastemill.sources.storage import materialize, qualify_path

GZIP_FORMAT = 16 + zlib.MAX_WBITS
CAPTURES_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
# Requested records that start in the same stripe of an archive are coalesced into one range read.
STRIPE_BYTES = 1 << 18
# A scan decompresses this many bytes at a time (at most 16 MB of output) and buffers only the start of each record.
_INFLATE_BYTES, _HEAD_BYTES = 1 << 14, 1 << 20
_DIGEST_PATTERN = re.compile(r"sha1:([a-z2-7]{32})", re.I)
_PLACEHOLDER_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


def write_records(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to new files in ``folder``, and return ``CAPTURES_SCHEMA`` rows.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the largest ``page_id`` is written as
    the response and the others as revisits. Rows tied on that id are all responses, and a null id sorts lowest.
    Null html becomes an empty payload. A null URL becomes about:blank, and spaces and control characters in URLs are
    percent-encoded. Other columns are not read.

    Each task attempt uses unique file names, and the result lists only files from successful attempts.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    write = partial(
        _write_partition,
        folder=qualify_path(pages.sparkSession, folder),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        level=level,
    )
    revisits = _find_revisits(
        hashed_pages.where(F.length("payload") >= revisit_from_bytes)
    )
    # Including page_id in the join key avoids skew by distributing duplicates of a payload across all writers.
    pages_to_write = join_aggregates(
        hashed_pages, revisits, ["page_id", "sha1"], "left"
    )
    return materialize(
        pages_to_write.mapInArrow(write, from_arrow_schema(CAPTURES_SCHEMA))
    )


def scan_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Index all ``.warc.gz`` files under ``folder``, from any crawler, as ``CAPTURES_SCHEMA`` rows, one task per file.

    Only responses and revisits are listed, and a folder without archives gives an empty result. A file that is
    truncated, corrupt or not compressed per record raises an error that includes the file name.
    """
    tree = Tree.at(qualify_path(spark, folder))
    files = (
        list_files(spark, tree)
        .where(F.col("file_path").endswith(".warc.gz"))
        .select("file_path")
    )
    repartitioned = files.repartition(max(files.count(), 1))
    return materialize(
        repartitioned.mapInArrow(
            partial(_scan_archives, tree=tree), from_arrow_schema(CAPTURES_SCHEMA)
        )
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read a ``RECORDS_SCHEMA`` row at each capture's ``file, offset, length``, failing on a payload digest mismatch.

    A revisit has the size and digest of the full payload, but not the payload itself. For records from other
    crawlers, missing fields such as the page id are null, and the payload is returned as sent, without decoding.
    """
    locations = captures.select(
        "file", "offset", "length", F.expr(f"offset div {STRIPE_BYTES}").alias("stripe")
    )
    sorted_locations = spread(locations, "file", "stripe").sortWithinPartitions(
        "file", "offset"
    )
    read = partial(_read_stripes, folder=qualify_path(captures.sparkSession, folder))
    return sorted_locations.mapInArrow(read, from_arrow_schema(RECORDS_SCHEMA))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting small slices at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``page_id, sha1, original`` for pages that duplicate the payload of a page with a larger id."""
    page_digests = materialize(
        pages.groupBy("page_id", "sha1").agg(F.max("url").alias("url"))
    )
    originals = page_digests.groupBy("sha1").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    joined = join_aggregates(page_digests.drop("url"), originals, "sha1")
    return joined.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))


def _format_target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_format_target_uri(page['url'])} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index entry."""
    original = page["original"]
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    url = _format_target_uri(page["url"])
    record_type = "revisit" if original else "response"
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    capture = {
        "url": url,
        "date": date,
        "record_type": record_type,
        "payload_digest": digest,
    }
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE, capture


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    def write_archives() -> Iterator[dict]:
        pages = iter_rows(batches)
        for first_page in pages:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            offset = 0
            with create(f"{folder}/{file_name}") as archive:
                for page in chain([first_page], pages):
                    record, capture = _format_record(page, date)
                    length = archive.write(zlib.compress(record, level, GZIP_FORMAT))
                    yield capture | {
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    if (offset := offset + length) >= file_bytes:
                        break

    return (
        pa.RecordBatch.from_pylist(list(rows), CAPTURES_SCHEMA)
        for rows in batched(write_archives(), 4096)
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dictionary keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _header_to_capture(fields: dict[str, str]) -> dict:
    """Build an index entry from a record's header fields. A digest that is not a base32 SHA-1 is treated as missing."""
    digest = _DIGEST_PATTERN.fullmatch(fields.get("warc-payload-digest", ""))
    return {
        "url": fields["warc-target-uri"],
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "payload_digest": digest and digest[1].upper(),
    }


def _parse_record_header(record: bytes) -> tuple[dict[str, str], int]:
    """Return a record's header fields and the offset of its content block."""
    header = record[: record.index(_BLANK_LINE)]
    fields = _fields(header)
    # WARC 1.0 allows angle brackets around the URL.
    if header.startswith(b"WARC/1.0") and fields.get("warc-target-uri", "").startswith(
        "<"
    ):
        fields["warc-target-uri"] = fields["warc-target-uri"][1:].removesuffix(">")
    return fields, len(header) + len(_BLANK_LINE)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_record(record: bytes) -> dict:
    fields, start = _parse_record_header(record)
    http_header, _, payload = record[
        start : start + int(fields["content-length"])
    ].partition(_BLANK_LINE)
    ids = {
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    parsed = _header_to_capture(fields) | ids
    if parsed["record_type"] == "revisit":
        return parsed | {
            "payload_bytes": _parse_int(_fields(http_header).get("content-length"))
        }
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if parsed["payload_digest"] not in (digest, None):
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} does not match its digest"
        )
    return parsed | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_gzip_members(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, int, int, bytes]]:
    """Stream gzip members of any size, yielding each one's offset, length, decompressed size and first ``_HEAD_BYTES``."""
    inflater = zlib.decompressobj(GZIP_FORMAT)
    head = b""
    offset = 0
    position = 0
    size = 0
    for data in (
        chunk[i : i + _INFLATE_BYTES]
        for chunk in chunks
        for i in range(0, len(chunk), _INFLATE_BYTES)
    ):
        position += len(data)
        while data:
            decompressed = inflater.decompress(data)
            data = inflater.unused_data
            head = head + decompressed[: _HEAD_BYTES - len(head)]
            size = size + len(decompressed)
            if inflater.eof:
                yield offset, position - len(data) - offset, size, head
                inflater = zlib.decompressobj(GZIP_FORMAT)
                head = b""
                offset = position - len(data)
                size = 0
    if position > offset:
        raise ValueError(f"it ends within the record at byte {offset}")


def _scan_archive(tree: Tree, file_name: str) -> Iterator[dict]:
    try:
        for offset, length, size, head in _iter_gzip_members(tree.chunks(file_name)):
            fields, start = _parse_record_header(head)
            if (
                not 0
                <= size - start - int(fields["content-length"])
                <= len(_BLANK_LINE)
            ):
                raise ValueError(f"the gzip member at byte {offset} is not one record")
            if fields["warc-type"] in ("response", "revisit"):
                yield _header_to_capture(fields) | {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"Cannot index {file_name}: {error}") from error


def _scan_archives(
    batches: Iterator[pa.RecordBatch], tree: Tree
) -> Iterator[pa.RecordBatch]:
    captures = (
        capture
        for row in iter_rows(batches)
        for capture in _scan_archive(tree, row["file_path"])
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), CAPTURES_SCHEMA)
        for rows in batched(captures, 4096)
    )


def _read_stripes(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for (file_name, _), group in groupby(
        iter_rows(batches), lambda row: (row["file"], row["stripe"])
    ):
        spans = [(row["offset"], row["offset"] + row["length"]) for row in group]
        range_start, range_end = spans[0][0], spans[-1][1]
        data = read_range(f"{folder}/{file_name}", range_start, range_end - range_start)
        records = (
            zlib.decompress(data[start - range_start : end - range_start], GZIP_FORMAT)
            for start, end in spans
        )
        yield pa.RecordBatch.from_pylist(
            list(map(_parse_record, records)), RECORDS_SCHEMA
        )
