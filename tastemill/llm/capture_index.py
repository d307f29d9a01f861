"""A two-level index of archived captures, supporting lookups by URL, host or domain without a full scan.

Each capture is a line that starts with its URL key, with the host reversed so that a site's pages sort together. The
sorted lines are stored in gzip blocks, and a sparse index holds each block's first key (its fence key) and byte range.
A lookup searches the sparse index, reads the candidate blocks by byte range, and searches those. Blocks and sparse
index are sharded by the same key ranges, so a task only loads one shard's sparse index at a time.
"""

import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.llm.byte_ranges import create, read_range
from tastemill.llm.warc import CAPTURES_SCHEMA, GZIP_FORMAT, iter_rows
from tastemill.operators.relational import spread
from tastemill.sources.storage import qualify_path

# Fence keys are truncated to this length. Together with MAX_SHARDS, this limits the shard manifest to 17 MB.
BOUNDARY_KEY_BYTES = 256
MAX_SHARDS = 65_536
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^#]*)"
_SHARDS_SCHEMA = pa.schema({"shard": pa.string(), "fence": pa.binary()})
_BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "prefix": pa.binary(),
    }
)
_LINES_SCHEMA = pa.schema({"prefix": pa.string(), "line": pa.string()})


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key: ``https://www.Shop.example.com:443/a?b#c`` becomes ``com,example,shop)/a?b``.

    Accepts any string. Ignores the scheme, user info, a leading www, default ports, the fragment and case, as well as
    spaces and control characters, whether or not they are percent-encoded. Null is treated as about:blank.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit("about:blank"))),
        r"[\x00-\x20\x7f]|%(?:[01]\w|20|7f)",
        "",
    )
    host, url_suffix = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2)
    )
    return F.concat(
        _reverse_host(host),
        F.lit(")"),
        F.when(url_suffix == "", "/").otherwise(url_suffix),
    )


def page_prefix(url: Column) -> Column:
    """Return the lookup prefix matching all captures of a URL."""
    return F.concat(url_key(url), F.lit(" "))


def site_prefixes(host: Column) -> Column:
    """Return the two lookup prefixes matching captures of a host and of its subdomains."""
    return F.array(
        *(
            F.concat(_reverse_host(F.lower(host)), F.lit(delimiter))
            for delimiter in "),"
        )
    )


def build_index(
    captures_df: DataFrame,
    folder: str,
    block_lines: int = 1024,
    shards: int | None = None,
) -> None:
    """Write an index of ``captures_df`` to ``folder``. ``shards`` defaults to the number of shuffle partitions.

    Range partitioning on the whole line avoids skew by spreading a hot URL's captures across shards. The shard
    manifest is committed last, so it replaces any previous index in one step and never lists a failed attempt's files.
    """
    spark = captures_df.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not (0 < shards <= MAX_SHARDS and block_lines > 0):
        raise ValueError(
            f"Need 1 to {MAX_SHARDS} shards and at least 1 line a block, got {shards} and {block_lines}"
        )
    line = F.concat(
        page_prefix(F.col("url")), F.to_json(F.struct(*CAPTURES_SCHEMA.names))
    ).cast("binary")
    sorted_df = (
        captures_df.select(line.alias("line"))
        .repartitionByRange(shards, "line")
        .sortWithinPartitions("line")
    )
    write_shard = partial(
        _write_shard, folder=qualify_path(spark, folder), block_lines=block_lines
    )
    manifest_df = sorted_df.mapInArrow(
        write_shard, from_arrow_schema(_SHARDS_SCHEMA)
    ).withColumn("place", F.spark_partition_id())
    manifest_df.write.mode("overwrite").parquet(f"{folder}/shards")


def lookup_captures(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Return each distinct, non-null ``prefix`` with the ``CAPTURES_SCHEMA`` columns of every matching index line."""
    spark = prefixes_df.sparkSession
    manifest = (
        spark.read.parquet(f"{folder}/shards").toArrow().sort_by("place").to_pydict()
    )
    folder = qualify_path(spark, folder)

    distinct_prefixes_df = (
        prefixes_df.select(F.col("prefix").cast("binary")).dropna().distinct()
    )
    find_blocks = partial(
        _find_blocks, folder=folder, shards=manifest["shard"], fences=manifest["fence"]
    )
    blocks_df = distinct_prefixes_df.orderBy("prefix").mapInArrow(
        find_blocks, from_arrow_schema(_BLOCKS_SCHEMA)
    )
    partitioned_df = spread(blocks_df, "shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    lines_df = partitioned_df.mapInArrow(
        partial(_search_blocks, folder=folder), from_arrow_schema(_LINES_SCHEMA)
    )
    return lines_df.select(
        "prefix",
        F.inline(F.array(F.from_json("line", from_arrow_schema(CAPTURES_SCHEMA)))),
    )


def find_candidate_range(fences: Sequence[bytes], prefix: bytes) -> range:
    """Return the indices of the shards or blocks that may match ``prefix``, given their sorted fence keys."""
    return range(
        max(bisect_left(fences, prefix[:BOUNDARY_KEY_BYTES]) - 1, 0),
        bisect_left(fences, prefix + b"\xff"),
    )


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch(list(zip(*batch)), schema) for batch in batched(rows, 4096))


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    shard = uuid.uuid4().hex
    fences = []
    byte_ranges = []
    offset = 0
    with create(f"{folder}/{shard}.cdx.gz") as data_file:
        for lines in batched((row["line"] for row in iter_rows(batches)), block_lines):
            length = data_file.write(
                zlib.compress(b"\n".join(lines) + b"\n", wbits=GZIP_FORMAT)
            )
            fences.append(lines[0][:BOUNDARY_KEY_BYTES])
            byte_ranges.append(b"%d\t%d" % (offset, length))
            offset += length
    with create(f"{folder}/{shard}.idx") as index_file:
        index_file.write(
            b"".join(b"%s\t%s\n" % entry for entry in zip(fences, byte_ranges))
        )
    return _to_record_batches(((shard, fence) for fence in fences[:1]), _SHARDS_SCHEMA)


def _find_blocks(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    shards: list[str],
    fences: list[bytes],
) -> Iterator[pa.RecordBatch]:
    def iter_candidate_blocks() -> Iterator[tuple]:
        cached_shard = None
        for prefix in (row["prefix"] for row in iter_rows(batches)):
            for shard in (
                shards[shard_index]
                for shard_index in find_candidate_range(fences, prefix)
            ):
                if shard != cached_shard:
                    entries = (
                        line.split(b"\t")
                        for line in read_range(f"{folder}/{shard}.idx").splitlines()
                    )
                    cached_shard, (block_fences, offsets, lengths) = shard, zip(
                        *entries
                    )
                for block_index in find_candidate_range(block_fences, prefix):
                    yield shard, int(offsets[block_index]), int(
                        lengths[block_index]
                    ), prefix

    return _to_record_batches(iter_candidate_blocks(), _BLOCKS_SCHEMA)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[tuple]:
        rows_by_block = groupby(
            iter_rows(batches), lambda row: (row["shard"], row["offset"], row["length"])
        )
        for (shard, offset, length), rows in rows_by_block:
            lines = zlib.decompress(
                read_range(f"{folder}/{shard}.cdx.gz", offset, length), GZIP_FORMAT
            ).splitlines()
            for prefix in (row["prefix"] for row in rows):
                matching_lines = lines[
                    bisect_left(lines, prefix) : bisect_left(lines, prefix + b"\xff")
                ]
                yield from (
                    (prefix, line.partition(b" ")[2]) for line in matching_lines
                )

    return _to_record_batches(iter_matches(), _LINES_SCHEMA)
