"""Find document boundaries and lengths in flat, unindexed token files delimited by an end-of-document id.

Files are split into blocks that are scanned independently, so even one huge file uses the whole cluster. A document
can span any number of blocks; a prefix scan over one small summary row per block gives its start offset and its
index within the file.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.llm.byte_ranges import read_range
from tastemill.operators.relational import join_aggregates, expand_range, spread
from tastemill.sources.storage import materialize

# The prefix scan has two levels: within groups ("stretches") of this many blocks, then across the groups.
STRETCH_BLOCKS = 1024


def scan_documents(
    spark: SparkSession,
    path: str,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``file, doc_no, start, n_tokens, terminated`` for each document under ``path``, a directory or glob.

    ``token_type`` is a NumPy dtype. ``doc_no`` and the token offset ``start`` are zero-based within each file, and
    ``n_tokens`` excludes the separator. Consecutive separators produce an empty document, tokens after the last
    separator form a document that is not ``terminated``, and an empty file produces no rows. A file that ends
    mid-token raises an error.
    """
    kind = np.dtype(token_type)
    if block_tokens < 1 or not np.iinfo(kind).min <= separator <= np.iinfo(kind).max:
        raise ValueError(f"Need a positive block size and a separator that fits {kind}")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("path").alias("file"), "length")
    )
    n_blocks = F.expr(f"(length - 1) div {block_tokens * kind.itemsize} + 1")
    blocks = expand_range(files.where(F.col("length") > 0), "block", n_blocks)

    search = partial(
        _search_blocks, separator=separator, kind=kind, block_tokens=block_tokens
    )
    ends_df = spread(blocks, "file", "block").mapInArrow(
        search, "file string, block long, size long, ends array<long>"
    )
    ends_df = materialize(
        ends_df.select(
            "*", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last_end")
        )
    )

    joined_df = ends_df.join(_compute_preceding_totals(ends_df), ["file", "block"])
    prev_ends = F.concat(F.array("end_before"), F.slice("ends", 1, F.col("n_ends") - 1))
    bounds = F.arrays_zip(prev_ends.alias("before"), F.col("ends").alias("end"))
    prev_end = F.col("bounds.before")
    end = F.col("bounds.end")
    return joined_df.select(
        "file", "size", "docs_before", F.posexplode(bounds).alias("place", "bounds")
    ).select(
        "file",
        (F.col("docs_before") + F.col("place")).alias("doc_no"),
        (prev_end + 1).alias("start"),
        (end - prev_end - 1).alias("n_tokens"),
        (end < F.col("size")).alias("terminated"),
    )


def aggregate_by_file(documents: DataFrame) -> DataFrame:
    """Aggregate the output of ``scan_documents`` into ``file, n_documents, n_tokens, longest``."""
    return documents.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, kind: np.dtype, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document ends as token offsets in the file, skipping blocks that have none."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        size, trailing_bytes = divmod(block["length"], kind.itemsize)
        if trailing_bytes:
            raise ValueError(
                f"{block['file']} ends within a token of {kind.itemsize} bytes"
            )
        start = (block["block"] - 1) * block_tokens
        count = min(block_tokens, size - start)
        tokens = np.frombuffer(
            read_range(block["file"], start * kind.itemsize, count * kind.itemsize),
            kind,
        )
        ends = start + np.flatnonzero(tokens == separator)
        if start + count == size and tokens[-1] != separator:
            ends = np.append(ends, size)
        if len(ends):
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "block": [block["block"]],
                    "size": [size],
                    "ends": [ends],
                }
            )


def _compute_preceding_totals(ends_df: DataFrame) -> DataFrame:
    """Return, per block, the number of documents ending earlier in its file and the last such end offset, or -1."""

    def prefix_scan(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *partition_cols,
            order_col,
            F.zeroifnull(F.sum("n_ends").over(window)).alias(
                f"docs_before_{order_col}"
            ),
            F.max("last_end").over(window).alias(f"end_before_{order_col}"),
        )

    blocks = ends_df.select(
        "file",
        "block",
        "n_ends",
        "last_end",
        F.expr(f"block div {STRETCH_BLOCKS}").alias("stretch"),
    )
    keys = ["file", "stretch"]
    totals = blocks.groupBy(*keys).agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    return join_aggregates(
        prefix_scan(blocks, keys, "block"),
        prefix_scan(totals, ["file"], "stretch"),
        keys,
    ).select(
        "file",
        "block",
        (F.col("docs_before_stretch") + F.col("docs_before_block")).alias(
            "docs_before"
        ),
        F.coalesce("end_before_block", "end_before_stretch", F.lit(-1)).alias(
            "end_before"
        ),
    )
