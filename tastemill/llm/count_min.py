"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

The sketch is sharded by hash range and never collected. A chunk touches too few counters to justify a dense array,
so its local sketch is sparse: each item has a count and one 32-bit code that identifies its counter in every row.
Each shard merges its range of the sketches from all chunks and sends every chunk the estimates for its items.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.llm.chunks import Chunks

# One odd multiplier for each row of counters.
ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# With this many counters per code, at most 1% of the items that occur once are overestimated.
COUNTERS_PER_CODE = 4


def merge_and_estimate(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches and return the estimated count of each code. Counts are never underestimated."""
    width_bits = min(32, max(1, (COUNTERS_PER_CODE * len(codes)).bit_length()))
    estimates = np.full(len(codes), np.inf)
    for multiplier in ROW_MULTIPLIERS:
        buckets = (codes * multiplier >> 32 - width_bits).astype(np.int64)
        np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
    return estimates


def estimate_counts(
    chunks: Chunks,
    count_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    summary_fn: Callable[[np.ndarray], np.ndarray],
    **side_inputs: DataFrame,
) -> DataFrame:
    """Return a side input with the estimated corpus-wide count of each item in each chunk.

    ``count_fn`` is a kernel that returns a chunk's sorted, distinct item hashes and their counts. ``summary_fn``
    reduces each estimate to one byte.
    """

    def build_sketch(
        rows: pa.Table, **side_tables: pa.Table
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        hashes, counts = count_fn(rows, **side_tables)
        return hashes, {"codes": hashes, "counts": counts}

    def merge_sketches(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return summary_fn(merge_and_estimate(codes, counts))

    return chunks.ask(
        build_sketch,
        {"codes": np.uint32, "counts": np.uint32},
        merge_sketches,
        **side_inputs,
    )
