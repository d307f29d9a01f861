"""Detect and drop documents that contain an exact or approximate match of a benchmark item.

The benchmark is indexed in blocks of bounded size, and each block is searched in one pass over all documents
without a shuffle. See ``cgk`` for the algorithm.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import cgk
from tastemill.llm.arrays import lengths_to_offsets, to_lists, to_structs
from tastemill.llm.selection import filter_by_keys, text_digest
from tastemill.llm.texts import split_normalized_words, map_column
from tastemill.operators.ordering import add_running_totals
from tastemill.operators.relational import join_aggregates, union_all
from tastemill.sources.storage import materialize

# Bytes of benchmark text per index. The index is about fifty times the size of its text.
BLOCK_BYTES = 1 << 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 20,
    recall: float = 0.99,
    min_words: int = 5,
) -> DataFrame:
    """Return ``doc_id, digest, item_id, edit_distance`` for each document and each benchmark item it contains.

    ``benchmark`` has the columns ``item_id, text``. An item matches if some passage differs from it by substituting,
    inserting or deleting at most ``edit_percent`` of its words, ignoring case and punctuation. Every match is
    verified. Hash tables are added until they reach the target ``recall`` on synthetic copies edited to that limit;
    recall is higher for closer copies.

    Items shorter than ``min_words`` words are skipped to avoid false positives, and null texts never match.
    Duplicate items count once. All rows are searched regardless of their ids, and other columns are not read.
    """
    if not (0 <= edit_percent < 50 and 0 < recall <= 1 and min_words > 0):
        raise ValueError(
            "Need an edit_percent below 50, a recall above 0 and up to 1, and min_words of at least 1"
        )
    digest = text_digest(F.col("text")).alias("digest")
    leak_dfs = []
    for block in _split_benchmark(benchmark):
        search = _build_search_kernel(block.toArrow(), edit_percent, recall, min_words)
        leaks = map_column(
            search, "array<struct<item_id long, edit_distance long>>", "text"
        )
        matched_df = documents.select("doc_id", "text", leaks.alias("leaks")).where(
            F.size("leaks") > 0
        )
        leak_dfs.append(
            materialize(matched_df.select("doc_id", digest, F.inline("leaks")))
        )
    return union_all(leak_dfs)


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated``, the sorted ``item_ids`` and the minimum ``edit_distance`` (or null) per row."""
    leaks_by_doc = leaks.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.min("edit_distance").alias("edit_distance"),
    )
    doc_keys = documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
    return join_aggregates(doc_keys, leaks_by_doc, ["doc_id", "digest"], "left").select(
        "doc_id",
        F.col("edit_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edit_distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that do not appear in ``leaks``, with all columns unchanged."""
    return filter_by_keys(documents, leaks, leaks.count(), "anti")


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed ``BLOCK_BYTES`` by less than one item."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    size = F.octet_length("text")
    num_blocks = math.ceil((items.agg(F.sum(size)).first()[0] or 0) / BLOCK_BYTES)
    if num_blocks <= 1:
        return [items.distinct()]
    with_offsets = materialize(
        add_running_totals(items.distinct(), ["item_id", "text"], {"end": size})
    )
    return [
        with_offsets.where(F.ceil(F.col("end") / BLOCK_BYTES) == block + 1)
        for block in range(num_blocks)
    ]


def _build_search_kernel(
    block: pa.Table, edit_percent: int, recall: float, min_words: int
) -> Callable[[pa.Array], pa.Array]:
    """Index a block of benchmark items and return a kernel that lists the items found in each text."""
    block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
    block = block.filter(split_normalized_words(block["text"]).counts >= min_words)
    item_ids = block["item_id"].combine_chunks()
    item_words = split_normalized_words(block["text"])
    items = cgk.BenchmarkItems(
        item_words.hashes(), item_words.offsets, item_words.counts * edit_percent // 100
    )
    indexes = cgk.build_indexes(items, recall)

    def search(texts: pa.Array) -> pa.ListArray:
        words = split_normalized_words(texts)
        row_indices, item_indices, distances = cgk.search(
            items, indexes, words.hashes(), words.offsets
        ).T.copy()
        leaks = to_structs(item_id=item_ids.take(item_indices), edit_distance=distances)
        return to_lists(
            leaks, lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        )

    return search
