"""Deduplicate passages across documents, using a count-min sketch as a prefilter for exact grouping.

Most word windows occur only once, and the sketch filters them out at a cost of four bytes per window. It never
underestimates a count, so every repeated window reaches the grouping step.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import concat_ranges, run_start_mask, to_binary, to_lists
from tastemill.llm.chunks import Chunks, decode_responses
from tastemill.llm.count_min import estimate_counts
from tastemill.llm.texts import Words, hash_windows, split_words
from tastemill.operators.relational import expand_range

_CHECKSUM_BASE = np.uint64(0xD6E8FEB86659FD93)
_GROUP_FIELDS = {"hashes": np.uint64, "checks": np.uint32, "doc_ids": np.int64}


def remove_repeats(
    documents: DataFrame, width: int = 13, chunk_bytes: int | None = None
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, text`` for each input row, with the remaining words joined by single spaces.
    Other columns are not read. Words are split on ASCII whitespace without normalization, and windows are compared
    by 96-bit fingerprint. All matches are computed on the original input. Null text has no words, and no words are
    removed from text shorter than a window. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. See ``Chunks.deal`` for ``chunk_bytes``.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sizes = rows.withColumn("size", F.octet_length("text"))
    chunks = Chunks.deal(rows, F.xxhash64("doc_id", "text"), sizes, chunk_bytes)

    repeated = estimate_counts(
        chunks, partial(_tally, width=width), lambda estimates: estimates > 1
    )
    duplicates = chunks.ask(
        partial(_get_candidate_windows, width=width),
        _GROUP_FIELDS,
        _is_later_duplicate,
        repeated=repeated,
    )
    schema = "doc_id long, n_words long, n_removed long, text string, times long"
    deduped_df = chunks.visit(
        partial(_remove_duplicate_windows, width=width),
        schema,
        repeated=repeated,
        beaten=duplicates,
    )
    return (
        expand_range(deduped_df, "copy", F.col("times"))
        if chunks.merged
        else deduped_df
    ).drop("copy", "times")


class _Windows:
    """The sliding word windows of one chunk, with each window's start index, hash and document id."""

    def __init__(self, rows: pa.Table, width: int):
        self.width = width
        self.words = split_words(rows["text"])
        counts = (
            np.maximum(self.words.counts - width + 1, 0)
            * rows["doc_id"].is_valid().to_numpy()
        )
        self.word_hashes = self.words.hashes()
        self.starts = concat_ranges(self.words.offsets[:-1], counts)
        self.hashes = hash_windows(self.word_hashes, width)[self.starts]
        self.doc_ids = np.repeat(rows["doc_id"].fill_null(0).to_numpy(), counts)

    def suspects(self, repeated: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the start indices and grouping fields of windows the sketch flags as candidate duplicates."""
        order = np.argsort(self.hashes)
        idx = order[
            decode_responses(repeated).view(bool)[
                np.cumsum(run_start_mask(self.hashes[order])) - 1
            ]
        ]
        checksums = hash_windows(self.word_hashes, self.width, _CHECKSUM_BASE)[
            self.starts[idx]
        ].astype(np.uint32)
        return self.starts[idx], {
            "hashes": self.hashes[idx],
            "checks": checksums,
            "doc_ids": self.doc_ids[idx],
        }


def _group(
    hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's fingerprint group and, per group, the index of the window with the smallest doc id."""
    order = np.lexsort((doc_ids, checks, hashes))
    is_group_start = run_start_mask(hashes[order], checks[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_group_start) - 1
    return groups, order[is_group_start]


def _tally(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_Windows(rows, width).hashes, return_counts=True)


def _get_candidate_windows(
    rows: pa.Table, repeated: pa.Table, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the distinct candidate windows, each with its smallest document id in this chunk."""
    _, fields = _Windows(rows, width).suspects(repeated)
    _, first_idx = _group(**fields)
    return fields["hashes"][first_idx], {
        name: values[first_idx] for name, values in fields.items()
    }


def _is_later_duplicate(
    hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    groups, first_idx = _group(hashes, checks, doc_ids)
    return doc_ids > doc_ids[first_idx][groups]


def _remove_duplicate_windows(
    rows: pa.Table, repeated: pa.Table, beaten: pa.Table, width: int
) -> pa.Table:
    windows = _Windows(rows, width)
    starts, fields = windows.suspects(repeated)
    groups, first_idx = _group(**fields)
    dup_starts = starts[
        decode_responses(beaten).view(bool)[groups]
        | (fields["doc_ids"] > fields["doc_ids"][first_idx][groups])
    ]

    words = windows.words
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    coverage_deltas[dup_starts] += 1
    coverage_deltas[dup_starts + width] -= 1
    retained_idx = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    retained_offsets = np.searchsorted(retained_idx, words.offsets)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "text": _join_words(words, retained_idx, retained_offsets),
            "times": rows["times"],
        }
    )


def _join_words(words: Words, word_idx: np.ndarray, offsets: np.ndarray) -> pa.Array:
    words_and_gaps = to_binary(
        words.data,
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
    )
    return pc.binary_join(
        to_lists(words_and_gaps.take(2 * word_idx), offsets), b" "
    ).view(pa.string())
