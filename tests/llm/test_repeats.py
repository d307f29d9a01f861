"""Test passage deduplication against a brute-force index of all n-grams."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import count_min
from tastemill.llm.chunks import Chunks
from tastemill.llm.repeats import remove_repeats
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_deduplicate_spans(rows, width):
    tokenized = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + width])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1 if doc_id is not None else 0)
        removed = {
            s + k
            for s in starts
            if min_doc_ids[tuple(words[s : s + width])] < doc_id
            for k in range(width)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def generate_documents_with_shared_passages():
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (12, 13, 14, 60)]
    for doc_id in rng.sample(range(100, 1000), 150):
        parts = [
            rng.choice(passages) if rng.random() < 0.4 else generate_words(rng, 9)
            for _ in range(5)
        ]
        yield doc_id, rng.choice([" ", "\n", " \t"]).join(
            word for part in parts for word in part
        )


@pytest.mark.parametrize(
    "width, chunk_bytes", [(13, 1 << 20), (13, 10_000), (1, 50_000)]
)
def test_deduplication_matches_brute_force_regardless_of_chunk_size(
    spark, width, chunk_bytes
):
    rows = [*generate_documents_with_shared_passages(), *make_edge_case_documents()]
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), width, chunk_bytes
    )
    assert_same_rows(result, brute_force_deduplicate_spans(rows, width))


def test_duplicate_rows_exceeding_chunk_size_are_collapsed_then_restored(spark):
    rows = [
        (1, generate_text(1, 20)),
        *[(2, generate_text(1))] * 200,
        *[(None, None)] * 3,
    ]
    df = documents(spark, rows).select("doc_id", "text")
    chunks = Chunks.deal(
        df,
        F.xxhash64("doc_id", "text"),
        df.withColumn("size", F.length("text")),
        10_000,
    )
    assert_same_rows(chunks.rows.select("times"), [(1,), (200,), (3,)])
    assert_same_rows(
        remove_repeats(df, 13, 10_000), brute_force_deduplicate_spans(rows, 13)
    )


def test_undersized_sketch_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "COUNTERS_PER_CODE", 0)
    rows = list(generate_documents_with_shared_passages())
    assert_same_rows(
        remove_repeats(documents(spark, rows)), brute_force_deduplicate_spans(rows, 13)
    )


def test_count_min_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 32, size=65_000, dtype=np.uint32)
    hashes[:500] = hashes[500:1000]
    counts = np.ones(len(hashes), np.uint32)
    _, inverse, exact_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    errors = count_min.merge_and_estimate(hashes, counts) - exact_counts[inverse]
    assert errors.min() == 0 and (errors > 0).mean() < 0.015


def test_text_shuffle_is_reused_across_all_three_passes(spark):
    result = remove_repeats(
        documents(spark, [(1, generate_text(1)), (2, generate_text(1))])
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text", final_plan)) >= 2


def test_handles_empty_input_and_rejects_invalid_width(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
    with pytest.raises(ValueError, match="width"):
        remove_repeats(documents(spark, []), width=0)
