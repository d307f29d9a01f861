"""Tests for benchmark contamination detection, checked against brute-force edit distances."""

import random
import re

import numpy as np
import pytest

from tastemill.llm import cgk, contamination
from tastemill.llm.contamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def distance(item_words, doc_words):
    costs = [0] * (len(doc_words) + 1)
    for item_word in item_words:
        row = [costs[0] + 1]
        for i, doc_word in enumerate(doc_words):
            row.append(
                min(costs[i] + (doc_word != item_word), costs[i + 1] + 1, row[-1] + 1)
            )
        costs = row
    return min(costs)


@pytest.fixture(scope="module")
def planted():
    """Return documents, synthetic benchmark items of varying length, and the ground-truth matches.

    Each document contains one item with up to 30% of its words edited.
    """
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (5, 7, 10, 15, 23, 36, 50, 150)]
    rows = []
    for doc_id in range(320):
        words = list(items[doc_id % len(items)])
        for _ in range(round(len(words) * rng.choice([0, 0.1, 0.2, 0.2, 0.3]))):
            position = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[position : position + (edit_type > 0)] = generate_words(
                rng, edit_type < 2
            )
        padding = [generate_words(rng, rng.choice([0, 15])) for _ in "ab"]
        rows.append((doc_id, " ".join(padding[0] + words + padding[1])))
    pairs = (
        (doc_id, item_id, text.split(), item)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
    )
    expected = {
        (doc_id, item_id, d)
        for doc_id, item_id, words, item in pairs
        if 5 * (d := distance(item, words)) <= len(item)
    }
    return (
        rows,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        expected,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_find_leaks_has_no_false_positives_and_high_recall(
    spark, monkeypatch, planted, block_bytes
):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    rows, items, expected = planted
    actual = set(
        collect_rows(
            find_leaks(documents(spark, rows), benchmark(spark, items)).drop("digest")
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 200
    assert {match for match in expected if match[2] == 0} <= actual


def test_embedding_maps_small_edit_distance_to_small_hamming_distance():
    rng = np.random.default_rng(1)
    words, unrelated = rng.integers(1 << 32, size=(2, 65), dtype=np.uint32) | 1
    windows = np.zeros((3, 65), np.uint32)
    windows[:, :64] = words[:64], np.delete(words, 3), unrelated[:64]
    embedded = windows.take(
        cgk.embed(windows, rng.integers(1 << 32, size=(100, 300), dtype=np.uint32) | 1)
    )
    edited_distance, unrelated_distance = (
        (embedded[..., 0] != embedded[..., i]).mean() for i in (1, 2)
    )
    assert (
        (windows[0] != windows[1]).mean() > 0.9
        and edited_distance < 0.3
        and unrelated_distance > 0.99
    )


def test_decontamination_ignores_case_punctuation_and_position_and_keeps_clean_rows(
    spark,
):
    passage = " ".join(generate_text(50).split()[:30])
    items = [
        (1, passage),
        (1, passage),
        (None, generate_text(51, 20)),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "again and " * 4),
    ]
    contaminated_rows = [
        (101, generate_text(52, 30_000) + " " + passage),
        (102, "“" + re.sub(r"\W+", " — ", passage.upper()) + "”"),
        (4, generate_text(51, 20)),
        (None, passage),
    ]
    df = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + contaminated_rows)
    )
    leaks = find_leaks(df, with_conflicting_columns(benchmark(spark, items)))
    report = contamination_report(df, leaks)
    expected = [
        (101, True, [1], 0),
        (102, True, [1], 0),
        (4, True, [], 0),
        (None, True, [1], 0),
        (12, True, [5], 0),
    ]
    assert_same_rows(report.where("contaminated"), expected)
    clean_df = drop_contaminated(df, leaks)
    assert report.count() == df.count() and clean_df.dtypes == df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in make_edge_case_documents() if row[0] != 12],
    )


def test_handles_empty_tables_and_rejects_invalid_edit_percent(spark, planted):
    rows, items, _ = planted
    assert collect_rows(find_leaks(documents(spark, rows), benchmark(spark, []))) == []
    assert (
        collect_rows(find_leaks(documents(spark, []), benchmark(spark, items[:1])))
        == []
    )
    with pytest.raises(ValueError, match="edit_percent"):
        find_leaks(documents(spark, []), benchmark(spark, []), edit_percent=50)
