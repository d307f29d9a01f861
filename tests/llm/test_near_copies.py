"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import near_copies, selection
from tastemill.llm.components import connected_components
from tastemill.llm.near_copies import drop_near_copies, similarity_classes
from tastemill.llm.token_groups import Group, build_group, match_by_jaccard
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_near_duplicates(rows, width, percent):
    def extract_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


def generate_near_duplicate_clusters():
    """Generate chain and star clusters of edited copies above and below the thresholds, many sharing one passage."""
    rng, texts = random.Random(2), []
    shared_passage = generate_words(rng, 70)
    for cluster in range(12):
        words = generate_words(rng, rng.choice([8, 40, 150])) + shared_passage * (
            cluster % 2
        )
        for _ in range(60 if cluster == 1 else 12):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(1, 2)
                )
            words = edited if cluster % 3 == 0 else words
            texts.append(" ".join(edited))
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def classes(df, *args):
    return similarity_classes(df, *args).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 40)])
def test_components_and_link_counts_match_brute_force(spark, width, percent):
    rows = generate_near_duplicate_clusters() + make_edge_case_documents()
    result = classes(with_conflicting_columns(documents(spark, rows)), width, percent)
    assert_same_rows(result, brute_force_near_duplicates(rows, width, percent))


def test_small_group_and_lane_sizes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(near_copies, "LANE_GROUPS", 2)
    rows = (
        generate_near_duplicate_clusters()
        + generate_near_duplicate_clusters()[20:21] * 30
    )
    assert_same_rows(
        classes(documents(spark, rows), 3, 90, 5_000),
        brute_force_near_duplicates(rows, 3, 90),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    assert_same_rows(
        classes(documents(spark, rows), 1, 90),
        [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)],
    )


def test_large_templated_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    node_counts = []
    original_groups = near_copies._groups
    monkeypatch.setattr(
        near_copies,
        "_groups",
        lambda nodes: node_counts.append(nodes.count()) or original_groups(nodes),
    )
    template = generate_text(1, 100)
    short_text = generate_text(2, 12)
    # The two short variants match their template but not each other.
    rows = [(n, f"{template} stamp{n}") for n in range(3000)] + [
        (-1, short_text),
        (-2, f"{short_text} x"),
        (-3, f"{short_text} y"),
    ]
    expected = [(n, 99, 0, 2999) for n in range(3000)] + [
        (-1, 10, -3, 2),
        (-2, 11, -3, 1),
        (-3, 11, -3, 1),
    ]
    assert_same_rows(classes(documents(spark, rows), 3, 90), expected)
    assert node_counts[0] < 100


def test_group_is_pruned_when_union_overlap_is_below_threshold():
    def make_group(first_node, *token_sets):
        members = {
            "node": range(first_node, first_node + len(token_sets)),
            "n_shingles": list(map(len, token_sets)),
            "copies": [1] * len(token_sets),
            "n_probes": [1] * len(token_sets),
            "tokens": [np.array(tokens, np.int64).tobytes() for tokens in token_sets],
        }
        return Group.read(build_group(pa.table(members))["body"][0].as_py())

    queries = make_group(0, range(10), range(5, 15))
    target = make_group(2, range(6, 15), range(8, 20))
    assert match_by_jaccard(queries, target, 90).tolist() == [
        [False, False],
        [True, False],
    ]
    assert not match_by_jaccard(queries, target._replace(holders=None), 95).any()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_component_and_preserves_schema(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = make_edge_case_documents()
    df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_copies(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for i, row in enumerate(rows) if i not in (4, 6, 7, 8, 10)],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_copies(documents(spark, []))) == []
