"""Check sparse and dense neighbor search against a NumPy reference on every size-dependent code path."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.models import neighborhood
from tastemill.models.factors import FactorModel
from tastemill.operators import relational, vector_search
from tastemill.plans import neighborhood as neighborhood_plans
from tastemill.plans.shared_sql import FACTOR_VECTORS_CTE
from tastemill.sources.storage import materialize, create_local_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    to_pandas,
    collect_rows,
    run_sql,
)

SPARSE_SEARCH_CONFIGS = {
    "all rare": {},
    "some crowded": {"CROWD": 12},
    "all crowded": {"CROWD": 0},
    "a grid of blocks": {"CROWD": 12, "BLOCK_ENTRIES": 150},
    "a grid of packs": {
        "CROWD": 30,
        "PACK_ENTRIES": 40,
        "ASKING_PACKS": 9,
        "OFFERED_PACKS": 11,
    },
    "giant owners": {"CROWD": 30, "TILE_PRODUCTS": 400},
}


@pytest.fixture(scope="module")
def dense():
    """Return a rating matrix with a hot item, a user with constant ratings, and groups of identical users and items."""
    rng = np.random.default_rng(3)
    ratings = (
        rng.integers(2, 11, (90, 40))
        / 2
        * (rng.random((90, 40)) < np.geomspace(0.9, 0.04, 40))
    )
    ratings[60:] = ratings[59]
    ratings[:, 34:] = ratings[:, 33:34]
    ratings[0] = 3.0
    ratings[1] = rng.integers(1, 6, 40)
    return ratings


def create_ratings_df(spark, ratings):
    rows = [
        (int(user), int(item), ratings[user, item])
        for user, item in zip(*np.nonzero(ratings))
    ]
    return create_local_df(spark, rows, "user_id bigint, item_id bigint, rating double")


def best(scores, allowed, k):
    """Return ``(row, rank, column, score)`` for the top ``k`` allowed columns of each row."""
    return [
        (row, rank, column, float(scores[row, column]))
        for row in range(len(scores))
        for rank, column in enumerate(
            sorted(
                np.flatnonzero(allowed[row]).tolist(),
                key=lambda column: -round(scores[row, column], 9),
            )[:k],
            1,
        )
    ]


def compute_expected_neighbors(vectors, observed, k, allowed=True):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = np.divide(
        vectors, norms, out=np.zeros_like(vectors), where=norms > 0
    )
    overlap = observed.astype(int) @ observed.T
    neighbors = best(
        unit_vectors @ unit_vectors.T,
        (overlap > 0) & ~np.eye(len(overlap), dtype=bool) & allowed,
        k,
    )
    return [(*row, int(overlap[row[0], row[2]])) for row in neighbors]


def generate_power_law_ratings(n_users, n_items, ratings_per_user, exponent):
    """Generate a fixed number of ratings per user, with item popularity decaying as ``rank ** -exponent``."""
    rng = np.random.default_rng(n_users)
    rated_items = np.argsort(
        rng.exponential(size=(n_users, n_items)) * np.arange(1, n_items + 1) ** exponent
    )[:, :ratings_per_user]
    ratings = np.zeros((n_users, n_items))
    np.put_along_axis(
        ratings, rated_items, rng.integers(1, 6, rated_items.shape), axis=1
    )
    return ratings[:, ratings.any(axis=0)]


def compute_top_similarities(ratings, n_users):
    """Return the 20 highest similarities for each of the first ``n_users`` users."""
    centered = ratings - ratings.mean(axis=1, keepdims=True)
    unit_vectors = centered / np.linalg.norm(centered, axis=1, keepdims=True)
    return -np.sort(
        3 * np.eye(n_users, len(unit_vectors))
        - unit_vectors[:n_users] @ unit_vectors.T,
        axis=1,
    )[:, :20]


@pytest.mark.parametrize(
    "shape", [(10_000, 500, 10, 1.0), (20_000, 200, 8, 0.8)], ids=str
)
def test_approximate_neighbors_stay_accurate_with_skewed_item_popularity(spark, shape):
    ratings = generate_power_law_ratings(*shape)
    neighbors_df = neighborhood.similar_users(
        materialize(create_ratings_df(spark, ratings)), exact=False
    ).where("user_id < 500")
    assert (
        0.93
        < to_pandas(neighbors_df).similarity.sum()
        / compute_top_similarities(ratings, 500).sum()
        <= 1 + 1e-9
    )


def create_catalog_df(spark, has_tag):
    rows = [
        (item, ",".join(f"t{tag}" for tag in np.flatnonzero(row)))
        for item, row in enumerate(has_tag)
    ]
    return create_local_df(spark, rows, "item_id bigint, tags string")


def jaccard(has_tag):
    overlap = has_tag.astype(int) @ has_tag.T
    tag_counts = has_tag.sum(axis=1)
    return overlap, overlap / np.maximum(tag_counts[:, None] + tag_counts - overlap, 1)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_BROADCAST_NUMBERS": 100},
        {"MAX_BROADCAST_NUMBERS": 100, "TILE_ROWS": 100},
    ],
    ids=["broadcast", "clusters", "cut clusters"],
)
def test_top_items_excludes_known_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(4)
    user_factors = rng.integers(-8, 9, (150, 4)) / 4
    item_factors = rng.integers(-8, 9, (900, 4)) / 4
    user_factors[0], item_factors[300:600] = 0.0, 2.0
    is_rated = rng.random((150, 900)) < 0.02
    is_rated[1], is_rated[2, :897], is_rated[3, 300:600] = True, True, True

    model = FactorModel(
        create_local_df(
            spark,
            enumerate(user_factors.tolist()),
            "user_id bigint, features array<double>",
        ),
        create_local_df(
            spark,
            enumerate(item_factors.tolist()),
            "item_id bigint, features array<double>",
        ),
        size=4,
    )
    assert_same_rows(
        model.top_items(5, without=create_ratings_df(spark, is_rated.astype(float))),
        best(user_factors @ item_factors.T, ~is_rated, 5),
    )
    assert_same_rows(
        model.top_users(3),
        best(item_factors @ user_factors.T, np.ones((900, 150), bool), 3),
    )


@pytest.mark.parametrize("hubs", [3, 64])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (neighborhood_plans.user_cf_recommend, neighborhood_plans.USER_BASED_LISTS_SQL),
        (neighborhood_plans.item_cf_recommend, neighborhood_plans.ITEM_BASED_LISTS_SQL),
    ],
    ids=["user-based", "item-based"],
)
def test_hub_search_matches_join_based_recommendations(
    spark, odd_dir, monkeypatch, query, sql, hubs
):
    monkeypatch.setattr(neighborhood, "HUB_FAN_OUT", 0)
    monkeypatch.setattr(neighborhood, "MAX_HUBS", hubs)
    monkeypatch.setattr(relational, "JOIN_BLOCK_ROWS", 5)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_block_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "JOIN_BLOCK_ROWS", 100)
    neighbors_df = spark.range(4000).select(
        (F.col("id") % 2 * F.col("id")).alias("neighbor_id"),
        F.col("id").alias("user_id"),
    )
    joined_df = relational.join_in_blocks(
        neighbors_df, neighbors_df.toDF("neighbor_id", "item_id"), "neighbor_id"
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 * 2000 + 2000 and max(
        partition_sizes
    ) < 0.35 * sum(partition_sizes)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.01") if request.param == "sample" else odd_dir


def read_vectors(folder, side):
    ids, vectors = zip(
        *sorted(run_sql(f"WITH {FACTOR_VECTORS_CTE} FROM {side}_vectors", folder))
    )
    return np.array(ids), np.array(vectors)


def assert_approximate_top_k(top_k_pdf, row_ids, column_ids, scores):
    query_ids, ranks, match_ids, actual_scores = (
        top_k_pdf[name].to_numpy() for name in top_k_pdf.columns
    )
    rows = np.searchsorted(row_ids, query_ids)
    columns = np.searchsorted(column_ids, match_ids)
    assert actual_scores == pytest.approx(scores[rows, columns])
    assert sorted(zip(rows, ranks)) == [
        (row, rank) for row in range(len(row_ids)) for rank in range(1, 11)
    ]
    assert len(set(zip(rows, columns))) == len(top_k_pdf)
    assert (actual_scores >= np.sort(scores, axis=1)[rows, -10] - 1e-9).mean() >= 0.9
