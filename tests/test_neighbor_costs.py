"""Shuffle, memory and compute costs of neighbor search and neighborhood predictions."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.models import neighborhood
from tastemill.models.factors import FactorModel
from tastemill.operators import vector_search
from tastemill.sources.storage import materialize, create_local_df
from tests.support import assert_same_rows, measure_shuffle_bytes
from tests.test_searches import best, compute_expected_neighbors


def generate_sparse_ratings_df(spark, n_users, n_items, ratings_per_user):
    item = F.pmod(F.xxhash64("id"), F.lit(n_items))
    rating = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(9)) / 2 + 1
    pairs_df = spark.range(n_users * ratings_per_user).select(
        (F.col("id") % n_users).alias("user_id"), item.alias("item_id")
    )
    return materialize(pairs_df.distinct().withColumn("rating", rating))


def test_predict_avoids_shuffling_a_row_per_rating_and_neighbor(spark):
    ratings_df = generate_sparse_ratings_df(spark, 500, 20_000, 200)
    neighbors_df = spark.range(500 * 20).selectExpr(
        "id % 500 AS user_id",
        "(id + id div 500 + 1) % 500 AS neighbor_id",
        "sin(id) AS similarity",
    )
    model = neighborhood.NeighborhoodModel(ratings_df, neighbors_df)
    assert (
        measure_shuffle_bytes(spark, lambda: materialize(model.predict(ratings_df)))
        / (20 * ratings_df.count())
        < 5
    )


@pytest.mark.parametrize("key", ["user_id", "item_id"])
def test_predict_matches_numpy_for_long_and_short_rating_lists(spark, monkeypatch, key):
    monkeypatch.setattr(neighborhood, "LIST_CELLS", 6)
    rng = np.random.default_rng(1)
    ratings = rng.integers(1, 6, (20, 20)) * (rng.random((20, 20)) < 0.35) * 1.0
    similarity = rng.normal(size=(20, 20)) * (rng.random((20, 20)) < 0.3)
    similarity[0] = 0.0
    weights = similarity / np.maximum(abs(similarity).sum(axis=1, keepdims=True), 1e-12)
    expected = weights @ ratings if key == "user_id" else ratings @ weights.T

    def to_coo_rows(matrix, *others):
        return [
            (*idx, *(values[tuple(idx)] for values in (matrix, *others)))
            for idx in np.argwhere(matrix).tolist()
        ]

    ratings_df = create_local_df(
        spark, to_coo_rows(ratings), "user_id bigint, item_id bigint, rating double"
    )
    neighbors_df = create_local_df(
        spark,
        to_coo_rows(similarity),
        f"{key} bigint, neighbor_id bigint, similarity double",
    )
    assert_same_rows(
        neighborhood.NeighborhoodModel(ratings_df, neighbors_df).predict(ratings_df),
        to_coo_rows(ratings, expected),
    )


@pytest.mark.parametrize("key", ["user_id", "item_id"])
def test_recommend_matches_join_without_shuffling_individual_votes(
    spark, monkeypatch, key
):
    ratings_df = generate_sparse_ratings_df(spark, 2000, 2000, 30)
    neighbors_df = spark.range(2000 * 20).selectExpr(
        f"id % 2000 AS {key}",
        "(id + id div 2000 + 1) % 2000 AS neighbor_id",
        "1 + sin(id) AS similarity",
    )
    model = neighborhood.NeighborhoodModel(ratings_df, neighbors_df)
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(materialize(model.recommend()))
        )
        / (20 * ratings_df.count())
        < 12
    )
    monkeypatch.setattr(neighborhood, "TILE_VOTES", 100)
    assert_same_rows(results[0], model.recommend().collect())


def build_ring_model(spark, ratings_df, key="user_id"):
    neighbors_df = spark.range(2000 * 20).selectExpr(
        f"id % 2000 AS {key}",
        "(id + id div 2000 + 1) % 2000 AS neighbor_id",
        "0.5 + sin(id) AS similarity",
    )
    return neighborhood.NeighborhoodModel(ratings_df, neighbors_df)


def test_bias_is_removed_before_candidates_are_shuffled(spark, monkeypatch):
    model = build_ring_model(spark, generate_sparse_ratings_df(spark, 2000, 2000, 30))
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(materialize(model.recommend_without_bias()))
    )
    assert shuffle_bytes / (20 * model.matrix.count()) < 30
    monkeypatch.setattr(
        neighborhood.NeighborhoodModel,
        "_shortlists",
        lambda self, *_: self.candidates(),
    )
    assert_same_rows(results[0], model.recommend_without_bias().collect())


def test_preferences_are_applied_before_candidates_are_shuffled(spark, monkeypatch):
    model = build_ring_model(spark, generate_sparse_ratings_df(spark, 2000, 2000, 30))
    results = []
    catalog_df = spark.range(2000).selectExpr(
        "id % 1900 AS item_id", "concat('g', nullif(id % 10, 9)) AS genre"
    )
    preference_expr = "struct('weight.g' || (n * n % 7) AS preference_key, string((id + n) % 5 - 1) AS preference_value)"
    accounts_df = spark.range(2000).selectExpr(
        "id % 1900 AS user_id",
        f"transform(sequence(0, 5), n -> {preference_expr}) AS preferences",
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            materialize(model.recommend_by_preference(accounts_df, catalog_df))
        ),
    )
    assert shuffle_bytes / (20 * model.matrix.count()) < 30
    monkeypatch.setattr(
        neighborhood.NeighborhoodModel,
        "_shortlists",
        lambda self, *_: self.candidates(),
    )
    assert_same_rows(
        results[0], model.recommend_by_preference(accounts_df, catalog_df).collect()
    )


def test_join_fallback_applies_only_to_skewed_user(spark, monkeypatch):
    skewed_user_df = spark.range(1500).selectExpr(
        "-1L AS user_id", "id AS item_id", "1.0D + id % 5 AS rating"
    )
    model = build_ring_model(
        spark,
        materialize(
            generate_sparse_ratings_df(spark, 2000, 2000, 30).union(skewed_user_df)
        ),
        "item_id",
    )
    monkeypatch.setattr(neighborhood, "TILE_VOTES", 29_000)
    vote_counts = []
    original_tally = neighborhood.NeighborhoodModel._tally

    def spy_tally(self, votes_df):
        vote_counts.append(votes_df.count())
        return original_tally(self, votes_df)

    monkeypatch.setattr(neighborhood.NeighborhoodModel, "_tally", spy_tally)
    recommendations_df = materialize(model.recommend())
    assert vote_counts == [20 * 1500]
    monkeypatch.setattr(
        neighborhood.NeighborhoodModel,
        "_shortlists",
        lambda self, *_: self.candidates(),
    )
    assert_same_rows(recommendations_df, model.recommend().collect())


@pytest.mark.parametrize("key", ["user_id", "item_id"])
def test_only_shortlisted_candidates_are_scored_with_hub_vectors(
    spark, monkeypatch, key
):
    ratings_df = generate_sparse_ratings_df(spark, 200, 200, 20)
    neighbor_expr = (
        "IF(id < 600, id div 200, 3 + (id % 200 + id div 200) % 197) AS neighbor_id"
    )
    neighbors_df = spark.range(200 * 20).selectExpr(
        f"id % 200 AS {key}", neighbor_expr, "0.98 + sin(id) AS similarity"
    )
    model = neighborhood.NeighborhoodModel(ratings_df, neighbors_df)
    pair_counts = []
    original_predict = FactorModel.predict

    def spy_predict(self, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_predict(self, pairs_df, *args)

    monkeypatch.setattr(neighborhood.NeighborhoodModel, "_hubs", lambda self: [0, 1, 2])
    monkeypatch.setattr(FactorModel, "predict", spy_predict)
    candidates_df = materialize(model.candidates())
    assert_same_rows(
        model.recommend(), neighborhood._top_positive_items(candidates_df, 5).collect()
    )
    assert sum(pair_counts) < candidates_df.count() / 5


def generate_hot_item_ratings(n_users, n_items):
    """Generate skewed ratings: all users rate item 0, about a third rate item 1, and each rates a few others."""
    rng = np.random.default_rng(n_users)
    ratings = rng.uniform(1, 5, (n_users, n_items)) * (
        rng.random((n_users, n_items)) < 5 / n_items
    )
    ratings[:, :2] = rng.choice([1, 5], (n_users, 2)) * (
        rng.random((n_users, 2)) < [1, 0.33]
    )
    return ratings


def test_largest_norm_vectors_resolve_most_queries_before_cluster_fallback(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    fallback_counts = []
    original_exact_matches = vector_search._Index.exact_matches
    user_factors = rng.normal(size=(100, 10))
    item_factors = rng.normal(size=(4000, 10))
    user_factors[0], item_factors[2000:2500] = 0.0, item_factors[:500]

    def spy_exact_matches(index, queries_df):
        fallback_counts.append(queries_df.count())
        return original_exact_matches(index, queries_df)

    monkeypatch.setattr(vector_search, "MAX_BROADCAST_NUMBERS", 30_000)
    monkeypatch.setattr(vector_search._Index, "exact_matches", spy_exact_matches)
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
    )
    assert_same_rows(
        model.top_items(5),
        best(user_factors @ item_factors.T, np.ones((100, 4000), bool), 5),
    )
    assert 0 < sum(fallback_counts) < 10


def assert_nearest_by_cosine(actual, weights, k, n_queries):
    neighbors = compute_expected_neighbors(weights, weights > 0, k)
    expected = [
        (query, neighbor, overlap, score)
        for query, _, neighbor, score, overlap in neighbors
        if query < n_queries
    ]
    assert_same_rows(zip(*actual.to_pydict().values()), expected)


def cosine_similarity_terms(dot, u, v):
    return dot, u["size"] * v["size"]


def prepare_similarity_inputs(measure, weights):
    """Return the weights, row sizes, row offsets and similarity function for the given measure."""
    if measure == "jaccard":
        sizes = (weights > 0).sum(axis=1) * 1.0
        return (
            np.sign(weights),
            sizes,
            0 * sizes,
            lambda dot, u, v: (dot, u["size"] + v["size"] - dot),
        )
    if measure == "centred columns":
        means = weights.mean(axis=0)
        sizes = np.linalg.norm(weights - means, axis=1)
        offsets = weights @ means - means @ means / 2
        return (
            weights,
            sizes,
            offsets,
            lambda dot, u, v: (dot - u["offset"] - v["offset"], u["size"] * v["size"]),
        )
    sizes = np.linalg.norm(weights - weights.mean(axis=1, keepdims=True), axis=1)
    offsets = weights.sum(axis=1) / np.sqrt(weights.shape[1])
    return (
        weights,
        sizes,
        offsets,
        lambda dot, u, v: (dot - u["offset"] * v["offset"], u["size"] * v["size"]),
    )
