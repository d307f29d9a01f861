"""Shuffle and memory costs of training, and model equivalence across execution strategies."""

import cProfile
import pstats
import tracemalloc
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastemill.models import cell_blocks, descent, least_squares
from tastemill.models.factors import FactorModel
from tastemill.sources.storage import materialize
from tests.support import assert_same_rows, session_settings, measure_shuffle_bytes
from tests.test_models import assert_same_model
from tests.test_neighbor_costs import generate_sparse_ratings_df


@pytest.fixture(scope="module")
def cells(spark):
    return generate_sparse_ratings_df(spark, 1000, 1000, 30)


def test_als_iteration_avoids_shuffling_rows_or_normal_equations(spark, cells):
    iterations = least_squares.iterate_als(cells, 10, 0.01, F.lit(1))
    next(iterations)
    assert measure_shuffle_bytes(spark, lambda: next(iterations)) / cells.count() < 50


def test_blocked_weighted_als_matches_join_fallback(cells, monkeypatch):
    def fit():
        *_, last = islice(
            least_squares.iterate_als(cells, 3, 0.1, 1 + F.col("item_id") % 3), 2
        )
        return last

    monkeypatch.setattr(cell_blocks, "PACK_CELLS", 4000)
    monkeypatch.setattr(cell_blocks, "BLOCK_CELLS", 7000)
    block_model, block_loss = fit()
    monkeypatch.setattr(cell_blocks, "MAX_ID_CELLS", 30)
    assert cell_blocks.CellBlocks.build(cells, ("rating",), 3) is None
    join_model, join_loss = fit()
    assert block_loss == pytest.approx(join_loss, rel=1e-9)
    assert_same_model(block_model, join_model, 1e-9)


def test_gradient_descent_avoids_shuffling_a_vector_per_rating(spark):
    ratings_df = generate_sparse_ratings_df(spark, 1000, 1000, 60)
    model = FactorModel.random(ratings_df, 10, seed=1).materialized()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: descent.run_gradient_descent(model, ratings_df, steps=2)
            )
            / ratings_df.count()
            < 80
        )


def test_blocked_gradient_descent_matches_join_based_steps(cells):
    model = (
        FactorModel.random(cells, 3, seed=1, deviation=1.0)
        .materialized()
        .where(users="user_id > 9")
    )
    train_df = cells.where("item_id > 9")
    actual_model, history = descent.run_gradient_descent(
        model, train_df, steps=2, rate=0.1, regularization=0.5
    )
    intermediate_model, first_metrics = descent.gradient_step(model, train_df, 0.1, 0.5)
    expected_model, second_metrics = descent.gradient_step(
        intermediate_model, train_df, 0.1, 0.5
    )
    assert_same_rows(
        history,
        [
            first_metrics,
            second_metrics,
            descent.gradient_step(expected_model, train_df, 0.0)[1],
        ],
    )
    assert_same_model(actual_model, expected_model, 1e-9)


def test_vector_join_uses_single_precision_only_when_lossless(spark):
    ratings_df = generate_sparse_ratings_df(spark, 5000, 100, 4)
    rounded_features = F.when(
        F.col("id") % 50 > 0, F.col("features").cast("array<float>")
    ).otherwise(F.col("features"))
    vectors_df = (
        FactorModel.random(ratings_df, 100, seed=1)
        .stacked()
        .withColumn("features", rounded_features)
    )
    model = FactorModel.unstack(materialize(vectors_df), 100)
    results = []
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(materialize(model.with_vectors(ratings_df)))
        )
    assert shuffle_bytes / (ratings_df.count() + vectors_df.count()) < 480
    assert (
        results[0].join(model.users, "user_id").where("user_vector = features").count()
        == ratings_df.count()
    )


def test_fit_weighted_avoids_reshuffling_ratings_each_iteration(spark):
    ratings_df = generate_sparse_ratings_df(spark, 300, 300, 200)
    models = []
    weight = 1 + F.col("item_id") % 3
    iterations = least_squares.iterate_als(ratings_df, 2, 0.1, weight)
    iteration_shuffle_bytes = [
        measure_shuffle_bytes(spark, lambda: models.append(next(iterations)[0]))
        for _ in range(4)
    ]
    fit_shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: models.append(
            least_squares.fit_weighted(ratings_df, weight, 2, passes=4)
        ),
    )
    assert fit_shuffle_bytes < sum(iteration_shuffle_bytes[:3])
    assert_same_model(*models[-2:], 1e-9)
