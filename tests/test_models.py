"""Tests for the learning algorithms, using NumPy reference results and synthetic low-rank ratings."""

from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.models import descent, least_squares, triplet
from tastemill.models.external import predict_with_external_model
from tastemill.models.factors import FactorModel
from tastemill.models.importance import feature_importances
from tastemill.operators.metrics import compute_triplet_losses
from tastemill.operators.ratings import USER_ITEM_KEYS, RatingEffects
from tastemill.operators.splitting import train_test_split, part
from tastemill.sources.storage import (
    list_child_names,
    materialize,
    scratch_path,
    scratch_scope,
    create_local_df,
    get_size_bytes,
)
from tests.support import assert_same_rows, to_pandas, collect_rows

FIRST_USER_ID = 2**40


@pytest.fixture(scope="module")
def cells(spark):
    """Generate ratings from three latent factors, with 64-bit user IDs, a user who rated every item and an item rated by every user."""
    rng = np.random.default_rng(6)
    ratings = np.clip(
        3
        + rng.normal(0, 0.8, (200, 3)) @ rng.normal(0, 0.8, (3, 100))
        + rng.normal(0, 0.1, (200, 100)),
        1,
        5,
    )
    is_rated = rng.random(ratings.shape) < 0.2
    is_rated[0], is_rated[:, 0] = True, True
    rows = [
        (FIRST_USER_ID + int(user), int(item), ratings[user, item])
        for user, item in zip(*np.nonzero(is_rated))
    ]
    return materialize(
        train_test_split(
            create_local_df(
                spark, rows, "user_id bigint, item_id bigint, rating double"
            ),
            USER_ITEM_KEYS,
        )
    )


def collect_vectors(df):
    return {key: np.array(values) for key, values in collect_rows(df)}


def assert_same_model(left, right, tolerance):
    for side in ("users", "items"):
        left_vectors, right_vectors = (
            collect_vectors(getattr(model, side)) for model in (left, right)
        )
        assert left_vectors.keys() == right_vectors.keys() and all(
            np.allclose(left_vectors[key], right_vectors[key], atol=tolerance)
            for key in left_vectors
        )


def test_scratch_storage_stays_bounded_across_iterations(spark, cells):
    with scratch_scope(spark):
        scratch_dir = scratch_path(spark, "probe").rpartition("/")[0]
        sizes = [
            get_size_bytes(spark, scratch_dir)
            for _ in islice(least_squares.iterate_als(cells, 2, 0.1, F.lit(1)), 8)
        ]
        table_count = len(list_child_names(spark, scratch_dir))
        descent.run_gradient_descent(
            FactorModel.random(cells, 2, seed=1), cells, steps=6
        )
        triplet.fit_triplets(
            triplet.binarize_ratings(cells), size=2, passes=6, steps_per_pass=1
        )
        assert (
            sizes[-1] < 1.05 * sizes[1]
            and len(list_child_names(spark, scratch_dir)) == table_count + 3 + 4
        )


def test_als_reports_correct_weighted_loss(cells):
    weight = 1 + F.col("item_id") % 3
    (_, first_loss), (model, second_loss) = islice(
        least_squares.iterate_als(cells, 4, 0.01, weight), 2
    )
    pdf = to_pandas(model.predict(cells).withColumn("weight", weight))
    assert (
        first_loss
        > second_loss
        == pytest.approx(
            np.average((pdf.rating - pdf.prediction) ** 2, weights=pdf.weight)
        )
    )


def test_regularized_gradient_step_matches_numpy(cells):
    model = FactorModel.random(cells, 3, seed=1, deviation=1.0).materialized()
    pdf = to_pandas(model.with_vectors(cells.where("item_id = 5")))
    user_vectors = np.array(pdf.user_vector.tolist())
    item_vector = pdf.item_vector[0]
    errors = pdf.rating.to_numpy() - user_vectors @ item_vector
    updated_model, initial_metrics = descent.gradient_step(
        model, cells.where("item_id = 5"), rate=0.1, regularization=0.5
    )
    assert initial_metrics.loss == pytest.approx(errors @ errors)
    assert collect_vectors(updated_model.items)[5] == pytest.approx(
        item_vector + 0.2 * (errors @ user_vectors / len(pdf) - 0.5 * item_vector)
    )
    assert (
        collect_vectors(updated_model.items)[6] == collect_vectors(model.items)[6]
    ).all()


def test_learning_rate_schedules():
    assert [
        descent.decay_schedule(1.0, 1.0)(epoch) for epoch in range(4)
    ] == pytest.approx([1, 1 / 2, 1 / 6, 1 / 24])
    assert [descent.linear_schedule(1.0, 0.0, 4)(epoch) for epoch in range(4)] == [
        1,
        0.75,
        0.5,
        0.25,
    ]
    assert [
        descent.piecewise_constant_schedule(1.0, {2: 0.1})(epoch) for epoch in range(4)
    ] == [1, 1, 0.1, 0.1]


def test_factor_model_upserts_and_filters_vectors(spark):
    def make_vectors_df(*rows):
        return create_local_df(
            spark, rows, "side string, id bigint, features array<double>"
        )

    model = FactorModel.unstack(
        make_vectors_df(("user", 1, [1.0]), ("user", 2, [1.0]), ("item", 1, [2.0])),
        size=1,
    )
    updated_model = model.updated(
        make_vectors_df(("user", 1, [3.0]), ("item", 9, [5.0]))
    ).where(users="user_id = 1")
    assert_same_rows(updated_model.top_items(3), [(1, 1, 9, 15.0), (1, 2, 1, 6.0)])
    with pytest.raises(ValueError, match="1 finite numbers"):
        model.updated(make_vectors_df(("user", 1, [1.0, 2.0])))


def test_external_model_scores_valid_vectors_in_batches(spark):
    def load_model():
        return lambda matrix: matrix.sum(axis=1) if len(matrix) <= 2 else None

    vectors = [[1.0, 2.0], None, [1.0], [np.nan, 1.0], [3.0, 4.0]]
    df = create_local_df(
        spark, enumerate(vectors), "id int, features array<double>"
    ).coalesce(1)
    scored_df = predict_with_external_model(df, "features", 2, load_model, batch_size=2)
    assert_same_rows(
        scored_df.select("id", "prediction"), enumerate([3.0, None, None, None, 7.0])
    )


def test_feature_importances_rank_signal_first_regardless_of_scale(spark):
    signal, noise = np.random.default_rng(9).normal(size=(2, 500))
    rows = [(1e-6 * x, 1e6 * y, None, x) for x, y in zip(signal, noise)] + [
        (None, None, None, 0.0)
    ]
    df = create_local_df(
        spark, rows, "signal double, noise double, absent double, target double"
    )
    names, importances, ranks = zip(
        *collect_rows(feature_importances(df, ["absent", "noise", "signal"], "target"))
    )
    assert (
        names[0] == "signal"
        and importances[0] > 0.95
        and sum(importances) == pytest.approx(1)
        and ranks == (1, 2, 3)
    )


def test_saved_rating_effects_undo_centering_and_scaling(spark, cells, tmp_path):
    normalized_df = RatingEffects.fit(cells).save(str(tmp_path)).remove_from(cells)
    effects = RatingEffects.load(spark, str(tmp_path))
    restored_df = effects.undo_centering(normalized_df, "user_centered").withColumn(
        "unit_scaled", effects.undo_unit_scaling(F.col("unit_scaled"))
    )
    pdf = to_pandas(restored_df)
    assert np.allclose(pdf.user_centered, pdf.rating) and np.allclose(
        pdf.unit_scaled, pdf.rating
    )
