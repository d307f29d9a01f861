"""Gradient descent for factor models. Each step is materialized before the next.

A single step takes two joins and one aggregation. Repeated steps on the same ratings use packed blocks instead.
"""

import logging
import math
import random
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot, elementwise, sum_over_elements
from tastemill.models.cell_blocks import Batch, CellBlocks
from tastemill.models.factors import FACTORS, SIDES, FactorModel
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.relational import union_all
from tastemill.operators.splitting import DEFAULT_SEED, assign_random_fold
from tastemill.sources.files import write_parquet
from tastemill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_path,
)

log = logging.getLogger(__name__)

Schedule = Callable[[int], float]


class LossStats(NamedTuple):
    """A model's sum of squared errors on a set of ratings, and the squared norms of its user and item factors."""

    loss: float
    user_square_sum: float
    item_square_sum: float


class EpochStats(NamedTuple):
    """One epoch's hyperparameters and training RMSE, measured on each mini-batch before its update."""

    epoch: int
    learning_rate: float
    regularization: float
    training_rmse: float


def decay_schedule(start: float, decay: float) -> Schedule:
    """Return a schedule that begins at ``start`` and divides the previous value by ``1 + decay * epoch`` each epoch."""
    return lambda epoch: start / math.prod(1 + decay * i for i in range(epoch + 1))


def linear_schedule(start: float, end: float, epochs: int) -> Schedule:
    """Return a schedule that changes linearly from ``start``, reaching ``end`` after ``epochs`` epochs."""
    return lambda epoch: start + (end - start) * epoch / epochs


def piecewise_constant_schedule(
    start: float, milestones: Mapping[int, float]
) -> Schedule:
    """Return a schedule that begins at ``start`` and switches to each value in ``milestones`` at its epoch."""
    values = {0: start, **milestones}
    return lambda epoch: values[
        max(milestone for milestone in values if milestone <= epoch)
    ]


def gradient_step(
    model: FactorModel, ratings: DataFrame, rate: float, regularization: float = 0.0
) -> tuple[FactorModel, LossStats]:
    """Update all vectors simultaneously, each by one gradient step on the mean squared error of its own ratings.

    Vectors without ratings are unchanged. Also returns the loss statistics from *before* the step, at no extra cost.
    """
    errors = model.with_vectors(ratings).withColumn(
        "error", F.col("rating") - model.score()
    )
    stack_expr = "stack(2, 'user', user_id, item_vector, 'item', item_id, user_vector) AS (side, id, other)"
    gradient_terms = errors.selectExpr("error", stack_expr)
    # Union the current vectors into the same aggregation to avoid a join afterwards.
    pre_step = "sum(features[{i}])"
    delta_expr = (
        f"{2 * rate}D * (avg(error * other[{{i}}]) - {regularization}D * {pre_step})"
    )
    updated_df = (
        gradient_terms.unionByName(model.stacked(), allowMissingColumns=True)
        .groupBy("side", "id")
        .agg(
            elementwise(f"{pre_step} + coalesce({delta_expr}, 0)", model.size).alias(
                "features"
            ),
            sum_over_elements(f"{pre_step} * {pre_step}", model.size).alias("squares"),
            F.expr("sum(error * error)").alias("loss"),
        )
    )
    vectors, pre_step = _materialize_step(updated_df)
    return FactorModel.unstack(vectors, model.size), pre_step


def _materialize_step(updated_df: DataFrame) -> tuple[DataFrame, LossStats]:
    """Materialize the updated vectors and sum their pre-step ``loss`` and ``squares``."""

    def sum_for_side(column: str, side: str) -> Column:
        return F.expr(f"coalesce(sum(if(side = '{side}', {column}, 0)), 0)")

    vectors, metrics = materialize_with_metrics(
        updated_df,
        loss=sum_for_side("loss", "user"),
        users=sum_for_side("squares", "user"),
        items=sum_for_side("squares", "item"),
    )
    return vectors, LossStats(metrics["loss"], metrics["users"], metrics["items"])


def _step_batch(
    batch: Batch, rate: float, regularization: float
) -> tuple[np.ndarray, ...]:
    errors = batch.values["rating"] - np.einsum("ick,ik->ic", batch.partners, batch.own)
    descent_direction = (
        np.einsum("ick,ic->ik", batch.partners, errors) / errors.shape[1]
    )
    updated = batch.own + 2 * rate * (descent_direction - regularization * batch.own)
    return updated, (batch.own**2).sum(axis=1), (errors**2).sum(axis=1)


def _step_in_blocks(
    blocks: CellBlocks,
    vectors: DataFrame,
    size: int,
    rate: float,
    regularization: float,
) -> DataFrame:
    kernel = partial(_step_batch, rate=rate, regularization=regularization)
    side_dfs = [
        vectors.where((F.col("side") == side) & F.isnotnull("routes")) for side in SIDES
    ]
    updated_dfs = (
        blocks.update(
            side, partner_vectors, kernel, ("squares", "loss"), current_vectors
        )
        for side, current_vectors, partner_vectors in zip(
            SIDES, side_dfs, side_dfs[::-1]
        )
    )
    metric_cols = dot("features", "features", size).alias("squares"), F.lit(0.0).alias(
        "loss"
    )
    return union_all(
        [
            *updated_dfs,
            vectors.where(F.isnull("routes")).select(
                "side", "id", "routes", "features", *metric_cols
            ),
        ]
    )


def _build_cell_blocks(model: FactorModel, ratings: DataFrame) -> CellBlocks | None:
    """Pack the ratings of known users and items; return None if they cannot be packed or the model has duplicate ids."""
    if not model.stacked().groupBy("side", "id").count().where("count > 1").isEmpty():
        return None
    matched_df = materialize(
        ratings.join(model.users, "user_id", "left_semi").join(
            model.items, "item_id", "left_semi"
        )
    )
    blocks = CellBlocks.build(matched_df, ("rating",), model.size)
    release(matched_df)
    return blocks


def run_gradient_descent(
    model: FactorModel,
    ratings: DataFrame,
    steps: int = 10,
    rate: float = 0.01,
    regularization: float = 0.0,
) -> tuple[FactorModel, list[LossStats]]:
    """Run full-batch gradient descent; return the final model and loss statistics at the start and after each step."""
    ratings, history = materialize(ratings), []
    if blocks := _build_cell_blocks(model, ratings):
        vectors = materialize(blocks.routed(model.stacked()))
        for _ in range(steps):
            updated_df = _step_in_blocks(
                blocks, vectors, model.size, rate, regularization
            )
            previous, (vectors, pre_step_stats) = vectors, _materialize_step(updated_df)
            history.append(pre_step_stats)
            release(previous)
        metrics_df, final_stats = _materialize_step(
            _step_in_blocks(blocks, vectors, model.size, 0.0, 0.0).select(
                "side", "squares", "loss"
            )
        )
        release(metrics_df)
        return FactorModel.unstack(vectors, model.size), [*history, final_stats]
    for step in range(steps):
        previous, (model, pre_step_stats) = model, gradient_step(
            model, ratings, rate, regularization
        )
        history.append(pre_step_stats)
        if step:
            previous.release()
    return model, [*history, gradient_step(model, ratings, rate=0.0)[1]]


def fit_minibatches(
    ratings: DataFrame,
    learning_rate: Schedule,
    regularization: Schedule,
    epochs: int,
    num_batches: int,
    size: int = FACTORS,
    seed: int = DEFAULT_SEED,
) -> tuple[FactorModel, list[EpochStats]]:
    """Train from a random initialization, taking one step on each of ``num_batches`` random mini-batches per epoch."""
    batched_df = ratings.withColumn(
        "batch", assign_random_fold(USER_ITEM_KEYS, num_batches, seed + 1)
    )
    batched_df = write_parquet(
        batched_df, scratch_path(ratings.sparkSession, "batches"), ["batch"]
    )
    num_ratings, mean = batched_df.agg(F.count("*"), F.avg("rating")).first()
    # Initialize predictions near the mean rating so the first epochs are not spent learning it.
    model = FactorModel.random(
        batched_df, size, seed, mean=(abs(mean or 0.0) / size) ** 0.5
    ).materialized()

    history, rng = [], random.Random(seed)
    for epoch in range(epochs if num_ratings else 0):
        rate = learning_rate(epoch)
        penalty = regularization(epoch)
        loss = 0.0
        for batch in rng.sample(range(num_batches), num_batches):
            previous, (model, pre_step_stats) = model, gradient_step(
                model, batched_df.where(F.col("batch") == batch), rate, penalty
            )
            previous.release()
            loss += pre_step_stats.loss
        history.append(
            EpochStats(epoch + 1, rate, penalty, (loss / num_ratings) ** 0.5)
        )
        log.info("%s", history[-1])
    return model, history
