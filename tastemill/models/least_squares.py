"""Alternating least squares (ALS) with features that Spark's built-in ALS lacks.

Supports per-rating weights, per-iteration loss and warm starts from existing vectors. Iterative training uses packed
rating blocks. Single steps, and data with a hot key too large for one task, use joins instead: each id's normal
equations are plain sums, partially aggregated before the shuffle, so popular items do not cause task skew.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import elementwise, from_matrix, to_matrix
from tastemill.models.cell_blocks import Batch, CellBlocks
from tastemill.models.factors import FACTORS, SIDES, FactorModel
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.splitting import DEFAULT_SEED
from tastemill.sources.storage import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

CHAINED_PASSES = 8


class IterationStats(NamedTuple):
    """Training state after one ALS iteration; ``stalled`` counts consecutive iterations with little change in loss."""

    pass_no: int
    loss: float
    stalled: int
    is_last: bool


def gram_sums(size: int, weight: str = "1") -> Column:
    """Return an aggregate expression for the upper triangle of the sum of ``weight * features * features^T``."""
    sums = (
        f"sum({weight} * features[{i}] * features[{j}])"
        for i, j in zip(*np.triu_indices(size))
    )
    return F.expr(f"array({', '.join(sums)})")


def solve_side(
    observations: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    size: int,
    penalty: Column,
    base_gram: list[float] | None = None,
) -> DataFrame:
    """Solve one ridge regression per ``key``, holding the opposite side's factors fixed.

    For fixed vectors p, ``features`` solves ``(sum(weight p p^T) + base_gram + penalty I) x = sum(target p)``.
    ``penalty`` is an aggregate over the key's observations, and ``base_gram`` an upper triangle as in ``gram_sums``.
    ``explained`` is the reduction in weighted squared error compared with predicting 0.
    """
    normal_equations = (
        observations.join(fixed_factors, fixed_factors.columns[0])
        .groupBy(key)
        .agg(
            gram_sums(size, "weight").alias("gram"),
            elementwise("sum(target * features[{i}])", size).alias("moment"),
            penalty.cast("double").alias("penalty"),
        )
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.triu_indices(size)
        for batch in batches:
            gram = np.empty((batch.num_rows, size, size))
            moment = to_matrix(batch["moment"])[..., None]
            gram[:, rows, columns] = gram[:, columns, rows] = to_matrix(
                batch["gram"]
            ) + (base_gram or 0.0)
            solution, explained = _solve_ridge(
                gram, moment, batch["penalty"].to_numpy()[:, None, None]
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "features": from_matrix(solution),
                    "explained": explained,
                }
            )

    return normal_equations.mapInArrow(
        solve_partition, f"{key} bigint, features array<double>, explained double"
    )


def _solve_ridge(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    solution = np.linalg.solve(gram + penalty * np.eye(gram.shape[1]), moment)
    return solution[..., 0], (solution * (2 * moment - gram @ solution)).sum(
        axis=(1, 2)
    )


def _solve_batch(batch: Batch, regularization: float) -> tuple[np.ndarray, np.ndarray]:
    partners_t = batch.partners.swapaxes(1, 2)
    weight = batch.values["weight"]
    target = batch.values["target"]
    gram = partners_t @ (batch.partners * weight[..., None])
    return _solve_ridge(
        gram, partners_t @ target[..., None], regularization * weight.shape[1]
    )


def iterate_als(
    ratings: DataFrame,
    size: int,
    regularization: float,
    weight: Column,
    seed: int = DEFAULT_SEED,
    first: int = 1,
) -> Iterator[tuple[FactorModel, float]]:
    """Yield the model and its weighted MSE after each iteration, indefinitely; yield nothing if ``ratings`` is empty.

    As in Spark's ALS, regularization scales with each vector's rating count. Only the latest model is readable, as
    earlier models' tables are released. Iterations before ``first`` are not yielded. They run in groups of
    ``CHAINED_PASSES`` per query plan, which shuffles the packed ratings once and materializes only the final vectors.
    """
    weighted_df = ratings.select(
        *USER_ITEM_KEYS,
        weight.cast("double").alias("weight"),
        (weight * F.col("rating")).alias("target"),
    )
    observations, totals = materialize_with_metrics(
        weighted_df,
        weight=F.sum("weight"),
        target=F.sum("target"),
        squares=F.sum(F.col("target") ** 2 / F.col("weight")),
    )
    if not totals["rows"]:
        return
    init_mean = (abs(totals["target"] / totals["weight"]) / size) ** 0.5
    blocks = CellBlocks.build(observations, ("weight", "target"), size)

    def to_factor_table(side: str, vectors: DataFrame) -> DataFrame:
        return vectors.select(F.col("id").alias(f"{side}_id"), "features")

    def solve(side: str, fixed_side: str, fixed_factors: DataFrame) -> DataFrame:
        if blocks:
            return blocks.update(
                side,
                fixed_factors,
                partial(_solve_batch, regularization=regularization),
                ("explained",),
            )
        vectors = solve_side(
            observations,
            f"{side}_id",
            to_factor_table(fixed_side, fixed_factors),
            size,
            regularization * F.count("*"),
        )
        return vectors.withColumnRenamed(f"{side}_id", "id")

    initial_items = (
        FactorModel.random(observations, size, seed, mean=init_mean)
        .stacked()
        .where(F.col("side") == "item")
    )
    items = materialize(blocks.routed(initial_items) if blocks else initial_items)
    stale_dfs = []
    checkpoint_interval = CHAINED_PASSES if blocks else 1
    for iteration in range(1, first, checkpoint_interval):
        previous_items = items
        for _ in range(min(checkpoint_interval, first - iteration)):
            items = solve("item", "user", solve("user", "item", items))
        items = materialize(items)
        release(previous_items)
    while True:
        users = solve("user", "item", items)
        updated_items, metrics = materialize_with_metrics(
            solve("item", "user", users), explained=F.sum("explained")
        )
        release(*stale_dfs)
        stale_dfs, items = [items], updated_items
        loss = max(0.0, totals["squares"] - metrics["explained"]) / totals["weight"]
        yield FactorModel(
            to_factor_table("user", users), to_factor_table("item", items), size
        ), loss


def fit_weighted(
    ratings: DataFrame,
    weight: Column,
    size: int = FACTORS,
    regularization: float = 0.1,
    passes: int = 8,
) -> FactorModel:
    """Fit factors that minimize the squared error on ``ratings``, weighting each rating by ``weight``."""
    model = FactorModel.random(ratings, size, DEFAULT_SEED)
    for model, loss in islice(
        iterate_als(ratings, size, regularization, weight, first=passes), min(passes, 1)
    ):
        log.info("Weighted mean squared error: %.5f", loss)
    return model


def fit_until_converged(
    ratings: DataFrame,
    size: int = FACTORS,
    regularization: float = 0.01,
    tolerance: float = 0.001,
    patience: int = 5,
    max_iterations: int = 1000,
) -> tuple[FactorModel, list[IterationStats]]:
    """Train until the MSE changes by less than ``tolerance`` for ``patience`` consecutive iterations."""
    history = []
    for iteration, (model, loss) in zip(
        count(1), iterate_als(ratings, size, regularization, F.lit(1.0))
    ):
        stall_count = (
            history[-1].stalled + 1
            if history and abs(loss - history[-1].loss) < tolerance
            else 0
        )
        history.append(
            IterationStats(
                iteration,
                loss,
                stall_count,
                stall_count >= patience or iteration >= max_iterations,
            )
        )
        log.info("%s", history[-1])
        if history[-1].is_last:
            return model, history
    return FactorModel.random(ratings, size, DEFAULT_SEED), history


def fine_tune(
    model: FactorModel, ratings: DataFrame, proximal_weight: float = 5.0
) -> FactorModel:
    """Return fine-tuned factors for only the users and items in ``ratings``, updating users first, then items.

    Each vector minimizes the squared error on its new ratings plus ``proximal_weight`` times the squared norm of its
    update, so the error cannot increase and there is no learning rate to tune.
    """

    def update_factors(
        current_model: FactorModel, factors: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        key = factors.columns[0]
        residual = F.col("rating") - F.col("prediction")
        residuals = current_model.predict(ratings).select(
            *USER_ITEM_KEYS, F.lit(1.0).alias("weight"), residual.alias("target")
        )
        deltas = solve_side(
            residuals, key, fixed_factors, model.size, F.lit(proximal_weight)
        ).withColumnRenamed("features", "move")
        features = elementwise("features[{i}] + coalesce(move[{i}], 0)", model.size)
        return factors.join(deltas, key, "left").select(key, features.alias("features"))

    rated_ids = (
        ratings.select(*USER_ITEM_KEYS)
        .toDF(*SIDES)
        .unpivot([], list(SIDES), "side", "id")
        .distinct()
    )
    initial = FactorModel.unstack(
        materialize(model.stacked().join(rated_ids, ["side", "id"], "left_semi")),
        model.size,
    )
    user_tuned = FactorModel(
        materialize(update_factors(initial, initial.users, initial.items)),
        initial.items,
        model.size,
    )
    return FactorModel(
        user_tuned.users,
        update_factors(user_tuned, user_tuned.items, user_tuned.users),
        model.size,
    )
