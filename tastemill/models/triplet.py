"""Triplet-loss embeddings that place users closer to the items they like than to those they dislike.

The loss for a user, a positive (liked) item and a negative (disliked) item is
``max(0, distance(positive) - distance(negative) + margin)``. Triplets are never enumerated: each step pairs every
rating with a newly sampled opposite-label rating from the same user, so a step is linear in the number of ratings.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.models.factors import SIDES, FactorModel
from tastemill.models.tiles import CHUNK_CELLS, Tile, Tiling, chunks_by_row, sum_by_row
from tastemill.operators.ratings import DISLIKED_UP_TO, LIKED_FROM, USER_ITEM_KEYS
from tastemill.operators.relational import join_aggregates
from tastemill.operators.splitting import DEFAULT_SEED
from tastemill.sources.storage import materialize, release

MARGIN = 1.0


def binarize_ratings(ratings: DataFrame) -> DataFrame:
    """Convert ratings to ``user_id, item_id, is_positive``, dropping neutral ratings."""
    non_neutral = ratings.where(
        (F.col("rating") >= LIKED_FROM) | (F.col("rating") <= DISLIKED_UP_TO)
    )
    return non_neutral.select(
        *USER_ITEM_KEYS, (F.col("rating") >= LIKED_FROM).alias("is_positive")
    )


def fit_triplets(
    ratings: DataFrame,
    size: int = 50,
    passes: int = 5,
    steps_per_pass: int = 10,
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Learn embeddings from the output of ``binarize_ratings`` for users and items in at least one triplet."""
    user_flags = ratings.groupBy("user_id").agg(
        (F.min("is_positive") < F.max("is_positive")).alias("has_both")
    )
    eligible = join_aggregates(
        ratings, user_flags.where("has_both"), "user_id", "left_semi"
    )
    labelled = materialize(
        eligible.select(
            *USER_ITEM_KEYS, F.col("is_positive").cast("int").alias("label")
        )
    )
    tiling = Tiling.by(labelled, "user")
    vectors = FactorModel.random(labelled, size, seed, deviation=0.02).stacked()
    kernel = partial(_train_tile, steps=steps_per_pass, rate=rate)
    for pass_idx in range(passes):
        # Repartition users that span multiple tiles on each pass, so any two of their ratings can share a tile.
        if pass_idx and tiling.has_parts:
            release(tiling.cells, tiling.routes)
            tiling = Tiling.by(labelled, "user", pass_idx)
        vectors = tiling.train(vectors, kernel, list(SIDES), seed + pass_idx)
    return FactorModel.unstack(vectors, size)


def _train_tile(tile: Tile, steps: int, rate: float) -> None:
    users = tile.vectors["user"]
    items = tile.vectors["item"]
    # After sorting by user and label, a user's opposite-label ratings form one contiguous range, keyed by sort_key ^ 1.
    sort_key = 2 * tile.rows["user"] + tile.labels.astype(int)
    order = np.argsort(sort_key, kind="stable")
    sort_key = sort_key[order]
    item_rows = tile.rows["item"][order]
    start = np.searchsorted(sort_key, sort_key ^ 1)
    end = np.searchsorted(sort_key, sort_key ^ 1, side="right")
    eligible_idx = np.flatnonzero(end > start)
    user_idx = sort_key[eligible_idx] // 2
    is_positive = sort_key[eligible_idx] % 2 == 1

    for _ in range(steps if len(eligible_idx) else 0):
        item_idx = item_rows[eligible_idx]
        sampled_idx = item_rows[
            tile.random.integers(start[eligible_idx], end[eligible_idx])
        ]
        _triplet_step(
            users,
            items,
            user_idx,
            np.where(is_positive, item_idx, sampled_idx),
            np.where(is_positive, sampled_idx, item_idx),
            rate,
        )


def _triplet_step(
    users: np.ndarray,
    items: np.ndarray,
    user_idx: np.ndarray,
    pos_idx: np.ndarray,
    neg_idx: np.ndarray,
    rate: float,
) -> None:
    """Apply one batch gradient step in place for triplets of row indices, working in chunks to limit memory use."""
    anchors = users.copy()
    has_loss = np.empty((len(user_idx), 1), bool)
    for start in range(0, len(user_idx), CHUNK_CELLS):
        chunk = slice(start, start + CHUNK_CELLS)
        pos_diff, neg_diff = (
            items[item_idx[chunk]] - anchors[user_idx[chunk]]
            for item_idx in (pos_idx, neg_idx)
        )
        has_loss[chunk, 0] = (pos_diff**2 - neg_diff**2).sum(axis=1) + MARGIN > 0

    def masked_diff(item_idx: np.ndarray, triplet_idx: np.ndarray) -> np.ndarray:
        return (items[item_idx] - anchors[user_idx[triplet_idx]]) * has_loss[
            triplet_idx
        ]

    all_item_idx = np.concatenate([pos_idx, neg_idx])
    signed_rates = np.repeat(np.array([-rate, rate], items.dtype), len(user_idx))
    _apply_mean_updates(
        users,
        user_idx,
        lambda chunk: rate
        * (masked_diff(pos_idx[chunk], chunk) - masked_diff(neg_idx[chunk], chunk)),
    )
    _apply_mean_updates(
        items,
        all_item_idx,
        lambda chunk: signed_rates[chunk, None]
        * masked_diff(all_item_idx[chunk], chunk % len(user_idx)),
    )


def _apply_mean_updates(
    vectors: np.ndarray,
    row_idx: np.ndarray,
    update_fn: Callable[[np.ndarray], np.ndarray],
) -> None:
    """Apply each vector's mean update and project it onto the unit ball, which is the only regularisation."""
    for chunk in chunks_by_row(row_idx):
        unique_idx, total, count = sum_by_row(row_idx[chunk], update_fn(chunk))
        updated = vectors[unique_idx] + total / count
        vectors[unique_idx] = updated / np.maximum(
            np.linalg.norm(updated, axis=1, keepdims=True), 1
        )
