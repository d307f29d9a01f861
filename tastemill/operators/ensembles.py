"""Ensemble methods for combining per-user recommendation lists from multiple recommenders."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.json_values import parse_objects
from tastemill.functions.scalars import divide_or_zero
from tastemill.operators.popularity import most_popular_first
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.relational import (
    join_aggregates,
    top_n_by_score,
    deduplicate_array_by_field,
    get_latest_per_key,
    add_global_top_n,
    top_n_per_group,
)
from tastemill.sources.files import write_json
from tastemill.sources.storage import materialize, create_local_df

# Default blend weight for each recommender, in priority order.
WEIGHTS = {"cf": 0.5, "mf": 0.3, "dl": 0.2}
RECOMMENDERS = tuple(WEIGHTS)


def get_latest_lists(
    rec_lists: DataFrame, group_cols: Sequence[str] = ("recommender",)
) -> DataFrame:
    """Return the latest recommendation list for each combination of user and ``group_cols``."""
    return get_latest_per_key(
        rec_lists, ["user_id", *group_cols], ["generated_at", "recommendation_id"]
    )


def filter_by_recommenders(
    rec_lists: DataFrame, recommenders: Sequence[str] = RECOMMENDERS
) -> DataFrame:
    """Return the lists produced by the given recommenders."""
    return rec_lists.where(F.col("recommender").isin(*recommenders))


def parse_list_entries(rec_lists: DataFrame) -> DataFrame:
    """Replace the ``recommended_items`` JSON with ``entries``, an array of valid ``item_id, score`` structs.

    A valid entry has an integer ID and a numeric score. Order is preserved, and duplicate items keep their first
    valid entry. Non-array input, such as an error object, produces an empty array.
    """
    parsed = parse_objects(
        F.col("recommended_items"), "struct<item_id bigint, score double>"
    )
    scored = F.filter(
        F.coalesce(parsed, F.array()), lambda entry: entry["score"].isNotNull()
    )
    return deduplicate_array_by_field(rec_lists, "entries", scored, "item_id").drop(
        "recommended_items"
    )


def _get_latest_lists_with_priority(
    rec_lists: DataFrame, recommenders: Sequence[str]
) -> DataFrame:
    latest_lists = parse_list_entries(
        get_latest_lists(filter_by_recommenders(rec_lists, recommenders))
    )
    return latest_lists.withColumn(
        "priority", F.array_position(F.lit(list(recommenders)), F.col("recommender"))
    )


def combine_recommendations(
    rec_lists: DataFrame, recommenders: Sequence[str] = RECOMMENDERS
) -> DataFrame:
    """Return one row per user and recommender, ranked by confidence with empty or missing lists last."""
    recommendation = F.struct(
        "recommendation_id", "confidence", F.col("entries.item_id").alias("item_ids")
    )
    item_ids = F.coalesce("answer.item_ids", F.array())
    combined = (
        _get_latest_lists_with_priority(rec_lists, recommenders)
        .groupBy("user_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("recommender", recommendation))
            ).alias("answers")
        )
        .select(
            "*",
            F.posexplode(F.lit(list(recommenders))).alias("priority", "recommender"),
        )
        .withColumn("answer", F.try_element_at("answers", "recommender"))
        .select(
            "user_id",
            "recommender",
            "priority",
            "answer.recommendation_id",
            "answer.confidence",
            item_ids.alias("item_ids"),
        )
        .withColumn("needs_fallback", F.size("item_ids") == 0)
    )
    order_by = ["needs_fallback", F.desc_nulls_last("confidence"), "priority"]
    return (
        top_n_per_group(combined, ["user_id"], order_by, len(recommenders))
        .drop("priority")
        .withColumnRenamed("rank", "confidence_rank")
    )


def recommend_with_fallback(
    users: DataFrame,
    rec_lists: DataFrame,
    popularity: DataFrame,
    recommenders: Sequence[str] = RECOMMENDERS,
    fallback_count: int = 10,
) -> DataFrame:
    """Return ``user_id, rank, item_id, source`` from each user's highest-priority non-empty list.

    Users without a non-empty list fall back to the most popular items.
    """
    non_empty = _get_latest_lists_with_priority(rec_lists, recommenders).where(
        F.size("entries") > 0
    )
    top_list = F.min(
        F.struct(
            "priority",
            F.col("recommender").alias("source"),
            F.col("entries.item_id").alias("items"),
        )
    )
    selected = materialize(
        users.select("user_id").join(
            non_empty.groupBy("user_id").agg(top_list.alias("answer")),
            "user_id",
            "left",
        )
    )

    personalised = selected.select(
        "user_id", "answer.source", F.posexplode("answer.items").alias("at", "item_id")
    )
    fallback = add_global_top_n(
        selected.where(F.col("answer").isNull()),
        popularity,
        most_popular_first(),
        fallback_count,
    )
    return personalised.select(
        "user_id", (F.col("at") + 1).alias("rank"), "item_id", "source"
    ).unionByName(
        fallback.select("user_id", "rank", "item_id", F.lit("fallback").alias("source"))
    )


def weighted_blend(
    rec_lists: DataFrame, weights: Mapping[str, float] = WEIGHTS, count: int = 10
) -> DataFrame:
    """Return each user's top items by weighted mean score across their latest lists that contain the item."""
    weight = F.element_at(
        F.lit([float(value) for value in weights.values()]),
        F.col("priority").cast("int"),
    )
    entries = _get_latest_lists_with_priority(rec_lists, list(weights)).select(
        "user_id", weight.alias("weight"), F.inline("entries")
    )
    weighted_mean = divide_or_zero(
        F.sum(F.col("weight") * F.col("score")), F.sum("weight")
    )
    # Clamp the mean so floating-point error cannot push it outside the range of the input scores.
    score = F.least(F.greatest(weighted_mean, F.min("score")), F.max("score"))
    blended = entries.groupBy(*USER_ITEM_KEYS).agg(
        score.alias("score"), F.count("*").cast("int").alias("source_count")
    )
    return top_n_by_score(blended, *USER_ITEM_KEYS, count)


def blend_with_popularity(
    rec_lists: DataFrame,
    popularity: DataFrame,
    personal_weight: float = 0.8,
    count: int = 10,
) -> DataFrame:
    """Re-rank all items ever recommended to a user by blending maximum score and popularity, both scaled to [0, 1]."""
    entries = parse_list_entries(rec_lists).select("user_id", F.inline("entries"))
    candidates = materialize(
        entries.groupBy(*USER_ITEM_KEYS).agg(F.max("score").alias("best"))
    )
    score_ranges = candidates.groupBy("user_id").agg(
        F.min("best").alias("low"), F.max("best").alias("high")
    )
    popularity = materialize(popularity)
    scaled = (
        join_aggregates(candidates, score_ranges, "user_id")
        .join(popularity, "item_id", "left")
        .select(
            *USER_ITEM_KEYS,
            divide_or_zero(
                F.col("best") - F.col("low"), F.col("high") - F.col("low")
            ).alias("personal"),
            divide_or_zero(
                F.col("popularity"), popularity.agg(F.max("popularity")).scalar()
            ).alias("popular"),
        )
    )
    score = personal_weight * F.col("personal") + (1 - personal_weight) * F.col(
        "popular"
    )
    return top_n_by_score(scaled.withColumn("score", score), *USER_ITEM_KEYS, count)


def pivot_recommender_scores(
    rec_lists: DataFrame, recommenders: Sequence[str] = RECOMMENDERS
) -> DataFrame:
    """Return the mean ``<recommender>_score`` across all lists for user-item pairs scored by every recommender."""
    entries = parse_list_entries(
        filter_by_recommenders(rec_lists, recommenders)
    ).select("user_id", "recommender", F.inline("entries"))
    mean_scores = (
        F.avg(F.when(F.col("recommender") == name, F.col("score"))).alias(
            f"{name}_score"
        )
        for name in recommenders
    )
    return entries.groupBy(*USER_ITEM_KEYS).agg(*mean_scores).dropna()


@dataclass(frozen=True)
class LinearStack:
    """Least-squares stacking model over score columns. ``intercept`` is None if there was no training data."""

    intercept: float | None
    weights: dict[str, float]

    _SCHEMA = "intercept double, weights map<string, double>"

    @classmethod
    def fit(
        cls, df: DataFrame, score_cols: Sequence[str], target_col: str = "rating"
    ) -> "LinearStack":
        """Fit on rows with a non-null target, using the minimum-norm solution if scores are collinear."""
        columns = [*score_cols, target_col]
        covariances = F.array(
            *(F.array(*(F.covar_pop(a, b) for b in columns)) for a in score_cols)
        )
        means, cov_matrix = (
            df.dropna(subset=[target_col])
            .agg(F.array(*map(F.avg, columns)), covariances)
            .first()
        )
        if means[-1] is None:
            return cls(None, {})
        cov_matrix = np.array(cov_matrix)
        weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(score_cols, weights.tolist())),
        )

    def prediction(self) -> Column:
        """Return a column expression for the stacked score."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept).cast("double"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path`` as JSON, overwriting any existing model."""
        write_json(
            create_local_df(
                spark, [(self.intercept, list(self.weights.items()))], self._SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearStack":
        """Load a model previously saved to ``path``."""
        return cls(*spark.read.schema(cls._SCHEMA).json(path).first())
