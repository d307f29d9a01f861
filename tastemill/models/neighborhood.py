"""User-based and item-based collaborative filtering.

Uses cosine similarity after centring each user's row on its mean over *all* items, treating missing ratings as 0.
The centred matrix is dense, but it is never built: centring only shifts each dot product by terms that depend on one
user or item, so similarities can be computed from the observed ratings and a few aggregates.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.functions.features import get_last_value_for_key
from tastemill.functions.scalars import TIE_SCALE, divide_or_zero, snap_to_zero, tie_key
from tastemill.models.factors import FactorModel
from tastemill.operators.ordering import add_row_numbers
from tastemill.operators.overlap_search import (
    NO_TEAM,
    SparseVectors,
    likely_neighbors,
    nearest_neighbors,
)
from tastemill.operators.ratings import (
    USER_ITEM_KEYS,
    RatingEffects,
    get_user_item_ratings,
)
from tastemill.operators.relational import (
    apply_to_tiles,
    join_aggregates,
    top_n_by_score,
    join_in_blocks,
    spread,
)
from tastemill.sources.files import write_parquet
from tastemill.sources.storage import materialize, materialize_with_metrics

NEIGHBORS = 20
MIN_ITEMS_PER_USER = 5
HUB_FAN_OUT, MAX_HUBS = 200, 64
LIST_CELLS, TILE_VOTES = 1000, 1_000_000


def build_rating_matrix(
    ratings: DataFrame, min_items: int = MIN_ITEMS_PER_USER
) -> DataFrame:
    """Build and materialize the sparse rating matrix of users who rated at least ``min_items`` items."""
    user_item_ratings = materialize(get_user_item_ratings(ratings))
    active_users = (
        user_item_ratings.groupBy("user_id").count().where(F.col("count") >= min_items)
    )
    return materialize(
        join_aggregates(user_item_ratings, active_users, "user_id", "left_semi")
    )


def _norm(centred_squares: Column) -> Column:
    return F.sqrt(F.greatest(snap_to_zero(centred_squares), F.lit(0.0)))


def user_vectors(matrix: DataFrame, folds: DataFrame | None = None) -> SparseVectors:
    """Build centred user vectors. With ``folds`` (``user_id, fold``), users in the same fold cannot be neighbours."""
    entries = matrix.select(*USER_ITEM_KEYS, "rating").toDF(
        "owner", "feature", "weight"
    )
    num_items = F.lit(float(matrix.select("item_id").distinct().count()))
    # Over n items, centring subtracts sum(u) * sum(v) / n from the dot product of rows u and v.
    stats = entries.groupBy("owner").agg(
        _norm(F.sum(F.col("weight") ** 2) - F.sum("weight") ** 2 / num_items).alias(
            "size"
        ),
        (F.sum("weight") / F.sqrt(num_items)).alias("offset"),
    )
    if folds is None:
        stats = stats.withColumn("team", F.lit(NO_TEAM))
    else:
        user_folds = folds.select("user_id", "fold").toDF("owner", "team")
        stats = stats.join(user_folds, "owner", "left").fillna({"team": NO_TEAM})
    return SparseVectors(
        entries,
        stats,
        lambda dot, u, v: (dot - u["offset"] * v["offset"], u["size"] * v["size"]),
    )


def item_vectors(matrix: DataFrame) -> SparseVectors:
    """Build item vectors from the columns of the row-centred rating matrix."""
    num_items = F.lit(float(matrix.select("item_id").distinct().count()))
    user_means = matrix.groupBy("user_id").agg(
        (F.sum("rating") / num_items).alias("mean")
    )
    sum_squared_means = user_means.agg(F.sum(F.col("mean") ** 2)).first()[0] or 0.0
    # With m the vector of row means, (i - m) . (j - m) = i . j - (i . m - m . m / 2) - (j . m - m . m / 2).
    offset = F.sum(F.col("rating") * F.col("mean")) - sum_squared_means / 2
    stats = (
        join_aggregates(matrix, user_means, "user_id")
        .groupBy(F.col("item_id").alias("owner"))
        .agg(
            _norm(F.sum(F.col("rating") ** 2) - 2 * offset).alias("size"),
            offset.alias("offset"),
        )
        .withColumn("team", F.lit(NO_TEAM))
    )
    entries = matrix.select("item_id", "user_id", "rating").toDF(
        "owner", "feature", "weight"
    )
    return SparseVectors(
        entries,
        stats,
        lambda dot, i, j: (dot - (i["offset"] + j["offset"]), i["size"] * j["size"]),
    )


def _rename_neighbor_columns(
    neighbors: DataFrame, key: str, overlap_column: str
) -> DataFrame:
    selected = neighbors.select("owner", "rank", "other", "similarity", "shared")
    return selected.toDF(key, "rank", "neighbor_id", "similarity", overlap_column)


def similar_users(
    matrix: DataFrame,
    count: int = NEIGHBORS,
    *,
    exact: bool = True,
    folds: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id, rank, neighbor_id, similarity, shared_items`` for the nearest users with a co-rated item."""
    search = nearest_neighbors if exact else likely_neighbors
    return _rename_neighbor_columns(
        search(user_vectors(matrix, folds), count), "user_id", "shared_items"
    )


def similar_items(matrix: DataFrame, count: int = NEIGHBORS) -> DataFrame:
    """Return ``item_id, rank, neighbor_id, similarity, shared_users`` for the nearest items that share a rater."""
    return _rename_neighbor_columns(
        nearest_neighbors(item_vectors(matrix), count), "item_id", "shared_users"
    )


@dataclass(frozen=True)
class _ScoreAdjustment:
    """Inputs for ranking candidates within a tile by an adjusted score instead of the raw score.

    Attributes:
        items: ``item_id, trait``, at most one row per item.
        users: arbitrary features keyed by ``user_id``.
        apply: adds ``adjusted`` to an Arrow table of ``user_id, item_id, trait, score``, given the user features.
        keeps_negative: whether to also return all candidates with a non-null trait and a negative raw score.
    """

    items: DataFrame
    users: DataFrame
    apply: Callable[[pa.Table, pa.Table], pa.Table]
    keeps_negative: bool = False


@dataclass(frozen=True)
class NeighborhoodModel:
    """A rating matrix with the nearest neighbours of either its users or its items."""

    matrix: DataFrame
    neighbors: DataFrame

    @classmethod
    def fit(
        cls, matrix: DataFrame, based_on: str = "user", num_neighbors: int = NEIGHBORS
    ) -> "NeighborhoodModel":
        """Find the nearest neighbours of each 'user' or of each 'item'."""
        if based_on not in ("user", "item"):
            raise ValueError(f"based_on must be 'user' or 'item', got {based_on!r}")
        search = similar_users if based_on == "user" else similar_items
        return cls(matrix, materialize(search(matrix, num_neighbors)))

    def save(self, path: str) -> "NeighborhoodModel":
        """Overwrite the model at ``path`` and return the saved model."""
        matrix = write_parquet(self.matrix, f"{path}/matrix")
        return NeighborhoodModel(
            matrix, write_parquet(self.neighbors, f"{path}/neighbors")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborhoodModel":
        """Load the model that ``save`` wrote to ``path``."""
        return cls(
            spark.read.parquet(f"{path}/matrix"),
            spark.read.parquet(f"{path}/neighbors"),
        )

    @property
    def key(self) -> str:
        """The key column of the neighbour table: ``user_id`` or ``item_id``."""
        return self.neighbors.columns[0]

    def _shares(self) -> DataFrame:
        """Return neighbour weights: each similarity divided by the sum of absolute similarities for its key."""
        weight = divide_or_zero(
            F.col("similarity"),
            F.sum(F.abs("similarity")).over(Window.partitionBy(self.key)),
        )
        return spread(self.neighbors, self.key).select(
            self.key, "neighbor_id", weight.alias("share")
        )

    def _neighbor_cells(self) -> DataFrame:
        return self.matrix.withColumnsRenamed(
            {self.key: "neighbor_id", "rating": "neighbor_rating"}
        )

    def predict(self, pairs: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the weighted mean of neighbour ratings to distinct user-item pairs, treating missing ratings as 0.

        The matrix is sparse, so lookups are batched per neighbour and only observed ratings are exploded into rows.
        Only neighbours with more than ``LIST_CELLS`` ratings fall back to a row-level join.
        """
        (other_key,) = set(USER_ITEM_KEYS) - {self.key}
        lookups = _salt_pairs(
            pairs.select(*USER_ITEM_KEYS), self.key, other_key
        ).groupBy(self.key, "part")
        lookups = materialize(
            lookups.agg(F.collect_set(other_key).alias("asked")).drop("part")
        )
        weights = self._shares()
        ratings = self._neighbor_cells()
        hot_keys, metrics = materialize_with_metrics(
            ratings.groupBy("neighbor_id").count().where(F.col("count") > LIST_CELLS)
        )

        small_groups = spread(
            ratings.join(hot_keys, "neighbor_id", "left_anti"), "neighbor_id"
        ).groupBy("neighbor_id")
        rating_maps = small_groups.agg(
            F.map_from_entries(
                F.collect_list(F.struct(other_key, "neighbor_rating"))
            ).alias("filled")
        )
        votes = (
            weights.join(lookups, self.key)
            .join(materialize(rating_maps), "neighbor_id")
            .withColumn(
                other_key, F.explode(F.array_intersect("asked", F.map_keys("filled")))
            )
            .select(
                *USER_ITEM_KEYS,
                "share",
                F.col("filled")[F.col(other_key)].alias("neighbor_rating"),
            )
        )
        if metrics["rows"]:
            hot_lookups = weights.join(hot_keys, "neighbor_id", "left_semi").join(
                lookups, self.key
            )
            hot_ratings = ratings.join(hot_keys, "neighbor_id", "left_semi")
            hot_votes = hot_lookups.withColumn(other_key, F.explode("asked")).join(
                hot_ratings, ["neighbor_id", other_key]
            )
            votes = votes.union(hot_votes.select(*votes.columns))
        scores = votes.groupBy(*USER_ITEM_KEYS).agg(
            F.sum(F.col("share") * F.col("neighbor_rating")).alias(column)
        )
        return pairs.join(scores, USER_ITEM_KEYS, "left").select(
            *pairs.columns, F.coalesce(column, F.lit(0.0)).alias(column)
        )

    def candidates(self, without: Sequence[int] = ()) -> DataFrame:
        """Return ``user_id, item_id, score`` for unrated pairs with a rating from a neighbour not in ``without``."""
        weights = self._shares().where(~F.col("neighbor_id").isin(list(without)))
        return self._tally(
            join_in_blocks(weights, self._neighbor_cells(), "neighbor_id")
        )

    def _tally(self, votes: DataFrame) -> DataFrame:
        scores = votes.groupBy(*USER_ITEM_KEYS).agg(
            F.sum(F.col("share") * F.col("neighbor_rating")).alias("score")
        )
        return scores.join(self.matrix, USER_ITEM_KEYS, "left_anti")

    def recommend(self, count: int = 5) -> DataFrame:
        """Return each user's top ``count`` unrated items with a positive score.

        A popular item that is the neighbour of many items causes join fan-out, pairing each of them with each of its
        raters. The score contribution of such *hubs* is a low-dimensional dot product, so the most expensive ones are
        searched as a factor model instead. The votes of all other neighbours are aggregated in tiles.
        """
        hubs = self._hubs()
        if not hubs:
            return _top_positive_items(self._shortlists(count), count)
        user_side, item_side = (
            side.where(F.col("neighbor_id").isin(hubs))
            for side in self._sides(self._shares())
        )
        item_features = item_side.groupBy("item_id").agg(
            F.collect_list(F.struct("neighbor_id", "value")).alias("trait")
        )
        adjustment = _ScoreAdjustment(
            item_features.dropna(),
            user_side.select("user_id", "neighbor_id", "value"),
            _apply_hub_boost,
            True,
        )
        non_hub_scores = materialize(self._shortlists(count, adjustment, hubs))
        hub_model = self._as_factors(hubs)
        total_scores = hub_model.predict(non_hub_scores, "more", "left").select(
            *USER_ITEM_KEYS,
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
        )
        # The hub contribution is a lower bound on a pair's score unless the non-hub contribution is negative.
        excluded = self.matrix.select(*USER_ITEM_KEYS).union(
            non_hub_scores.where(F.col("score") < 0).select(*USER_ITEM_KEYS)
        )
        excluded = materialize(excluded.join(hub_model.items, "item_id", "left_semi"))
        scores = total_scores.unionByName(
            hub_model.top_items(count, without=excluded).drop("rank")
        )
        # Each pair appears at most twice, so the top 2 * count rows are enough to deduplicate by maximum score.
        candidates = (
            _top_positive_items(scores, 2 * count)
            .groupBy(*USER_ITEM_KEYS)
            .agg(F.max("score").alias("score"))
        )
        return _top_positive_items(candidates, count)

    def _sides(self, weights: DataFrame) -> list[DataFrame]:
        """Return the user-side and item-side ``value`` per ``neighbor_id``. A vote is the product of the two."""
        ratings = self._neighbor_cells()
        sides = [
            weights.withColumnRenamed("share", "value"),
            ratings.withColumnRenamed("neighbor_rating", "value"),
        ]
        return sides if self.key == "user_id" else sides[::-1]

    def _shortlists(
        self,
        count: int,
        adjustment: _ScoreAdjustment | None = None,
        without: Sequence[int] = (),
    ) -> DataFrame:
        """Return a subset of ``candidates`` that includes each user's top ``count`` after any ``adjustment``.

        Each neighbour's items are shuffled as a single array. Votes are aggregated in tiles of users, which emit only
        the top candidates. Only users with too many votes for a tile fall back to a join and aggregation.
        """
        user_side, item_side = self._sides(
            materialize(self._shares().where(~F.col("neighbor_id").isin(list(without))))
        )
        item_counts = item_side.groupBy("neighbor_id").count()
        vote_counts = (
            join_aggregates(user_side, item_counts, "neighbor_id")
            .groupBy("user_id")
            .agg(F.sum("count").alias("votes"))
        )
        fits_in_tile = F.col("votes") <= TILE_VOTES
        vote_counts, metrics = materialize_with_metrics(
            vote_counts,
            total=F.sum(F.when(fits_in_tile, F.col("votes"))),
            most=F.max("votes"),
        )
        if not metrics["total"]:
            return self.candidates(without)
        if metrics["most"] <= TILE_VOTES:
            return self._best_in_tiles(
                user_side, item_side, metrics["total"], count, adjustment
            )
        hot_users = materialize(vote_counts.where(~fits_in_tile).select("user_id"))
        regular_rows, hot_rows = (
            join_aggregates(user_side, hot_users, "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        # A vote is the product of both values, so it does not matter which one is renamed to "share".
        factors = hot_rows.withColumnRenamed(
            "value", "share"
        ), item_side.withColumnRenamed("value", "neighbor_rating")
        hot_scores = self._tally(join_in_blocks(*factors, "neighbor_id"))
        return self._best_in_tiles(
            regular_rows, item_side, metrics["total"], count, adjustment
        ).unionByName(hot_scores)

    def _best_in_tiles(
        self,
        user_side: DataFrame,
        item_side: DataFrame,
        total: int,
        count: int,
        adjustment: _ScoreAdjustment | None,
    ) -> DataFrame:
        user_id, item_id = (
            F.col(key).cast("bigint").alias(key) for key in USER_ITEM_KEYS
        )
        matched_items, extra_fields = (
            item_side.join(
                user_side.select("neighbor_id").distinct(), "neighbor_id", "left_semi"
            ),
            [],
        )
        if adjustment:
            matched_items, extra_fields = join_aggregates(
                matched_items, adjustment.items, "item_id", "left"
            ), ["trait"]
        item_struct = F.struct(item_id, F.col("value").alias("offered"), *extra_fields)
        item_arrays = (
            spread(matched_items, "neighbor_id")
            .groupBy("neighbor_id")
            .agg(F.collect_list(item_struct).alias("offers"))
        )
        item_arrays = item_arrays.select(
            "neighbor_id",
            *(f"offers.{name}" for name in ("item_id", "offered", *extra_fields)),
        )
        num_tiles = max(
            math.ceil(total / TILE_VOTES),
            self.matrix.sparkSession.sparkContext.defaultParallelism,
        )
        tile_id = F.pmod(F.xxhash64(user_id), F.lit(num_tiles)).alias("tile")
        votes = join_in_blocks(user_side, item_arrays, "neighbor_id")
        votes = votes.select(
            tile_id, user_id, F.col("value").cast("double"), *item_arrays.columns[1:]
        )
        known = self.matrix.select(
            tile_id, user_id, item_id, F.lit(True).alias("is_cell")
        )
        kernel = partial(_top_unrated_items, count=count)
        if adjustment:
            user_features = adjustment.users.withColumns(
                {"tile": tile_id, "user_id": user_id, "is_cell": F.lit(False)}
            )
            known = known.unionByName(user_features, allowMissingColumns=True)
            kernel = partial(
                kernel,
                adjust=adjustment.apply,
                keeps_negative=adjustment.keeps_negative,
            )
        return apply_to_tiles(
            votes,
            known,
            num_tiles,
            kernel,
            "user_id bigint, item_id bigint, score double",
        )

    def _hubs(self) -> list[int]:
        """Return up to ``MAX_HUBS`` neighbours with high join fan-out (many ratings and in many neighbour lists)."""
        rating_counts = (
            self._neighbor_cells()
            .groupBy("neighbor_id")
            .agg(F.count("*").alias("cells"))
        )
        in_degrees = self.neighbors.groupBy("neighbor_id").agg(
            F.count("*").alias("lists")
        )
        num_votes = F.col("cells").cast("double") * F.col("lists")
        hubs = rating_counts.join(in_degrees, "neighbor_id").where(
            num_votes > HUB_FAN_OUT * (F.col("cells") + F.col("lists"))
        )
        return [
            row.neighbor_id
            for row in hubs.orderBy(num_votes.desc()).limit(MAX_HUBS).collect()
        ]

    def _as_factors(self, hubs: list[int]) -> FactorModel:
        def build_factors(key: str) -> DataFrame:
            df, value_column = (
                (self._shares(), "share")
                if key == self.key
                else (self._neighbor_cells(), "neighbor_rating")
            )
            features = (
                F.sum(
                    F.when(F.col("neighbor_id") == hub, F.col(value_column)).otherwise(
                        0.0
                    )
                )
                for hub in hubs
            )
            return (
                df.where(F.col("neighbor_id").isin(hubs))
                .groupBy(key)
                .agg(F.array(*features).alias("features"))
            )

        return FactorModel(
            *map(build_factors, USER_ITEM_KEYS), len(hubs)
        ).materialized()

    def recommend_by_preference(
        self, accounts: DataFrame, catalog: DataFrame, count: int = 5
    ) -> DataFrame:
        """Like ``recommend``, with each score multiplied by the user's ``weight.<genre>`` preference (default 1)."""
        preferences = F.filter(
            "preferences", lambda entry: entry["preference_key"].startswith("weight.")
        )
        key = F.concat(F.lit("weight."), "genre")
        raw_weight = get_last_value_for_key(
            F.col("preferences"), "preference_key", key, "preference_value"
        )
        weight = F.coalesce(
            F.regexp_substr(raw_weight, F.lit(r"\A\d+(?:\.\d+)?\z")).cast("double"),
            F.lit(1.0),
        )
        genres = catalog.select("item_id", "genre")
        user_preferences = accounts.select("user_id", preferences.alias("preferences"))
        if _has_conflicting_rows(genres) or _has_conflicting_rows(user_preferences):
            scores = self.candidates()
        else:
            exploded = user_preferences.withColumn(
                "key", F.explode(F.array_distinct("preferences.preference_key"))
            )
            exploded = exploded.withColumn(
                "genre", F.substr("key", F.lit(len("weight.") + 1))
            )
            weights = exploded.select(
                "user_id", F.col("genre").alias("trait"), weight.alias("weight")
            ).distinct()
            item_features = genres.dropna().distinct().toDF("item_id", "trait")
            scores = self._shortlists(
                count,
                _ScoreAdjustment(item_features, weights, _apply_preference_weights),
            )
        joined = scores.join(genres, "item_id", "left").join(
            user_preferences, "user_id", "left"
        )
        weighted = joined.select(*USER_ITEM_KEYS, weight.alias("weight"), "score")
        return _top_positive_items(
            weighted.withColumn("score", F.col("score") * F.col("weight")), count
        )

    def recommend_without_bias(self, count: int = 5) -> DataFrame:
        """Return user-based recommendations with user and item biases removed.

        Every matrix entry, including missing ones, has its row and column means subtracted and the global mean added.
        The adjustment is linear, so it is applied to the raw scores instead of to the dense matrix.
        """
        if self.key != "user_id":
            raise ValueError("Bias-adjusted recommendations need a user-based model")
        effects = RatingEffects.fit(self.matrix)
        user_features = materialize(
            join_aggregates(
                self._shares(),
                effects.users.withColumnRenamed("user_id", "neighbor_id"),
                "neighbor_id",
            )
            .groupBy("user_id")
            .agg(
                F.sum("share").alias("shares"),
                F.sum(F.col("share") * F.col("row_mean")).alias("row_effect"),
            )
        )
        correction = F.col("shares") * (
            F.lit(effects.mean) - F.col("column_mean")
        ) - F.col("row_effect")
        column_means = effects.items.select(
            "item_id", F.col("column_mean").alias("trait")
        )
        candidates = self._shortlists(
            count,
            _ScoreAdjustment(
                column_means, user_features, partial(_remove_bias, mean=effects.mean)
            ),
        )
        scored = join_aggregates(
            join_aggregates(candidates, effects.items, "item_id"),
            user_features,
            "user_id",
        )
        return top_n_by_score(
            scored.select(
                *USER_ITEM_KEYS, (F.col("score") + correction).alias("score")
            ),
            *USER_ITEM_KEYS,
            count,
        )


def _salt_pairs(pairs: DataFrame, key: str, other_key: str) -> DataFrame:
    """Add a salt column ``part`` that splits each ``key`` into buckets of up to roughly ``LIST_CELLS`` pairs."""
    bucket_counts = (
        pairs.groupBy(key)
        .agg(F.ceil(F.count("*") / LIST_CELLS).alias("parts"))
        .where("parts > 1")
    )
    salt = F.pmod(F.xxhash64(other_key), F.coalesce("parts", F.lit(1)))
    return spread(
        pairs.join(materialize(bucket_counts), key, "left").select(
            key, other_key, salt.alias("part")
        ),
        key,
        "part",
    )


def _has_conflicting_rows(df: DataFrame) -> bool:
    """Return whether any non-null id in the first column has more than one distinct row."""
    return (
        not df.distinct()
        .groupBy(df.columns[0])
        .count()
        .dropna()
        .where(F.col("count") > 1)
        .isEmpty()
    )


def _apply_preference_weights(scores: pa.Table, users: pa.Table) -> pa.Table:
    joined = scores.join(
        users.select(["user_id", "trait", "weight"]),
        ["user_id", "trait"],
        use_threads=False,
    )
    return joined.append_column(
        "adjusted", pc.multiply(joined["score"], joined["weight"].fill_null(1.0))
    )


def _remove_bias(scores: pa.Table, users: pa.Table, mean: float) -> pa.Table:
    features = users.take(pc.index_in(scores["user_id"], users["user_id"]))
    correction = pc.subtract(
        pc.multiply(features["shares"], pc.subtract(mean, scores["trait"])),
        features["row_effect"],
    )
    return scores.append_column("adjusted", pc.add(scores["score"], correction))


def _apply_hub_boost(scores: pa.Table, users: pa.Table) -> pa.Table:
    item_features = scores["trait"].combine_chunks()
    join_keys = ["user_id", "neighbor_id"]
    row_idx = pc.list_parent_indices(item_features)
    exploded = pa.table(
        [row_idx, scores["user_id"].take(row_idx), *item_features.flatten().flatten()],
        ["row", *join_keys, "offered"],
    )
    joined = exploded.join(
        users.select([*join_keys, "value"]),
        join_keys,
        join_type="inner",
        use_threads=False,
    )
    hub_scores = np.bincount(
        joined["row"].to_numpy(),
        pc.multiply(joined["value"], joined["offered"]).to_numpy(),
        scores.num_rows,
    )
    return scores.append_column(
        "adjusted", pc.add(scores["score"], pa.array(hub_scores, pa.float64()))
    )


def _top_unrated_items(
    votes: pa.Table,
    known: pa.Table,
    count: int,
    adjust: Callable | None = None,
    keeps_negative: bool = False,
) -> pa.Table:
    """Return each user's top unrated items in ``votes``, scored by the sum of ``value * offered``.

    ``known`` holds the rated user-item pairs and the user features that ``adjust`` needs.
    """
    user_side = votes.select(["user_id", "value"]).take(
        pc.list_parent_indices(votes["item_id"].combine_chunks())
    )
    item_ids = pc.list_flatten(votes["item_id"])
    products = pc.multiply(user_side["value"], pc.list_flatten(votes["offered"]))
    exploded = pa.table(
        [user_side["user_id"], item_ids, products, np.arange(len(item_ids))],
        [*USER_ITEM_KEYS, "vote", "place"],
    )
    vote_sums = exploded.group_by(USER_ITEM_KEYS, use_threads=False).aggregate(
        [("vote", "sum"), ("place", "min")]
    )
    rated = known.filter(known["is_cell"]).select(USER_ITEM_KEYS)
    user_features = known.filter(pc.invert(known["is_cell"]))
    scores = vote_sums.rename_columns({"vote_sum": "score"}).join(
        rated, USER_ITEM_KEYS, join_type="left anti", use_threads=False
    )
    if not scores.num_rows:
        return pa.table({})
    if adjust:
        item_features = pc.list_flatten(votes["trait"]).take(scores["place_min"])
        scores = adjust(scores.append_column("trait", item_features), user_features)
    else:
        scores = scores.append_column("adjusted", scores["score"])
    keyed = scores.append_column(
        "key", pa.array(-np.rint(scores["adjusted"].to_numpy() * TIE_SCALE))
    )
    ranked = keyed.sort_by(
        [(name, "ascending") for name in ("user_id", "key", "item_id")],
        null_placement="at_start",
    )
    user_idx = (
        ranked["user_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    keep_mask = pa.array(
        np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx) < count
    )
    if keeps_negative:
        keep_mask = pc.or_(
            keep_mask, pc.and_(pc.less(ranked["score"], 0), ranked["trait"].is_valid())
        )
    return ranked.select([*USER_ITEM_KEYS, "score"]).filter(keep_mask)


def _top_positive_items(scores: DataFrame, count: int) -> DataFrame:
    return top_n_by_score(
        scores.where(tie_key(F.col("score")) > 0), *USER_ITEM_KEYS, count
    )


def rmse_per_user(predictions: DataFrame, *columns: str) -> DataFrame:
    """Compute each user's ``cell_count`` and a ``<column>_rmse`` for each prediction column."""
    rmse_exprs = (
        F.sqrt(F.avg((F.col("rating") - F.col(column)) ** 2)).alias(f"{column}_rmse")
        for column in columns
    )
    return predictions.groupBy("user_id").agg(
        F.count("*").alias("cell_count"), *rmse_exprs
    )


def cross_validate_users(
    matrix: DataFrame, folds: int = 5, num_neighbors: int = NEIGHBORS
) -> DataFrame:
    """Run k-fold cross-validation by user, predicting each user's ratings from users outside their fold.

    Users are split by ascending id into contiguous folds of equal size. One neighbour search serves all folds.
    Users left over after the split can be neighbours but are never evaluated.
    """
    users = add_row_numbers(
        matrix.select("user_id").distinct(), ["user_id"], "position"
    )
    fold_size = users.count() // folds
    fold = F.expr(f"position div {max(fold_size, 1)}").cast("int")
    user_folds = materialize(
        users.where(F.col("position") < folds * fold_size).select(
            "user_id", fold.alias("fold")
        )
    )

    model = NeighborhoodModel(
        matrix, materialize(similar_users(matrix, num_neighbors, folds=user_folds))
    )
    user_errors = rmse_per_user(model.predict(matrix, "user"), "user").join(
        user_folds, "user_id"
    )
    fold_metrics = materialize(
        user_errors.groupBy("fold").agg(
            F.count("*").alias("user_count"), F.avg("user_rmse").alias("fold_rmse")
        )
    )
    return fold_metrics.withColumn(
        "overall_rmse", fold_metrics.agg(F.avg("fold_rmse")).scalar()
    )
