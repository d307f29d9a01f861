"""Persistence, scoring and top-k search for user and item factors whose dot product predicts a rating."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.vectors import (
    dot,
    elementwise,
    is_valid_vector,
    hash_normal_vector,
    squared_distance,
)
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.relational import top_n_by_score, computed_once, spread
from tastemill.operators.vector_search import likely_matches, find_top_k_matches
from tastemill.runtime import gather
from tastemill.sources.files import write_parquet
from tastemill.sources.storage import (
    exists,
    is_write_complete,
    materialize,
    release,
    create_local_df,
)
from tastemill.sources.tables import read_table, get_table_path

FACTORS = 10
SIDES = ("user", "item")


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` (``user_id, features``) and ``items`` (``item_id, features``) of ``size`` finite factors."""

    users: DataFrame
    items: DataFrame
    size: int = FACTORS
    _stacked: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the user and item factor tables from the directory ``path``, dropping invalid vectors.

        An externally trained model may have no saved settings; its size then defaults to ``FACTORS``.
        """
        for side in SIDES:
            if not exists(spark, get_table_path(path, f"{side}_factors")):
                raise FileNotFoundError(
                    f"No saved model at {path}: its {side} factors are missing"
                )
        size = load_model_settings(spark, path).get("size", FACTORS)
        tables = (read_table(spark, path, f"{side}_factors") for side in SIDES)
        return cls(
            *(
                table.where(is_valid_vector(F.col("features"), size))
                for table in tables
            ),
            size,
        )

    def save(self, path: str, **settings) -> "FactorModel":
        """Overwrite the model at ``path`` and return the saved copy. Settings are written last as a commit marker."""
        spark = self.users.sparkSession
        users, items = gather(
            spark,
            lambda: write_parquet(self.users, get_table_path(path, "user_factors")),
            lambda: write_parquet(self.items, get_table_path(path, "item_factors")),
        )
        settings_df = create_local_df(
            spark, [(json.dumps({**settings, "size": self.size}),)], "value string"
        )
        settings_df.write.mode("overwrite").text(f"{path}/settings")
        return FactorModel(users, items, self.size)

    @classmethod
    def random(
        cls,
        ratings: DataFrame,
        size: int,
        seed: int,
        deviation: float = 0.1,
        mean: float = 0.0,
    ) -> "FactorModel":
        """Initialize deterministic, normally distributed factors for the users and items in ``ratings``."""

        def init_factors(key: str) -> DataFrame:
            noise = hash_normal_vector(
                F.lit(seed), F.lit(key), key, size=size, deviation=deviation
            )
            ids = spread(ratings.select(key).distinct(), key)
            return ids.withColumn(
                "features", F.transform(noise, lambda value: value + mean)
            )

        return cls(*map(init_factors, USER_ITEM_KEYS), size)

    def stacked(self) -> DataFrame:
        """Union both factor tables as ``side, id, features``, so that a training step needs only one write."""
        users, items = (
            table.select(
                F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "features"
            )
            for side, table in zip(SIDES, (self.users, self.items))
        )
        return users.unionByName(items)

    @classmethod
    def unstack(cls, vectors: DataFrame, size: int) -> "FactorModel":
        """Build a model from a ``side, id, features`` table; the inverse of ``stacked``."""
        tables = (
            vectors.where(F.col("side") == side).select(
                F.col("id").alias(f"{side}_id"), "features"
            )
            for side in SIDES
        )
        return cls(*tables, size, vectors)

    def release(self) -> None:
        """Release the scratch table backing the model, if any; it cannot be read afterwards."""
        if self._stacked is not None:
            release(self._stacked)

    def materialized(self) -> "FactorModel":
        """Return a copy of the model materialized in shared scratch storage."""
        return self.unstack(materialize(self.stacked()), self.size)

    def where(
        self, users: Column | str = "true", items: Column | str = "true"
    ) -> "FactorModel":
        """Filter the model's users or items, e.g. to select users to recommend for or to drop removed items."""
        return FactorModel(self.users.where(users), self.items.where(items), self.size)

    def updated(self, vectors: DataFrame) -> "FactorModel":
        """Return the model with the ``side, id, features`` vectors upserted; raise ValueError if any is invalid."""
        if not vectors.where(~is_valid_vector(F.col("features"), self.size)).isEmpty():
            raise ValueError(f"Every vector must have {self.size} finite numbers")
        return self.unstack(
            self.stacked()
            .join(vectors, ["side", "id"], "left_anti")
            .unionByName(vectors),
            self.size,
        )

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_vector`` and ``item_vector`` onto ``pairs``; a left join keeps pairs with unknown ids.

        A user vector is shuffled once per pair, so it is downcast to single precision when the cast is lossless.
        """
        features = F.col("features")
        sql_type = self.users.schema["features"].dataType.simpleString()
        features_f32 = features.cast("array<float>")
        is_lossless = features_f32.cast(sql_type) == features
        vector_cols = F.when(~is_lossless, features).alias("user_vector"), F.when(
            is_lossless, features_f32
        ).alias("_singles")
        items = self.items.select("item_id", features.alias("item_vector"))
        joined_df = pairs.join(
            self.users.select("user_id", *vector_cols), "user_id", how
        ).join(items, "item_id", how)
        user_vector = F.coalesce("user_vector", F.col("_singles").cast(sql_type))
        return joined_df.withColumn("user_vector", user_vector).drop("_singles")

    def score(self) -> Column:
        """Return the dot product of the vector columns added by ``with_vectors``."""
        return dot("user_vector", "item_vector", self.size)

    def predict(
        self, pairs: DataFrame, output_col: str = "prediction", how: str = "inner"
    ) -> DataFrame:
        """Add each pair's predicted rating. Pairs with unknown ids are dropped, or get null with a left join."""
        return self.with_vectors(pairs, how).select(
            *pairs.columns, self.score().alias(output_col)
        )

    def distances(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``distance``, the squared Euclidean distance between each pair's user and item vectors."""
        distance = squared_distance("user_vector", "item_vector", self.size)
        return self.with_vectors(pairs, how).select(
            *pairs.columns, distance.alias("distance")
        )

    def top_items(
        self, count: int, without: DataFrame | None = None, *, exact: bool = True
    ) -> DataFrame:
        """Return each user's top items as ``user_id, rank, item_id, score``, excluding the distinct pairs in ``without``."""
        if without is None:
            return top_n_by_score(
                find_top_candidates(
                    self.users, self.items, self.size, F.lit(count), exact
                ),
                *USER_ITEM_KEYS,
                count,
            )
        # Over-fetch by each user's number of excluded pairs so that the top `count` remain after the anti join.
        users = self.users.join(
            without.groupBy("user_id").agg(F.count("*").alias("known")),
            "user_id",
            "left",
        )
        matches = find_top_candidates(
            users, self.items, self.size, count + F.coalesce("known", F.lit(0)), exact
        )
        return top_n_by_score(
            matches.join(without, USER_ITEM_KEYS, "left_anti"), *USER_ITEM_KEYS, count
        )

    def top_users(self, count: int) -> DataFrame:
        """Return each item's top users as ``item_id, rank, user_id, score``."""
        matches = find_top_candidates(self.items, self.users, self.size, F.lit(count))
        return top_n_by_score(matches, "item_id", "user_id", count)

    def square_sum(self) -> Column:
        """Return an aggregate expression that sums the squared elements of ``features``."""
        return F.coalesce(F.sum(dot("features", "features", self.size)), F.lit(0.0))


def load_model_settings(spark: SparkSession, path: str) -> dict:
    """Load the settings of the model at ``path``; return an empty dict if no ``save`` completed there."""
    if not is_write_complete(spark, f"{path}/settings"):
        return {}
    return json.loads(spark.read.text(f"{path}/settings").first()[0])


def find_top_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    size: int,
    top_k: Column,
    exact: bool = True,
) -> DataFrame:
    """Return unranked ``<query id>, <candidate id>, score`` rows that include each query's ``top_k`` candidates.

    Both inputs must have their id in the first column and their vector in ``features``.
    """
    query_key = queries.columns[0]
    candidate_key = candidates.columns[0]
    query_df = queries.select(query_key, "features", top_k).toDF(
        "query", "vector", "wanted"
    )
    candidate_df = candidates.select(candidate_key, "features").toDF(
        "candidate", "vector"
    )
    matches = (
        find_top_k_matches(query_df, candidate_df, size)
        if exact
        else likely_matches(query_df, candidate_df)
    )
    return matches.toDF(query_key, candidate_key, "score")


def mean_vector(size: int) -> Column:
    """Return an aggregate expression for the element-wise mean of ``features``."""
    return elementwise("avg(features[{i}])", size).alias("features")


def normalize_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Scale ``features`` to unit L2 norm, dropping zero vectors, which cannot be normalized."""
    norm = F.aggregate("features", F.lit(0.0), F.hypot)
    nonzero_df = computed_once(vectors, "_length", norm).where(F.col("_length") > 0)
    return nonzero_df.withColumn(
        "features", elementwise("features[{i}] / _length", size)
    ).drop("_length")
