"""Transformations from the raw ratings export to model training tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import safe_divide, snap_to_zero
from tastemill.operators.relational import join_aggregates, get_latest_per_key
from tastemill.sources.files import write_parquet
from tastemill.sources.storage import materialize, create_local_df

LOWEST_RATING, HIGHEST_RATING = 1, 5
LIKED_FROM, DISLIKED_UP_TO = 4, 2
USER_ITEM_KEYS = ["user_id", "item_id"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a rating between 1 and 5, inclusive."""
    return ratings.where(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-item pair, with its id and timestamp."""
    valid_df = filter_valid_ratings(ratings).select(
        *USER_ITEM_KEYS, "rating", "rating_id", "rated_at"
    )
    return get_latest_per_key(valid_df, USER_ITEM_KEYS, ["rated_at", "rating_id"])


def get_user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Return the observed user-item matrix entries: ``user_id, item_id`` and the latest ``rating`` as a double."""
    return get_latest_ratings(ratings).select(
        *USER_ITEM_KEYS, F.col("rating").cast("double")
    )


def get_catalog_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ratings of catalog items, deduplicating rows exported more than once."""
    return (
        ratings.select("rating_id", *USER_ITEM_KEYS, "rating")
        .join(catalog, "item_id", "left_semi")
        .distinct()
    )


def build_training_interactions(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the personalisation training data from ``get_catalog_ratings``, filling null ratings with 0."""
    rating = F.coalesce(F.col("rating").cast("double"), F.lit(0.0))
    return get_catalog_ratings(ratings, catalog).select(
        "rating_id", *USER_ITEM_KEYS, rating.alias("rating")
    )


def with_frequency_and_popularity(interactions: DataFrame) -> DataFrame:
    """Add ``interaction_count`` (row count per user-item pair) and ``popularity`` (row count per item)."""
    frequency = interactions.groupBy(*USER_ITEM_KEYS).agg(
        F.count("*").alias("interaction_count")
    )
    popularity = interactions.groupBy("item_id").agg(F.count("*").alias("popularity"))
    return join_aggregates(
        join_aggregates(interactions, frequency, USER_ITEM_KEYS), popularity, "item_id"
    )


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Count rows per rating value, treating null as 0, and add summary statistics of the non-null ratings."""
    counts = materialize(ratings.groupBy("rating").count())
    rating = F.col("rating")
    weight = F.col("count").cast("decimal(18,0)")
    rated_count = F.sum(weight)
    total = F.sum(weight * rating)
    sum_squares = F.sum(weight * rating * rating)
    variance = safe_divide(
        F.greatest(sum_squares - total * safe_divide(total, rated_count), F.lit(0.0)),
        rated_count - 1,
    )
    summary = F.struct(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rated_count"),
        safe_divide(total, rated_count).alias("mean_rating"),
        F.sqrt(snap_to_zero(variance)).alias("std_dev"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )
    histogram = (
        counts.fillna({"rating": 0})
        .groupBy("rating")
        .agg(F.sum("count").alias("row_count"))
    )
    return histogram.withColumn(
        "summary", counts.dropna().agg(summary).scalar()
    ).select(*histogram.columns, "summary.*")


@dataclass(frozen=True)
class RatingEffects:
    """Global, user and item effects of a rating matrix, with the means and range needed to invert normalisation.

    Attributes:
        users: ``user_id``, ``row_mean`` over all items (missing ratings as 0), and ``own_mean`` over observed ratings.
        items: ``item_id`` and ``column_mean`` over all users (missing ratings as 0).
        mean, low, high: Mean, minimum and maximum of the observed ratings, or None if there are none.
    """

    users: DataFrame
    items: DataFrame
    mean: float | None
    low: float | None
    high: float | None

    @classmethod
    def fit(cls, ratings: DataFrame) -> "RatingEffects":
        """Compute the global, user and item effects from user-item ``ratings``."""
        users = ratings.groupBy("user_id").agg(
            F.sum("rating").alias("total"), F.avg("rating").alias("own_mean")
        )
        items = ratings.groupBy("item_id").agg(F.sum("rating").alias("total"))
        *global_stats, user_count, item_count = ratings.agg(
            F.avg("rating"),
            F.min("rating"),
            F.max("rating"),
            F.count_distinct("user_id"),
            F.count_distinct("item_id"),
        ).first()
        return cls(
            users.select(
                "user_id",
                safe_divide(F.col("total"), F.lit(item_count)).alias("row_mean"),
                "own_mean",
            ),
            items.select(
                "item_id",
                safe_divide(F.col("total"), F.lit(user_count)).alias("column_mean"),
            ),
            *global_stats,
        )

    def join_to(self, pairs: DataFrame) -> DataFrame:
        """Add ``global_mean`` and the user and item means to each user-item pair."""
        with_means = join_aggregates(
            join_aggregates(pairs, self.users, "user_id"), self.items, "item_id"
        )
        return with_means.withColumn("global_mean", F.lit(self.mean).cast("double"))

    def remove_from(self, ratings: DataFrame) -> DataFrame:
        """Add user and item biases, plus bias-adjusted, user-centred and min-max scaled ratings."""
        rating = F.col("rating")
        mean = F.col("global_mean")
        user_bias = F.col("row_mean") - mean
        item_bias = F.col("column_mean") - mean
        derived = {
            "user_bias": user_bias,
            "item_bias": item_bias,
            "adjusted": rating - mean - user_bias - item_bias,
            "user_centered": rating - F.col("own_mean"),
            "unit_scaled": safe_divide(
                rating - F.lit(self.low), F.lit(self.high) - F.lit(self.low)
            ),
        }
        columns = (snap_to_zero(value).alias(name) for name, value in derived.items())
        return self.join_to(ratings).select(*ratings.columns, "global_mean", *columns)

    def undo_centering(self, predictions: DataFrame, column: str) -> DataFrame:
        """Convert user-centred values back to the rating scale, using the global mean for unknown users."""
        with_means = join_aggregates(
            predictions, self.users.select("user_id", "own_mean"), "user_id", "left"
        )
        return with_means.withColumn(
            column, F.col(column) + F.coalesce("own_mean", F.lit(self.mean))
        ).drop("own_mean")

    def undo_unit_scaling(self, value: Column) -> Column:
        """Convert a value in [0, 1] back to the rating scale."""
        return value * (F.lit(self.high) - F.lit(self.low)) + F.lit(self.low)

    def save(self, path: str) -> "RatingEffects":
        """Overwrite the effects at ``path`` and return an instance backed by the saved data."""
        global_stats = self.mean, self.low, self.high
        spark = self.users.sparkSession
        write_parquet(
            create_local_df(
                spark, [global_stats], "mean double, low double, high double"
            ),
            f"{path}/overall",
        )
        users = write_parquet(self.users, f"{path}/users")
        items = write_parquet(self.items, f"{path}/items")
        return RatingEffects(users, items, *global_stats)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingEffects":
        """Load the effects that ``save`` wrote to ``path``."""
        users, items, global_stats = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("users", "items", "overall")
        )
        return cls(users, items, *global_stats.first())
