"""Update user preferences and item scores from rating feedback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.features import get_last_value_for_key
from tastemill.functions.scalars import first_true_name, safe_divide

AVERAGE_RATING_KEY = "average_rating"

# Recency window in days, daily decay factor, and weight of recent ratings in the feedback score.
RECENT_DAYS = 7
DAILY_DECAY = 0.95
RECENT_SHARE = 0.7


def compute_user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation (0 for a single rating) of each user's ratings."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.when(F.min("rating") < F.max("rating"), F.stddev_samp("rating"))
        .otherwise(0.0)
        .alias("std_dev"),
    )


def with_average_rating(accounts: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Upsert each user's mean rating into ``preferences``.

    Accounts with no feedback or null preferences are left unchanged.
    """
    means = user_stats.select(
        F.col("user_id").alias("_user"), F.col("mean_rating").alias("_mean")
    )
    other_prefs = F.filter(
        "preferences",
        lambda entry: ~entry["preference_key"].eqNullSafe(AVERAGE_RATING_KEY),
    )
    average_pref = F.struct(
        F.lit(AVERAGE_RATING_KEY).alias("preference_key"),
        F.col("_mean").cast("string").alias("preference_value"),
    )
    preferences = F.when(F.col("_mean").isNull(), F.col("preferences")).otherwise(
        F.concat(other_prefs, F.array(average_pref))
    )
    joined = accounts.join(
        means, F.col("user_id").cast("string") == F.col("_user"), "left"
    )
    return joined.withColumn("preferences", preferences).select(*accounts.columns)


def build_update_report(user_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``user_stats`` with each user's update ``outcome`` and current ``stored_average`` from ``accounts``."""
    stored_averages = accounts.select(
        F.col("user_id").cast("string"),
        F.isnotnull("preferences").alias("has_preferences"),
        get_last_value_for_key(
            F.col("preferences"),
            "preference_key",
            AVERAGE_RATING_KEY,
            "preference_value",
        ).alias("average"),
    )
    has_preferences = F.col("has_preferences")
    outcomes = {
        "unknown_user": has_preferences.isNull(),
        "no_preferences": ~has_preferences,
        "updated": has_preferences,
    }
    return user_stats.join(stored_averages, "user_id", "left").select(
        *user_stats.columns,
        first_true_name(outcomes).alias("outcome"),
        F.col("average").try_cast("double").alias("stored_average"),
    )


def update_feedback_scores(
    scores: DataFrame | None, new_ratings: DataFrame
) -> DataFrame:
    """Incrementally update ``scores`` with ``new_ratings``, returning only affected items and their daily aggregates.

    The score blends a time-decayed mean of recent ratings with the unweighted mean of earlier ratings for
    stability. The latest date never decreases, so days before the recency window can be compacted into one bucket.
    """
    count = F.col("rating_count")
    total = F.col("rating_sum")
    daily = new_ratings.select(
        "item_id",
        F.col("rated_at").cast("date"),
        F.lit(1),
        F.col("rating").cast("double"),
    )
    daily = daily.toDF("item_id", "day", "rating_count", "rating_sum")
    latest_date = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    if scores is not None:
        prev_latest_date = F.lit(
            scores.agg(F.max(F.array_max("days.day"))).first()[0]
        ).cast("date")
        rated_items = daily.select("item_id", F.lit(True).alias("is_rated")).distinct()
        is_stale = (latest_date > prev_latest_date) & (F.col("recent_count") > 0)
        affected = scores.join(rated_items, "item_id", "left").where(
            F.col("is_rated") | is_stale
        )
        daily = daily.unionByName(affected.select("item_id", F.inline("days")))
        latest_date = F.greatest(latest_date, prev_latest_date)
    daily_totals = daily.groupBy(
        "item_id", F.greatest("day", F.date_sub(latest_date, RECENT_DAYS)).alias("day")
    ).agg(F.sum(count).alias("rating_count"), F.sum(total).alias("rating_sum"))

    age = F.datediff(latest_date, "day")
    weight = F.when(age < RECENT_DAYS, F.pow(F.lit(DAILY_DECAY), age))
    is_earlier = (age >= RECENT_DAYS).cast("int")
    means = daily_totals.groupBy("item_id").agg(
        F.collect_list(F.struct("day", count, total)).alias("days"),
        F.sum((1 - is_earlier) * count).alias("recent_count"),
        safe_divide(F.sum(weight * total), F.sum(weight * count)).alias("decayed_mean"),
        safe_divide(F.sum(is_earlier * total), F.sum(is_earlier * count)).alias(
            "earlier_mean"
        ),
    )
    blended = RECENT_SHARE * F.col("decayed_mean") + (1 - RECENT_SHARE) * F.col(
        "earlier_mean"
    )
    return means.withColumn("feedback_score", F.coalesce(blended, "decayed_mean"))
