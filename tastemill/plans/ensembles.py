"""Queries that combine, blend and version served recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.recommendation import PublishedLists, stack_recommenders
from tastemill.operators import ensembles
from tastemill.operators.popularity import item_popularity, rated_pairs
from tastemill.plans.shared_sql import USER_ITEM_RATINGS_CTE, LIST_ENTRIES_CTE, ranked
from tastemill.sources.storage import scratch_path
from tastemill.sources.tables import read_table

_LATEST_LISTS_CTE = f"""{LIST_ENTRIES_CTE},
recommenders(recommender, priority, weight) AS (VALUES ('cf', 1, 0.5), ('mf', 2, 0.3), ('dl', 3, 0.2)),
latest AS (
    SELECT * FROM served_lists JOIN recommenders USING (recommender)
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender ORDER BY generated_at DESC,
        recommendation_id DESC) = 1)"""


def _load_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_popularity(rated_pairs(read_table(spark, data_dir, "ratings")))


def ensemble_combine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's latest lists from all three recommenders by confidence, flagging empty lists."""
    return ensembles.combine_recommendations(
        read_table(spark, data_dir, "served_lists")
    )


COMBINED_RECOMMENDATIONS_SQL = f"""
WITH {_LATEST_LISTS_CTE},
lists AS (SELECT recommendation_id, list(item_id ORDER BY place) AS ids FROM entries GROUP BY ALL),
slots AS (SELECT * FROM (SELECT DISTINCT user_id FROM latest), recommenders)
SELECT user_id, recommender, recommendation_id, confidence, coalesce(ids, []) AS item_ids,
       ids IS NULL AS needs_fallback,
       (row_number() OVER (PARTITION BY user_id ORDER BY ids IS NULL, confidence DESC NULLS LAST, slots.priority))::INT
       AS confidence_rank
FROM slots LEFT JOIN latest USING (user_id, recommender) LEFT JOIN lists USING (recommendation_id)"""


def ensemble_priority_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's highest-priority non-empty list, falling back to the ten most popular items."""
    accounts, served_lists = (
        read_table(spark, data_dir, name) for name in ("user_accounts", "served_lists")
    )
    return ensembles.recommend_with_fallback(
        accounts, served_lists, _load_item_popularity(spark, data_dir)
    )


PRIORITY_FALLBACK_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE}, {_LATEST_LISTS_CTE},
answered AS (
    SELECT user_id, place::INT AS rank, item_id, recommender AS source
    FROM latest JOIN entries USING (recommendation_id) SEMI JOIN user_accounts USING (user_id)
    QUALIFY priority = min(priority) OVER (PARTITION BY user_id)),
chart AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, item_id))::INT AS rank, item_id
    FROM cells GROUP BY item_id QUALIFY rank <= 10)
SELECT * FROM answered
UNION ALL SELECT *, 'fallback' FROM (SELECT user_id FROM user_accounts ANTI JOIN answered USING (user_id)), chart"""


def ensemble_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten items by the weighted mean of the three recommenders' latest scores."""
    return ensembles.weighted_blend(read_table(spark, data_dir, "served_lists"))


WEIGHTED_BLEND_SQL = f"""
WITH {_LATEST_LISTS_CTE},
blended AS (
    SELECT user_id, item_id, sum(weight * score) / sum(weight) AS score, count(*)::INT AS source_count
    FROM latest JOIN entries USING (recommendation_id) GROUP BY user_id, item_id)
{ranked("blended", "user_id", "item_id", 10)}"""


def ensemble_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three recommenders' scores per user-item pair, with a stacked score fitted on observed ratings."""
    served_lists, ratings = (
        read_table(spark, data_dir, name) for name in ("served_lists", "ratings")
    )
    return stack_recommenders(served_lists, ratings, scratch_path(spark, "weights"))


def personal_popular_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten candidates, weighting the personalized score by 0.8 and popularity by 0.2."""
    return ensembles.blend_with_popularity(
        read_table(spark, data_dir, "served_lists"),
        _load_item_popularity(spark, data_dir),
    )


POPULARITY_BLEND_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE}, {LIST_ENTRIES_CTE},
candidates AS (
    SELECT user_id, item_id, max(score) AS s FROM served_lists JOIN entries USING (recommendation_id) GROUP BY ALL),
chart AS (SELECT item_id, count(*) / max(count(*)) OVER () AS share FROM cells GROUP BY item_id),
blended AS (
    SELECT user_id, item_id, coalesce((s - min(s) OVER own) / nullif(max(s) OVER own - min(s) OVER own, 0), 0)
           AS personal,
           coalesce(share, 0) AS popular, 0.8 * personal + 0.2 * popular AS score
    FROM candidates LEFT JOIN chart USING (item_id) WINDOW own AS (PARTITION BY user_id))
{ranked("blended", "user_id", "item_id", 10)}"""


def versioned_lists_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all versions, switch from v2 to v3, roll back, and return the active lists with their v3 list IDs."""
    published = PublishedLists(spark, scratch_path(spark, "published"))
    published.publish(read_table(spark, data_dir, "served_lists"))
    published.activate("v2")
    published.activate("v3")
    rolled_back = published.read().select(
        "user_id", "recommender", F.col("recommendation_id").alias("rolled_back_id")
    )
    published.roll_back()
    current = published.read().select(
        "user_id",
        "recommender",
        "model_version",
        "recommendation_id",
        "generated_at",
        "recommended_items",
    )
    return current.join(rolled_back, ["user_id", "recommender"], "left")


LISTS_AFTER_ROLLBACK_SQL = """
WITH published AS (
    SELECT * FROM served_lists WHERE recommender IN ('cf', 'mf', 'dl')
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender, model_version
                               ORDER BY generated_at DESC, recommendation_id DESC) = 1)
SELECT user_id, recommender, a.model_version, a.recommendation_id, a.generated_at, a.recommended_items,
       b.recommendation_id AS rolled_back_id
FROM (FROM published WHERE model_version = 'v2') a
LEFT JOIN (FROM published WHERE model_version = 'v3') b USING (user_id, recommender)"""
