"""Recommendation queries based on neighborhood collaborative filtering (CF), tag similarity and popularity."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs import recommendation
from tastemill.models import neighborhood
from tastemill.operators import popularity, tags
from tastemill.plans.shared_sql import (
    USER_ITEM_RATINGS_CTE,
    TAG_SIMILARITIES_CTE,
    FACTOR_VECTORS_CTE,
    ranked,
)
from tastemill.sources.storage import scratch_path
from tastemill.sources.tables import read_table

_RATING_MATRIX_CTE = f"""{USER_ITEM_RATINGS_CTE},
matrix AS (SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
width AS (SELECT count(DISTINCT item_id) AS n FROM matrix),
users AS (
    SELECT user_id, sum(rating) / n AS mean, sqrt(sum(rating * rating) - sum(rating) ** 2 / n) AS norm, n
    FROM matrix, width GROUP BY user_id, n)"""

_USER_SIMILARITIES_CTE = """
user_pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.rating * b.rating) AS dot, count(*) AS shared_items
    FROM matrix a JOIN matrix b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL),
user_similarities AS (
    SELECT p.user_id, neighbor_id, coalesce((dot - a.n * a.mean * b.mean) / nullif(a.norm * b.norm, 0), 0)
           AS similarity,
           shared_items
    FROM user_pairs p JOIN users a ON a.user_id = p.user_id JOIN users b ON b.user_id = neighbor_id)"""

_ITEM_SIMILARITIES_CTE = """
mean_squares AS (SELECT sum(mean * mean) AS squares FROM users),
items AS (
    SELECT item_id, sum(rating * mean) AS pull, sqrt(sum((rating - mean) ** 2 - mean * mean) + squares) AS norm, squares
    FROM matrix JOIN users USING (user_id), mean_squares GROUP BY item_id, squares),
item_pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.rating * b.rating) AS dot, count(*) AS shared_users
    FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
item_similarities AS (
    SELECT p.item_id, neighbor_id,
           coalesce((dot - a.pull - b.pull + a.squares) / nullif(a.norm * b.norm, 0), 0) AS similarity, shared_users
    FROM item_pairs p JOIN items a ON a.item_id = p.item_id JOIN items b ON b.item_id = neighbor_id)"""


def _neighbor_weights_sql(key_col: str, similarity_table: str) -> str:
    """Build a subquery of the top 20 neighbors per key, weighted by their L1-normalized similarities."""
    return f"""(
    SELECT {key_col}, neighbor_id, coalesce(similarity / nullif(sum(abs(similarity)) OVER (PARTITION BY {key_col}), 0), 0)
           AS share
    FROM ({ranked(similarity_table, key_col, "neighbor_id", 20, "similarity")}))"""


_USER_SCORES_CTE = f"""{_USER_SIMILARITIES_CTE},
user_shares AS {_neighbor_weights_sql("user_id", "user_similarities")},
user_scores AS (
    SELECT s.user_id, item_id, sum(share * rating) AS score
    FROM user_shares s JOIN matrix m ON m.user_id = neighbor_id GROUP BY ALL)"""

_ITEM_SCORES_CTE = f"""{_ITEM_SIMILARITIES_CTE},
item_scores AS (
    SELECT user_id, s.item_id, sum(share * rating) AS score
    FROM {_neighbor_weights_sql("item_id", "item_similarities")} s JOIN matrix m ON m.item_id = neighbor_id GROUP BY ALL)"""


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhood.build_rating_matrix(read_table(spark, data_dir, "ratings"))


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 20 nearest neighbors by cosine similarity of mean-centered ratings."""
    return neighborhood.similar_users(_load_rating_matrix(spark, data_dir))


USER_NEIGHBORS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_USER_SIMILARITIES_CTE} {ranked("user_similarities", "user_id", "neighbor_id", 20, "similarity")}"""


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 20 approximate nearest neighbors at a fixed cost per rating, regardless of item popularity."""
    return neighborhood.similar_users(
        _load_rating_matrix(spark, data_dir), exact=False
    ).drop("shared_items")


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 20 nearest neighbors by cosine similarity of user-mean-centered ratings."""
    return neighborhood.similar_items(_load_rating_matrix(spark, data_dir))


ITEM_NEIGHBORS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_ITEM_SIMILARITIES_CTE} {ranked("item_similarities", "item_id", "neighbor_id", 20, "similarity")}"""


def user_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 unrated items per user with user-based CF."""
    return recommendation.recommend_by_neighbors(
        read_table(spark, data_dir, "ratings"),
        scratch_path(spark, "user-based"),
        "user",
    )


USER_BASED_LISTS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_USER_SCORES_CTE},
unrated AS (SELECT * FROM user_scores ANTI JOIN matrix USING (user_id, item_id) WHERE round(score, 9) > 0)
{ranked("unrated", "user_id", "item_id", 5)}"""


def item_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 unrated items per user with item-based CF."""
    return recommendation.recommend_by_neighbors(
        read_table(spark, data_dir, "ratings"),
        scratch_path(spark, "item-based"),
        "item",
    )


ITEM_BASED_LISTS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_ITEM_SCORES_CTE},
unrated AS (SELECT * FROM item_scores ANTI JOIN matrix USING (user_id, item_id) WHERE round(score, 9) > 0)
{ranked("unrated", "user_id", "item_id", 5)}"""


def cf_compare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the in-sample RMSE of user-based and item-based CF for each user."""
    return recommendation.compare_neighborhoods(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "predictions")
    )


NEIGHBORHOOD_ERRORS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_USER_SCORES_CTE}, {_ITEM_SCORES_CTE}
SELECT user_id, count(*) AS cell_count, sqrt(avg((rating - coalesce(u.score, 0)) ** 2)) AS user_based_rmse,
       sqrt(avg((rating - coalesce(i.score, 0)) ** 2)) AS item_based_rmse
FROM matrix LEFT JOIN user_scores u USING (user_id, item_id) LEFT JOIN item_scores i USING (user_id, item_id)
GROUP BY user_id"""


def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of user-based CF with 5-fold cross-validation, grouped by user."""
    return neighborhood.cross_validate_users(_load_rating_matrix(spark, data_dir))


USER_FOLD_ERRORS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_USER_SIMILARITIES_CTE},
folds AS (
    SELECT user_id, ((row_number() OVER (ORDER BY user_id) - 1) // nullif(count(*) OVER () // 5, 0))::INT AS fold
    FROM users),
outside AS (
    SELECT s.* FROM user_similarities s JOIN folds a USING (user_id) JOIN folds b ON b.user_id = neighbor_id
    WHERE a.fold <> b.fold),
scores AS (
    SELECT s.user_id, item_id, sum(share * rating) AS score
    FROM {_neighbor_weights_sql("user_id", "outside")} s JOIN matrix m ON m.user_id = neighbor_id GROUP BY ALL),
errors AS (
    SELECT user_id, sqrt(avg((rating - coalesce(score, 0)) ** 2)) AS rmse
    FROM matrix LEFT JOIN scores USING (user_id, item_id) GROUP BY user_id)
SELECT fold, count(*) AS user_count, avg(rmse) AS fold_rmse, avg(avg(rmse)) OVER () AS overall_rmse
FROM errors JOIN folds USING (user_id) WHERE fold < 5 GROUP BY fold"""


def preference_weighted_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items with user-based CF, multiplying each score by the user's genre preference weight."""
    model = neighborhood.NeighborhoodModel.fit(_load_rating_matrix(spark, data_dir))
    return model.recommend_by_preference(
        read_table(spark, data_dir, "user_accounts"),
        read_table(spark, data_dir, "item_catalog"),
    )


PREFERENCE_WEIGHTED_LISTS_SQL = rf"""
WITH {_RATING_MATRIX_CTE}, {_USER_SCORES_CTE},
stated AS (
    SELECT user_id, item_id, score AS prediction,
           [p.preference_value FOR p IN preferences IF p.preference_key = 'weight.' || genre][-1] AS text
    FROM user_scores ANTI JOIN matrix USING (user_id, item_id)
    LEFT JOIN item_catalog USING (item_id) LEFT JOIN user_accounts USING (user_id)),
weighted AS (
    SELECT user_id, item_id, CASE WHEN regexp_full_match(text, '\d+(\.\d+)?') THEN text::DOUBLE ELSE 1 END AS weight,
           prediction * weight AS score
    FROM stated WHERE round(score, 9) > 0)
{ranked("weighted", "user_id", "item_id", 5)}"""


def bias_adjusted_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items with user-based CF after removing global, user and item biases from the ratings."""
    return neighborhood.NeighborhoodModel.fit(
        _load_rating_matrix(spark, data_dir)
    ).recommend_without_bias()


BIAS_ADJUSTED_LISTS_SQL = f"""
WITH {_RATING_MATRIX_CTE}, {_USER_SCORES_CTE},
column_means AS (SELECT item_id, sum(rating) / (SELECT count(*) FROM users) AS mean FROM matrix GROUP BY item_id),
unrated AS (SELECT user_id, item_id FROM user_scores ANTI JOIN matrix USING (user_id, item_id)),
adjusted AS (
    SELECT c.user_id, c.item_id,
           sum(share * (coalesce(m.rating, 0) - u.mean - i.mean + (SELECT avg(rating) FROM matrix))) AS score
    FROM unrated c JOIN user_shares s USING (user_id) JOIN column_means i USING (item_id)
    JOIN users u ON u.user_id = neighbor_id LEFT JOIN matrix m ON m.user_id = neighbor_id AND m.item_id = c.item_id
    GROUP BY c.user_id, c.item_id)
{ranked("adjusted", "user_id", "item_id", 5)}"""


def popularity_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 items by rating count to each user, excluding items they have already rated."""
    return popularity.recommend_popular(
        read_table(spark, data_dir, "user_accounts"),
        read_table(spark, data_dir, "ratings"),
    )


POPULAR_UNRATED_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE},
chart AS (SELECT item_id, count(*) AS popularity FROM cells GROUP BY item_id),
unrated AS (
    SELECT * FROM (SELECT user_id, item_id, popularity FROM user_accounts, chart)
    ANTI JOIN cells USING (user_id, item_id))
{ranked("unrated", "user_id", "item_id", 5, "popularity")}"""


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular items rated above the global mean to users with no ratings."""
    return popularity.recommend_to_new_users(
        read_table(spark, data_dir, "user_accounts"),
        read_table(spark, data_dir, "ratings"),
    )


NEW_USER_LISTS_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE},
well_rated AS (
    SELECT item_id, avg(rating) AS mean_rating, count(*) AS popularity FROM cells GROUP BY item_id
    HAVING mean_rating > (SELECT avg(rating) FROM cells)),
offers AS (SELECT * FROM (SELECT user_id FROM user_accounts ANTI JOIN cells USING (user_id)), well_rated)
{ranked("offers", "user_id", "item_id", 10, "popularity")}"""


def item_tag_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbors by Jaccard similarity of their tags."""
    return tags.similar_by_tags(read_table(spark, data_dir, "item_catalog"))


SIMILAR_BY_TAGS_SQL = f"""
WITH {TAG_SIMILARITIES_CTE} {ranked("tag_similarities", "item_id", "similar_item_id", 10, "similarity")}"""


def approx_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a tag Jaccard similarity of at least 0.5. Prefix filtering produces no false negatives."""
    return tags.overlapping_pairs(read_table(spark, data_dir, "item_catalog"))


OVERLAPPING_TAG_PAIRS_SQL = f"""
WITH {TAG_SIMILARITIES_CTE}
SELECT item_id AS item_a, similar_item_id AS item_b, similarity
FROM tag_similarities WHERE item_id < similar_item_id AND similarity >= 0.5"""


def hybrid_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 items per user by the saved model's score for a rated item plus tag similarity to it."""
    ratings, catalog = (
        read_table(spark, data_dir, name) for name in ("ratings", "item_catalog")
    )
    return recommendation.recommend_hybrid(
        ratings, catalog, data_dir, scratch_path(spark, "hybrid")
    )


HYBRID_LISTS_SQL = f"""
WITH {FACTOR_VECTORS_CTE}, {TAG_SIMILARITIES_CTE},
best_sources AS (
    SELECT user_id, similar_item_id AS recommended_item, item_id AS source_item, prediction + similarity AS hybrid_score
    FROM (SELECT DISTINCT user_id, item_id, list_dot_product(u, v) AS prediction
          FROM ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id))
    JOIN tag_similarities USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, similar_item_id ORDER BY round(hybrid_score, 9) DESC, item_id) = 1)
{ranked("best_sources", "user_id", "recommended_item", 10, "hybrid_score")}"""
