"""Feature engineering queries for item revenue time series, users, reviews, purchases, tags and factor vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions import features as expressions
from tastemill.functions.text import hash_bucket, ngrams, tokens
from tastemill.operators import features, series
from tastemill.operators.encoding import fill_with_mode, frequency_encode
from tastemill.operators.relational import computed_once
from tastemill.operators.tags import item_tags
from tastemill.operators.warehouse_rules import USER_STATUSES
from tastemill.plans.shared_sql import ITEM_TAGS_CTE, JSON_MESSAGES_CTE, json_string
from tastemill.sources.tables import read_table

DEFAULT_FEATURES = {"theme": "light", "newsletter": "no"}
PROFILE_FEATURES = ("gender", "country", "city")

_DAILY_REVENUE_CTE = """
sales AS (
    SELECT item_id, transaction_date::DATE AS sale_day, sum(total_amount) AS amount
    FROM purchases WHERE status = 'completed' GROUP BY ALL),
days AS (
    SELECT item_id, first_day + t::INT AS sale_day, t::INT AS t
    FROM (SELECT item_id, min(sale_day) AS first_day, unnest(range(max(sale_day) - min(sale_day) + 1)) AS t
          FROM sales GROUP BY item_id)),
series AS (SELECT days.*, coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
    FROM days LEFT JOIN sales USING (item_id, sale_day))"""

_REVIEW_TOKENS_CTE = r"""
texts AS (
    SELECT DISTINCT rating_id, review,
           CASE WHEN regexp_full_match(review, '[ \t\n\v\f\r]+') THEN []
                ELSE regexp_split_to_array(regexp_replace(review, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS words
    FROM ratings WHERE review IS NOT NULL)"""


def _load_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compute_daily_revenue(read_table(spark, data_dir, "purchases"))


def series_lag_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per item with a 1-day lag, the mean of the prior 3 days and an anomaly flag (above 120)."""
    lagged = series.build_lag_features(
        _load_daily_revenue(spark, data_dir), "item_id", lag=1, window=3, threshold=120
    )
    return lagged.withColumnsRenamed({"day": "sale_day", "value": "revenue"})


LAGGED_REVENUE_SQL = f"""
WITH {_DAILY_REVENUE_CTE}
SELECT *, lag(revenue) OVER days AS lag_1,
       CASE WHEN t >= 3 THEN avg(revenue) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3,
       revenue > 120 AS is_anomaly
FROM series WINDOW days AS (PARTITION BY item_id ORDER BY t)"""


def series_seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean daily revenue per complete 7-day period, reported on the following day."""
    return series.compute_seasonal_means(
        _load_daily_revenue(spark, data_dir), "item_id", period=7
    ).withColumnRenamed("day", "sale_day")


WEEKLY_REVENUE_MEANS_SQL = f"""
WITH {_DAILY_REVENUE_CTE}
SELECT item_id, t, sale_day,
       avg(revenue) OVER (PARTITION BY item_id ORDER BY t ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS period_mean
FROM series QUALIFY t > 0 AND t % 7 = 0"""


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares slope of each item's daily revenue."""
    return series.compute_trend(
        _load_daily_revenue(spark, data_dir), "item_id"
    ).withColumnRenamed("mean", "mean_revenue")


REVENUE_TREND_SQL = f"""
WITH {_DAILY_REVENUE_CTE}
SELECT item_id, count(*)::INT AS day_count, avg(revenue) AS mean_revenue,
       CASE WHEN count(*) > 1 THEN regr_slope(revenue, t) END AS slope
FROM series GROUP BY item_id"""


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features: scaled age, one-hot gender, interaction counts and click-through rate."""
    messages = read_table(spark, data_dir, "bus_messages").where(
        F.col("topic") == "user_interactions"
    )
    return features.build_user_features(
        read_table(spark, data_dir, "user_accounts"), messages
    )


USER_FEATURES_SQL = f"""
WITH {JSON_MESSAGES_CTE},
events AS (
    SELECT DISTINCT msg_value, {json_string("user_id")} AS who, {json_string("interaction_type")} AS kind
    FROM messages WHERE topic = 'user_interactions')
SELECT user_id, coalesce(age, 0) / 100 AS age_scaled, (gender IS NOT DISTINCT FROM 'male')::INT AS gender_male,
       (gender IS NOT DISTINCT FROM 'female')::INT AS gender_female,
       (gender IS NOT DISTINCT FROM 'other')::INT AS gender_other,
       count(who) AS interaction_count, ln(1 + count(who)) AS interaction_count_log,
       count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'view') AS view_count,
       coalesce(click_count / nullif(view_count, 0), 0) AS ctr
FROM user_accounts LEFT JOIN events ON who = user_id::VARCHAR GROUP BY user_id, age, gender"""


def _load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "ratings")
        .select("rating_id", "review")
        .where(F.isnotnull("review"))
        .distinct()
    )


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, character ratios and lexicon-based sentiment from each review."""
    return features.extract_text_features(_load_review_texts(spark, data_dir), "review")


TEXT_FEATURES_SQL = rf"""
WITH {_REVIEW_TOKENS_CTE}
SELECT rating_id, len(words)::INT AS word_count, length(review)::INT AS text_length,
       len(regexp_extract_all(review, '\pL')) / nullif(text_length, 0) AS alpha_ratio,
       len(regexp_extract_all(review, '\p{{Nd}}')) / nullif(text_length, 0) AS digit_ratio,
       (len([w FOR w IN words IF lower(w) IN ('good', 'great', 'excellent', 'positive')])
        - len([w FOR w IN words IF lower(w) IN ('bad', 'poor', 'negative', 'terrible')]))
       / nullif(word_count, 0) AS sentiment,
       (lower(review) = 'positive')::INT AS is_positive_label
FROM texts"""


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into word bigrams with their positions."""
    tokenized = computed_once(
        _load_review_texts(spark, data_dir), "words", tokens(F.col("review"))
    )
    return tokenized.select(
        "rating_id", F.posexplode(ngrams(F.col("words"), 2)).alias("gram_no", "bigram")
    )


BIGRAMS_SQL = f"""
WITH {_REVIEW_TOKENS_CTE},
words AS (SELECT rating_id, unnest(words) AS word, (generate_subscripts(words, 1) - 1)::INT AS gram_no FROM texts)
SELECT rating_id, gram_no, word || ' ' || lead(word) OVER (PARTITION BY rating_id ORDER BY gram_no) AS bigram
FROM words QUALIFY bigram IS NOT NULL"""


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build basket, discount, income and time features for each purchase."""
    return features.build_transaction_features(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "user_accounts"),
    )


PURCHASE_FEATURES_SQL = """
SELECT transaction_id, total_amount / nullif(quantity, 0) AS avg_basket_size,
       100 * (list_price * quantity - total_amount) / nullif(list_price * quantity, 0) AS discount_percentage,
       total_amount / nullif(monthly_income, 0) AS income_ratio, (total_amount > 1000)::INT AS is_large,
       hour(transaction_date)::INT AS hour_of_day, (dayofweek(transaction_date) + 1)::INT AS day_of_week,
       day(transaction_date)::INT AS day_of_month
FROM purchases LEFT JOIN user_accounts USING (user_id)"""


def polynomial_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polynomial, interaction, threshold and numeric-categorical cross features for each purchase."""
    quantity, price, amount = (
        F.col(name).cast("double")
        for name in ("quantity", "list_price", "total_amount")
    )
    input_cols = {"quantity": quantity, "price": price, "amount": amount}
    feature_cols = {
        **{
            name: expr
            for name, expr in expressions.polynomial_features(input_cols, 2).items()
            if name.endswith("_2")
        },
        **expressions.pairwise_interactions(input_cols),
        "product_power": expressions.product_power(quantity, price, 2),
        "amount_x_status": expressions.multiply_by_category_length(
            amount, F.col("status")
        ),
        "quantity_above_1": expressions.above(quantity, 1),
        "interaction_term": expressions.multiply_non_null(quantity, price, amount),
    }
    return (
        read_table(spark, data_dir, "purchases")
        .withColumns(feature_cols)
        .select("transaction_id", *feature_cols)
    )


POLYNOMIAL_FEATURES_SQL = """
SELECT transaction_id, q * q AS quantity_poly_2, p * p AS price_poly_2, a * a AS amount_poly_2,
       q * p AS quantity_x_price, q * a AS quantity_x_amount, p * a AS price_x_amount, (q * p) ** 2 AS product_power,
       a * length(status) AS amount_x_status, (q > 1)::INT AS quantity_above_1,
       coalesce(q, 1) * coalesce(p, 1) * coalesce(a, 1) AS interaction_term
FROM (SELECT *, quantity::DOUBLE AS q, list_price::DOUBLE AS p, total_amount::DOUBLE AS a FROM purchases)"""


def rowwise_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-wise imputation, scaling, outlier replacement and feature selection to the item factor vectors."""
    return features.scale_within_rows(
        read_table(spark, data_dir, "item_factors"), "features"
    )


ROWWISE_SCALING_SQL = """
WITH elements AS (
    SELECT item_id, (generate_subscripts(features, 1) - 1)::INT AS feature_no,
           unnest([CASE WHEN isfinite(x) THEN x END FOR x IN features]) AS x FROM item_factors),
complete AS (
    SELECT *, avg(x) OVER (PARTITION BY item_id) AS mean, coalesce(x, mean) AS filled
    FROM elements QUALIFY mean IS NOT NULL)
SELECT item_id, feature_no, filled, (filled - mean) / nullif(stddev_pop(filled) OVER own, 0) AS z_score,
       (filled - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0) AS minmax,
       CASE WHEN round(abs(z_score), 9) >= 2 THEN mean ELSE filled END AS despiked,
       (filled - mean) ** 2 >= 0.25 AS selected
FROM complete WINDOW own AS (PARTITION BY item_id)"""


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode-impute and cross each account's country and gender, frequency-encode country and one-hot encode status."""
    accounts = fill_with_mode(
        read_table(spark, data_dir, "user_accounts"), ["country", "gender"]
    )
    status_flags = expressions.one_hot("status", USER_STATUSES)
    feature_cross = expressions.cross_categories(
        F.col("country"), F.col("gender")
    ).alias("country_gender")
    encoded = frequency_encode(accounts, "country").withColumns(status_flags)
    return encoded.select(
        "user_id",
        "country",
        "gender",
        "country_frequency",
        feature_cross,
        *status_flags,
    )


ENCODED_CATEGORIES_SQL = """
WITH filled AS (
    SELECT user_id, coalesce(status, '') AS status,
           coalesce(country, (SELECT country FROM user_accounts GROUP BY 1 ORDER BY count(country) DESC, 1 LIMIT 1))
                AS c,
           coalesce(gender, (SELECT gender FROM user_accounts GROUP BY 1 ORDER BY count(gender) DESC, 1 LIMIT 1)) AS g
    FROM user_accounts)
SELECT user_id, c AS country, g AS gender, nullif(count(c) OVER (PARTITION BY c), 0) AS country_frequency,
       c || '_' || g AS country_gender, (status = 'active')::INT AS status_active,
       (status = 'inactive')::INT AS status_inactive, (status = 'banned')::INT AS status_banned
FROM filled"""


def tag_feature_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each item tag into one of 1000 buckets."""
    return item_tags(read_table(spark, data_dir, "item_catalog")).withColumn(
        "bucket", hash_bucket(F.col("tag"), 1000)
    )


TAG_BUCKETS_SQL = f"""
WITH {ITEM_TAGS_CTE},
points AS (SELECT *, [unicode(substring(tag, i, 1))::BIGINT FOR i IN range(1, length(tag) + 1)] AS cs FROM item_tags),
hashed AS (
    SELECT *, list_reduce(flatten([CASE WHEN c < 65536 THEN [c] ELSE [55232 + c // 1024, 56320 + c % 1024] END
           FOR c IN cs]),
                          lambda h, unit: (31 * h + unit) % 4294967296) AS h
    FROM points)
SELECT item_id, tag, (least(h, 4294967296 - h) % 1000)::INT AS bucket FROM hashed"""


def merge_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's default, profile and preference features, in increasing order of precedence."""
    feature_sets = {
        "default": features.build_constant_features(DEFAULT_FEATURES),
        "profile": features.build_column_features(PROFILE_FEATURES),
        "preference": F.col("preferences"),
    }
    return features.merge_features(
        read_table(spark, data_dir, "user_accounts"), "user_id", feature_sets
    )


MERGED_FEATURES_SQL = """
WITH mentions(user_id, feature_name, feature_value, source, place) AS (
    SELECT user_id, unnest(['theme', 'newsletter']), unnest(['light', 'no']), 'default', -1 FROM user_accounts
    UNION ALL SELECT user_id, unnest(['gender', 'country', 'city']), unnest([gender, country, city]), 'profile', 0
    FROM user_accounts
    UNION ALL SELECT user_id, unnest([p.preference_key FOR p IN preferences]),
        unnest([p.preference_value FOR p IN preferences]), 'preference', generate_subscripts(preferences, 1)
    FROM user_accounts)
SELECT * EXCLUDE (place) FROM mentions
WHERE feature_name IS NOT NULL AND (source <> 'profile' OR feature_value IS NOT NULL)
QUALIFY place = max(place) OVER (PARTITION BY user_id, feature_name)"""
