"""Data preparation queries: imputation, outlier detection, scaling and rating tables for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.features import min_max_scale
from tastemill.jobs.preparation import normalize_features, separate_outliers
from tastemill.operators import ratings, scaling
from tastemill.operators.cleaning import filled
from tastemill.operators.encoding import preprocess
from tastemill.operators.quantiles import compute_distributions
from tastemill.operators.serving import deduplicate_requests
from tastemill.plans.shared_sql import USER_ITEM_RATINGS_CTE, snap_to_zero_sql
from tastemill.sources.storage import materialize, scratch_path
from tastemill.sources.tables import read_table


def normalize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute and standardize listing price, stock and sales. The missing ``weight`` column is skipped."""
    listings = read_table(spark, data_dir, "item_feed").select(
        "item_id", "updated_at", "price", "stock_quantity", "units_sold"
    )
    return normalize_features(
        listings, "z-score", "mean", ["price", "stock_quantity", "units_sold", "weight"]
    )


NORMALIZED_LISTINGS_SQL = """
WITH filled AS (
    SELECT item_id, updated_at, coalesce(price, avg(price) OVER ()) AS p,
           coalesce(stock_quantity, avg(stock_quantity) OVER ()) AS s,
                coalesce(units_sold, avg(units_sold) OVER ()) AS u
    FROM item_feed)
SELECT item_id, updated_at, coalesce((p - avg(p) OVER ()) / nullif(stddev_samp(p) OVER (), 0), p) AS price,
       coalesce((s - avg(s) OVER ()) / nullif(stddev_samp(s) OVER (), 0), s) AS stock_quantity,
       coalesce((u - avg(u) OVER ()) / nullif(stddev_samp(u) OVER (), 0), u) AS units_sold
FROM filled"""


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each missing-value strategy to listing prices, with one output column per strategy."""
    listings = read_table(spark, data_dir, "item_feed").select(
        "item_id", "updated_at", "price"
    )
    price_distribution = compute_distributions(listings, ["price"], [0.5])["price"]
    return listings.withColumns(
        {
            "mean_filled": filled(
                "price", scaling.compute_column_stats(listings, ["price"])["price"].mean
            ),
            "median_filled": filled("price", price_distribution.interpolated(0.5)),
            "element_median_filled": filled("price", price_distribution.element(0.5)),
            "constant_filled": filled("price", 0.0),
            "kept_by_drop": F.isnotnull("price"),
        }
    )


IMPUTED_PRICES_SQL = """
WITH prices AS (SELECT list(price::DOUBLE ORDER BY price) AS sorted FROM item_feed WHERE price IS NOT NULL)
SELECT item_id, updated_at, price, coalesce(price, avg(price) OVER ()) AS mean_filled,
       coalesce(price, median(price::DOUBLE) OVER ()) AS median_filled,
       coalesce(price, (SELECT sorted[ceil(len(sorted) / 2)::INT] FROM prices)) AS element_median_filled,
       coalesce(price, 0)::DOUBLE AS constant_filled, price IS NOT NULL AS kept_by_drop
FROM item_feed"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount is a z-score or IQR outlier, and write the inliers to a separate output."""
    outliers = separate_outliers(
        read_table(spark, data_dir, "purchases"),
        "total_amount",
        scratch_path(spark, "purchases"),
    )
    return outliers.select(
        "transaction_id", "total_amount", "z_score", "z_outlier", "iqr_outlier"
    )


AMOUNT_OUTLIERS_SQL = """
WITH measured AS (
    SELECT transaction_id, total_amount, (100 * total_amount)::DOUBLE AS cents,
           (total_amount - avg(total_amount) OVER ()) / nullif(stddev_pop(total_amount) OVER (), 0) AS z_score,
           quantile_cont(cents, 0.25) OVER () AS q1, quantile_cont(cents, 0.75) OVER () AS q3
    FROM purchases)
SELECT transaction_id, total_amount, z_score, coalesce(abs(z_score) > 3, false) AS z_outlier,
       cents NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS iqr_outlier
FROM measured WHERE z_outlier OR iqr_outlier"""


def scale_price_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each scaling method to catalog prices, with one output column per method."""
    catalog = read_table(spark, data_dir, "item_catalog")
    price = F.col("price")
    price_stats = scaling.compute_column_stats(catalog, ["price"])["price"]
    return catalog.select(
        "item_id",
        scaling.Scaler.of(price_stats, "minmax").apply(price).alias("minmax"),
        scaling.Scaler.of(price_stats, "zscore").apply(price).alias("zscore"),
        scaling.fit_scalers(catalog, "robust", ["price"])["price"]
        .apply(price)
        .alias("robust"),
        scaling.Scaler.of(price_stats, "l2").apply(price).alias("l2"),
        scaling.Scaler.of(price_stats, "standard")
        .apply(price, "zero")
        .alias("standard"),
        F.log1p(price).alias("log_scaled"),
    )


SCALED_PRICES_SQL = """
WITH prices AS (SELECT item_id, price::DOUBLE AS x FROM item_catalog),
stats AS (
    SELECT min(x) AS low, max(x) AS high, avg(x) AS mean, stddev_samp(x) AS s, stddev_pop(x) AS p,
           sqrt(sum(x * x)) AS norm,
           list(x ORDER BY x)[ceil(count(x) / 4)::INT] AS q1, list(x ORDER BY x)[ceil(3 * count(x) / 4)::INT] AS q3
    FROM prices WHERE x IS NOT NULL)
SELECT item_id, coalesce((x - low) / nullif(high - low, 0), x) AS minmax,
       coalesce((x - mean) / nullif(s, 0), x) AS zscore,
       coalesce((x - q1) / nullif(q3 - q1, 0), x) AS robust, coalesce(x / nullif(norm, 0), x) AS l2,
       coalesce((x - mean) / nullif(p, 0), x - x) AS standard, CASE WHEN x > -1 THEN ln(1 + x) END AS log_scaled
FROM prices, stats"""


def scale_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale listing prices within each category."""
    listings = read_table(spark, data_dir, "item_feed").select(
        "item_id", "category", "price"
    )
    return scaling.scale_within_groups(listings, "price", "category")


PRICES_WITHIN_CATEGORY_SQL = f"""
WITH quartiles AS (
    SELECT list(price ORDER BY price)[ceil(count(*) / 4)::INT] AS q1,
           list(price ORDER BY price)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM item_feed WHERE price IS NOT NULL)
SELECT item_id, category, price, (price - min(price) OVER g) / nullif(max(price) OVER g - min(price) OVER g, 0)
       AS minmax,
       CASE WHEN minmax IS NOT NULL THEN {snap_to_zero_sql("(price - avg(price) OVER g) / stddev_samp(price) OVER g")} END
            AS zscore,
       (price - q1) / nullif(q3 - q1, 0) AS robust
FROM item_feed, quartiles WINDOW g AS (PARTITION BY category)"""


def scale_to_fixed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each request's latency and prediction using fixed bounds of [0, 200] ms and [0, 1]."""
    return deduplicate_requests(
        read_table(spark, data_dir, "inference_log"), "latency_ms", "prediction"
    ).select(
        "request_id",
        min_max_scale(F.col("latency_ms"), 0, 200).alias("latency_scaled"),
        min_max_scale(F.col("prediction"), 0, 1).alias("prediction_scaled"),
    )


FIXED_RANGE_SQL = """
SELECT DISTINCT request_id, latency_ms / 200 AS latency_scaled,
       CASE WHEN isinf(prediction) THEN (prediction > 0)::INT ELSE prediction END AS prediction_scaled
FROM inference_log"""


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust scaling to purchase amounts using approximate quartiles from a single-pass sketch."""
    amounts = read_table(spark, data_dir, "purchases").select(
        "transaction_id", "total_amount"
    )
    return scaling.scale_by_approx_quartiles(amounts, "total_amount")


def preprocess_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each account's age and income, and label-encode its gender, country and status."""
    num_cols = ["age", "monthly_income"]
    cat_cols = ["gender", "country", "status"]
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", *num_cols, *cat_cols
    )
    return preprocess(accounts, num_cols, cat_cols).toDF(
        "user_id", "age_z", "income_z", *(f"{c}_code" for c in cat_cols)
    )


PREPROCESSED_ACCOUNTS_SQL = """
WITH filled AS (
    SELECT user_id, coalesce(age, median(age::DOUBLE) OVER ()) AS a,
           coalesce(monthly_income, median(monthly_income::DOUBLE) OVER ()) AS i,
           coalesce(gender, (SELECT gender FROM user_accounts GROUP BY 1 ORDER BY count(gender) DESC, 1 LIMIT 1)) AS g,
           coalesce(country, (SELECT country FROM user_accounts GROUP BY 1 ORDER BY count(country) DESC, 1 LIMIT 1))
                AS c,
           coalesce(status, (SELECT status FROM user_accounts GROUP BY 1 ORDER BY count(status) DESC, 1 LIMIT 1)) AS s
    FROM user_accounts)
SELECT user_id, coalesce((a - avg(a) OVER ()) / nullif(stddev_pop(a) OVER (), 0), a - a) AS age_z,
       coalesce((i - avg(i) OVER ()) / nullif(stddev_pop(i) OVER (), 0), i - i) AS income_z,
       CASE WHEN g IS NOT NULL THEN dense_rank() OVER (ORDER BY g) - 1 END::INT AS gender_code,
       CASE WHEN c IS NOT NULL THEN dense_rank() OVER (ORDER BY c) - 1 END::INT AS country_code,
       CASE WHEN s IS NOT NULL THEN dense_rank() OVER (ORDER BY s) - 1 END::INT AS status_code
FROM filled"""


def interaction_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training interactions, enriched with genre, user-item interaction count and item popularity."""
    catalog = read_table(spark, data_dir, "item_catalog").select("item_id", "genre")
    interactions = materialize(
        ratings.build_training_interactions(
            read_table(spark, data_dir, "ratings"), catalog
        )
    )
    enriched = ratings.with_frequency_and_popularity(interactions).join(
        catalog, "item_id"
    )
    return enriched.select(
        *interactions.columns, "genre", "interaction_count", "popularity"
    )


TRAINING_INTERACTIONS_SQL = """
SELECT rating_id, user_id, item_id, coalesce(rating, 0)::DOUBLE AS rating, genre,
       count(*) OVER (PARTITION BY user_id, item_id) AS interaction_count,
       count(*) OVER (PARTITION BY item_id) AS popularity
FROM (SELECT DISTINCT * FROM ratings) JOIN item_catalog USING (item_id)"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and summary statistics for the training ratings."""
    df = ratings.get_catalog_ratings(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "item_catalog"),
    )
    return ratings.describe_ratings(df)


RATING_DISTRIBUTION_SQL = """
WITH used AS (SELECT DISTINCT * FROM ratings SEMI JOIN item_catalog USING (item_id))
SELECT * FROM (SELECT coalesce(rating, 0)::DECIMAL(2, 1) AS rating, count(*) AS row_count FROM used GROUP BY 1),
    (SELECT count(rating) AS rated_count, avg(rating) AS mean_rating, stddev_samp(rating) AS std_dev,
            min(rating) AS min_rating, max(rating) AS max_rating FROM used)"""


def rating_bias_and_centering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debiased (global, user, item), centered and scaled ratings, saving the means for the inverse transform."""
    user_item_ratings = materialize(
        ratings.get_user_item_ratings(read_table(spark, data_dir, "ratings"))
    )
    return (
        ratings.RatingEffects.fit(user_item_ratings)
        .save(scratch_path(spark, "effects"))
        .remove_from(user_item_ratings)
    )


RATING_EFFECTS_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE}
SELECT *, avg(rating) OVER () AS global_mean,
       sum(rating) OVER (PARTITION BY user_id) / count(DISTINCT item_id) OVER () - global_mean AS user_bias,
       sum(rating) OVER (PARTITION BY item_id) / count(DISTINCT user_id) OVER () - global_mean AS item_bias,
       rating - global_mean - user_bias - item_bias AS adjusted,
       rating - avg(rating) OVER (PARTITION BY user_id) AS user_centered,
       (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0) AS unit_scaled
FROM cells"""
