"""Evaluation metrics for the saved model, the served recommendation lists and the scoring service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import clip
from tastemill.jobs.serving import log_daily_metrics, report_evaluation
from tastemill.models.factors import FactorModel
from tastemill.models.triplet import binarize_ratings
from tastemill.operators import metrics
from tastemill.operators.ensembles import get_latest_lists, parse_list_entries
from tastemill.operators.ratings import (
    HIGHEST_RATING,
    LIKED_FROM,
    LOWEST_RATING,
    USER_ITEM_KEYS,
    get_user_item_ratings,
)
from tastemill.operators.serving import (
    compute_endpoint_metrics,
    get_labelled_predictions,
)
from tastemill.plans.shared_sql import (
    USER_ITEM_RATINGS_CTE,
    LABELLED_REQUESTS_CTE,
    LIST_ENTRIES_CTE,
    SCORED_RATINGS_CTE,
    FACTOR_VECTORS_CTE,
)
from tastemill.sources.storage import materialize, scratch_path
from tastemill.sources.tables import read_table

LOSS_REGULARIZATION = 0.01


def _load_user_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_user_item_ratings(read_table(spark, data_dir, "ratings"))


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error metrics and regularized loss on all rated user-item pairs it can score."""
    model = FactorModel.load(spark, data_dir)
    error_metrics = metrics.regression_metrics("rating")
    totals = model.predict(_load_user_item_ratings(spark, data_dir)).agg(
        F.count("*").alias("cell_count"), *metrics.named(error_metrics)
    )
    penalty = LOSS_REGULARIZATION * model.stacked().agg(model.square_sum()).scalar()
    return totals.withColumn(
        "total_loss",
        F.coalesce(F.col("mse") * F.col("cell_count"), F.lit(0.0)) + penalty,
    )


RATING_ERRORS_SQL = f"""
WITH {SCORED_RATINGS_CTE},
elements AS (SELECT unnest(u) AS x FROM user_vectors UNION ALL SELECT unnest(v) FROM item_vectors)
SELECT count(*) AS cell_count, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       1 - mse / nullif(var_pop(rating), 0) AS r2, 1 - var_pop(e) / nullif(var_pop(rating), 0) AS explained_variance,
       coalesce(sum(e * e), 0) + 0.01 * (SELECT coalesce(sum(x * x), 0) FROM elements) AS total_loss
FROM (SELECT rating, rating - prediction AS e FROM scored_cells)"""


def weighted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's per-class and support-weighted precision, recall and F1 on whole-star ratings."""

    def round_to_stars(column: str) -> Column:
        return F.floor(clip(F.col(column), LOWEST_RATING, HIGHEST_RATING) + 0.5)

    scored = FactorModel.load(spark, data_dir).predict(
        _load_user_item_ratings(spark, data_dir)
    )
    return metrics.build_classification_report(
        scored.select(
            round_to_stars("rating").alias("label"),
            round_to_stars("prediction").alias("prediction"),
        )
    )


STAR_CLASS_METRICS_SQL = f"""
WITH {SCORED_RATINGS_CTE},
stars AS (SELECT floor(rating + 0.5) AS truth, least(5, greatest(1, floor(prediction + 0.5))) AS guess
    FROM scored_cells),
classes AS (
    SELECT c::INT::VARCHAR AS class_label, count(*) FILTER (truth = c) AS support,
           coalesce(avg((truth = c)::INT) FILTER (guess = c), 0) AS p,
           coalesce(avg((guess = c)::INT) FILTER (truth = c), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM stars, (SELECT truth AS c FROM stars UNION SELECT guess FROM stars) GROUP BY c)
SELECT class_label, support, p AS precision, r AS recall, f1 FROM classes
UNION ALL SELECT 'weighted', sum(support)::BIGINT, weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support)
FROM classes HAVING count(*) > 0"""


def triplet_loss_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triplet loss of the saved factor vectors over each user's liked and disliked items."""
    return metrics.compute_triplet_losses(
        FactorModel.load(spark, data_dir).distances(
            binarize_ratings(_load_user_item_ratings(spark, data_dir))
        )
    )


TRIPLET_LOSSES_SQL = f"""
WITH {SCORED_RATINGS_CTE},
distances AS (SELECT user_id, rating, list_sum([(u[i] - v[i]) ** 2 FOR i IN range(1, 11)]) AS d FROM scored_cells)
SELECT user_id, count(*) AS triplet_count, avg(greatest(p.d - n.d + 1, 0)) AS mean_loss,
       count(*) FILTER (p.d < n.d) AS ordered_count
FROM distances p JOIN distances n USING (user_id) WHERE p.rating >= 4 AND n.rating <= 2 GROUP BY user_id"""


def global_top_k_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the saved model's global top ten predictions, joined to liked ratings by item."""
    ratings = (
        read_table(spark, data_dir, "ratings")
        .select("rating_id", *USER_ITEM_KEYS, "rating")
        .distinct()
    )
    return metrics.compute_global_top_k_metrics(
        materialize(FactorModel.load(spark, data_dir).predict(ratings))
    )


GLOBAL_TOP_K_METRICS_SQL = f"""
WITH {FACTOR_VECTORS_CTE},
scored AS (
    SELECT DISTINCT rating_id, item_id, rating, list_dot_product(u, v) AS prediction
    FROM ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)),
relevant AS (FROM scored WHERE rating >= 4),
recommended AS (FROM scored ORDER BY round(prediction, 9) DESC, rating_id LIMIT 10),
counts AS (
    SELECT (SELECT count(*) FROM relevant) AS relevant_count, (SELECT count(*) FROM recommended) AS recommended_count,
           (SELECT count(*) FROM relevant JOIN recommended USING (item_id)) AS hit_count)
SELECT *, hit_count / nullif(recommended_count, 0) AS precision, hit_count / nullif(relevant_count, 0) AS recall
FROM counts"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, MAP and MRR of the latest served lists, per recommender and model version."""
    group_cols = ["recommender", "model_version"]
    latest_lists = parse_list_entries(
        get_latest_lists(read_table(spark, data_dir, "served_lists"), group_cols)
    )
    liked = _load_user_item_ratings(spark, data_dir).where(
        F.col("rating") >= LIKED_FROM
    )
    return metrics.compute_ranking_metrics(
        latest_lists.withColumn("item_ids", F.col("entries.item_id")), liked, group_cols
    )


RANKING_METRICS_SQL = f"""
WITH {USER_ITEM_RATINGS_CTE}, {LIST_ENTRIES_CTE},
liked AS (FROM cells WHERE rating >= 4),
latest AS (
    SELECT * FROM served_lists
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender, model_version
                               ORDER BY generated_at DESC, recommendation_id DESC) = 1),
hits AS (
    SELECT recommendation_id, list(place) AS places
    FROM latest JOIN entries USING (recommendation_id) JOIN liked USING (user_id, item_id) GROUP BY ALL),
per_list AS (
    SELECT *, [coalesce(len([p FOR p IN places IF p <= i]), 0) FOR i IN range(1, 11)] AS hits_within
    FROM latest LEFT JOIN hits USING (recommendation_id)
    LEFT JOIN (SELECT user_id, count(*) AS relevant FROM liked GROUP BY ALL) USING (user_id))
SELECT recommender, model_version, count(*) AS user_count, avg(hits_within[10] / 10) AS precision_at_10,
       avg(coalesce(hits_within[10] / relevant, 0)) AS recall_at_10,
       avg(list_avg([hits_within[i] / i FOR i IN range(1, 11)])) AS map_at_10,
       avg(coalesce(1 / list_min(places), 0)) AS mrr
FROM per_list GROUP BY recommender, model_version"""


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of regression and classification metrics for the logged click predictions."""
    return report_evaluation(
        read_table(spark, data_dir, "inference_log"), scratch_path(spark, "report")
    )


EVALUATION_REPORT_SQL = f"""
WITH {LABELLED_REQUESTS_CTE},
placed AS (SELECT *, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS mid_rank FROM labelled),
totals AS (
    SELECT 1 - avg((y - p) ** 2) / var_pop(y) AS r2, 1 - var_pop(y - p) / var_pop(y) AS explained_variance,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / (sum(y) * sum(1 - y)) AS roc_auc,
           count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
           count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp
    FROM placed HAVING min(y) < max(y))
SELECT n, rmse, r2, explained_variance, (tp + tn) / n AS accuracy, tp / greatest(tp + fp, 1) AS precision,
       tp / (tp + fn) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1, roc_auc, tn, fp, fn, tp
FROM (SELECT count(*) AS n, sqrt(avg((y - p) ** 2)) AS rmse FROM labelled) LEFT JOIN totals ON true"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the logged click predictions."""
    return metrics.compute_roc_curve(
        get_labelled_predictions(read_table(spark, data_dir, "inference_log"))
    )


ROC_CURVE_SQL = f"""
WITH {LABELLED_REQUESTS_CTE}
SELECT DISTINCT p AS threshold, (sum(y) OVER (ORDER BY p DESC))::BIGINT AS true_positives,
       (sum(1 - y) OVER (ORDER BY p DESC))::BIGINT AS false_positives,
       true_positives / nullif(sum(y) OVER (), 0) AS tpr, false_positives / nullif(sum(1 - y) OVER (), 0) AS fpr
FROM labelled"""


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of the logged click predictions, with the mean residual per bin."""
    bins = metrics.compute_residual_histogram(
        get_labelled_predictions(read_table(spark, data_dir, "inference_log"))
    )
    return bins.withColumnRenamed("row_count", "request_count")


PREDICTION_HISTOGRAM_SQL = f"""
WITH {LABELLED_REQUESTS_CTE},
span AS (SELECT min(p) AS low, max(p) - min(p) AS width FROM labelled HAVING count(*) > 0),
binned AS (SELECT *, least(49, coalesce(floor(50 * (p - low) / nullif(width, 0) + 1e-9), 0)) AS bin_no
    FROM labelled, span),
bins AS (SELECT range::INT AS bin_no, low + range * width / 50 AS lower_edge FROM range(50), span)
SELECT bins.bin_no, lower_edge, count(p) AS request_count, avg(y - p) AS mean_residual
FROM bins LEFT JOIN binned USING (bin_no) GROUP BY ALL"""


def ab_test_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions v2 and v3 on logged outcomes and flag the winner."""
    requests = get_labelled_predictions(
        read_table(spark, data_dir, "inference_log"), "model_version"
    )
    return metrics.compare_variants(
        requests, "model_version", control="v2", challenger="v3"
    )


VERSION_COMPARISON_SQL = f"""
WITH {LABELLED_REQUESTS_CTE},
figures AS (
    SELECT model_version, count(p) AS requests, avg(y) AS click_rate, avg(p) AS mean_prediction,
           sqrt(avg((y - p) ** 2)) AS rmse
    FROM (VALUES ('v2'), ('v3')) versions(model_version) LEFT JOIN labelled USING (model_version) GROUP BY ALL)
SELECT *, model_version = CASE WHEN count(rmse) OVER () = 2
       THEN first(model_version) OVER (ORDER BY rmse, model_version)
                               ELSE 'v2' END AS is_winner
FROM figures"""


def endpoint_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error rate and latency per endpoint and overall."""
    return compute_endpoint_metrics(read_table(spark, data_dir, "inference_log"))


ENDPOINT_METRICS_SQL = """
SELECT endpoint, count(*) AS total_requests, count(*) FILTER (status_code = 200) AS successful_requests,
       total_requests - successful_requests AS failed_requests,
       100 * failed_requests / greatest(total_requests, 1) AS error_rate, avg(latency_ms) AS mean_latency_ms,
       coalesce(avg(latency_ms) FILTER (status_code = 200), 0) AS success_latency_ms
FROM (SELECT DISTINCT * FROM inference_log) GROUP BY ROLLUP (endpoint)"""


def model_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily log loss, accuracy and RMSE of each deployed model version."""
    return log_daily_metrics(
        read_table(spark, data_dir, "inference_log"), scratch_path(spark, "history")
    )


METRIC_HISTORY_SQL = f"""
WITH {LABELLED_REQUESTS_CTE},
days AS (
    SELECT model_version, requested_at::DATE AS metric_day, count(*) AS request_count,
           [avg(-ln(abs(1 - y - least(greatest(p, 1e-7), 1 - 1e-7)))), avg(((p >= 0.5)::INT = y)::INT),
            sqrt(avg((y - p) ** 2))] AS figures
    FROM labelled GROUP BY 1, 2)
SELECT model_version, metric_day, unnest(['log_loss', 'accuracy', 'rmse']) AS metric_name,
       unnest(figures) AS metric_value,
       request_count, metric_day = max(metric_day) OVER (PARTITION BY model_version) AS is_latest
FROM days"""
