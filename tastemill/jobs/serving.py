"""Batch jobs for the scoring service: request backlog scoring and evaluation of logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import clip
from tastemill.models.factor_lists import predict_with_biases
from tastemill.models.factors import FactorModel
from tastemill.operators.metrics import build_evaluation_report
from tastemill.operators.ratings import (
    HIGHEST_RATING,
    USER_ITEM_KEYS,
    get_user_item_ratings,
)
from tastemill.operators.relational import join_aggregates
from tastemill.operators.serving import (
    validate_requests,
    compute_daily_model_metrics,
    deduplicate_requests,
    get_labelled_predictions,
)
from tastemill.sources.files import safe_directory_name, overwrite_partitions, write_csv
from tastemill.sources.storage import materialize

SCORING_ENDPOINTS = ("/predict", "/predict-detailed")
UNKNOWN_PAIR_PREDICTION = 0.5


def score_requests(requests: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score valid requests on a 0..1 scale and write them as CSV. Invalid requests are written separately."""
    model = FactorModel.load(requests.sparkSession, model_path)
    backlog_df = deduplicate_requests(
        requests.where(F.col("endpoint").isin(*SCORING_ENDPOINTS)), "request_body"
    )
    validated_df = materialize(validate_requests(backlog_df))
    is_valid = F.col("status") == "ok"

    prediction = F.coalesce(
        clip(F.col("prediction") / HIGHEST_RATING, 0.0, 1.0),
        F.lit(UNKNOWN_PAIR_PREDICTION),
    )
    scored_df = model.predict(validated_df.where(is_valid), how="left").withColumn(
        "prediction", prediction
    )
    invalid_df = validated_df.where(~is_valid).select("request_id", "status")
    return write_csv(scored_df, f"{output}/predictions").unionByName(
        write_csv(invalid_df, f"{output}/invalid"), allowMissingColumns=True
    )


def export_biased_predictions(
    ratings: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score all rated pairs with bias terms, write user, item and prediction as CSV, and return all terms."""
    model = FactorModel.load(ratings.sparkSession, model_path)
    predictions_df = materialize(
        predict_with_biases(model, materialize(get_user_item_ratings(ratings)))
    )
    write_csv(predictions_df.select(*USER_ITEM_KEYS, "prediction"), output)
    return predictions_df


def report_evaluation(request_log: DataFrame, report: str) -> DataFrame:
    """Evaluate logged predictions against their labels and write a single-row CSV report."""
    return write_csv(
        build_evaluation_report(
            materialize(get_labelled_predictions(request_log).drop("request_id"))
        ),
        report,
    )


def log_daily_metrics(request_log: DataFrame, history: str) -> DataFrame:
    """Write daily metrics to the history table, partitioned by model version and day.

    Existing partitions for the same version and day are overwritten, so ``request_log`` must contain complete days.
    Returns the full history, with ``is_latest`` marking each version's most recent day.
    """
    metrics_df = compute_daily_model_metrics(request_log)
    output_df = metrics_df.withColumn(
        "version", safe_directory_name(F.col("model_version"))
    )
    overwrite_partitions(output_df, history, "version", "metric_day")
    history_df = request_log.sparkSession.read.schema(output_df.schema).parquet(history)
    last_days_df = history_df.groupBy("model_version").agg(
        F.max("metric_day").alias("last_day")
    )
    is_latest = (F.col("metric_day") == F.col("last_day")).alias("is_latest")
    return join_aggregates(history_df, last_days_df, "model_version").select(
        *metrics_df.columns, is_latest
    )
