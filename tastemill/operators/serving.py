"""Request validation and monitoring metrics for the scoring service's request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.json_values import (
    as_integer,
    is_non_null,
    parse_object,
    record_type,
)
from tastemill.functions.scalars import first_true_name, is_finite, divide_or_zero
from tastemill.operators.metrics import binary_metrics, named, rmse
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.relational import computed_once

STATUS_OK = 200


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns``, deduplicating rows delivered more than once."""
    return request_log.select("request_id", *columns).distinct()


def get_labelled_predictions(request_log: DataFrame, *columns: str) -> DataFrame:
    """Return requests with a finite ``prediction`` and a known outcome, cast to a 0/1 ``label``."""
    valid_df = request_log.where(
        F.col("outcome").isNotNull() & is_finite(F.col("prediction"))
    )
    return deduplicate_requests(
        valid_df.withColumn("label", F.col("outcome").cast("int")),
        "label",
        "prediction",
        *columns
    )


def has_failed() -> Column:
    """Return whether a request failed. A null status code counts as a failure."""
    return ~F.col("status_code").eqNullSafe(STATUS_OK)


def compute_endpoint_metrics(request_log: DataFrame) -> DataFrame:
    """Compute request counts, error rate (%) and mean latencies per endpoint, plus an overall row (null endpoint)."""
    requests = deduplicate_requests(
        request_log, "endpoint", "status_code", "latency_ms"
    )
    metrics = {
        "total_requests": F.count("*"),
        "successful_requests": F.count_if(~has_failed()),
        "failed_requests": F.count_if(has_failed()),
        "error_rate": divide_or_zero(100 * F.count_if(has_failed()), F.count("*")),
        "mean_latency_ms": F.avg("latency_ms"),
        "success_latency_ms": F.coalesce(
            F.avg(F.when(~has_failed(), F.col("latency_ms"))), F.lit(0.0)
        ),
    }
    # Unlike a rollup, a global aggregate returns the overall row even when the log is empty.
    overall_df = requests.agg(
        F.lit(None).cast("string").alias("endpoint"), *named(metrics)
    )
    return requests.groupBy("endpoint").agg(*named(metrics)).unionByName(overall_df)


def compute_daily_model_metrics(request_log: DataFrame) -> DataFrame:
    """Compute log loss, accuracy and RMSE per model version and day, with one row per metric."""
    metrics = {**binary_metrics(), "rmse": rmse("label")}
    metric_names = ["log_loss", "accuracy", "rmse"]
    return (
        get_labelled_predictions(request_log, "model_version", "requested_at")
        .groupBy(
            "model_version", F.col("requested_at").cast("date").alias("metric_day")
        )
        .agg(F.count("*").alias("request_count"), *named(metrics, *metric_names))
        .unpivot(
            ["model_version", "metric_day", "request_count"],
            metric_names,
            "metric_name",
            "metric_value",
        )
        .select(
            "model_version",
            "metric_day",
            "metric_name",
            "metric_value",
            "request_count",
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``status`` ('ok' or the first validation error) and, if valid, the user and item ids."""
    body = F.col("body")
    user_id, item_id = (body[name] for name in USER_ITEM_KEYS)

    def any_id_matches(predicate) -> Column:
        return predicate(user_id) | predicate(item_id)

    error_conditions = {
        "not_json": body.isNull(),
        "missing_field": any_id_matches(F.isnull),
        "bad_type": any_id_matches(
            lambda value: is_non_null(value) & as_integer(value).isNull()
        ),
        "bad_value": any_id_matches(
            lambda value: ~is_non_null(value) | (as_integer(value) < 0)
        ),
    }
    parsed_df = computed_once(
        requests,
        "body",
        parse_object(F.col("request_body"), record_type(*USER_ITEM_KEYS)),
    )
    validated_df = computed_once(
        parsed_df, "status", F.coalesce(first_true_name(error_conditions), F.lit("ok"))
    )
    ids = (
        F.when(F.col("status") == "ok", body[name].try_cast("bigint")).alias(name)
        for name in USER_ITEM_KEYS
    )
    return validated_df.select("request_id", "status", *ids)
