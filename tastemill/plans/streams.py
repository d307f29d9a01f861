"""Queries that run a streaming job over all available source data and return the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.models.factors import FactorModel
from tastemill.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from tastemill.operators.relational import union_all
from tastemill.plans.shared_sql import JSON_MESSAGES_CTE, json_string
from tastemill.sources.storage import scratch_path
from tastemill.sources.tables import read_table, get_table_path
from tastemill.streaming import events, learning, monitoring


def interaction_event_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish inbound interactions as flattened JSON and return the records with their parsed fields."""
    published = events.publish_interactions(
        spark, get_table_path(data_dir, "bus_messages"), scratch_path(spark, "topics")
    )
    fields = F.json_tuple("value", "interaction_type", "item_id", "timestamp")
    return published.select("message_id", "key", "value", fields).toDF(
        "message_id",
        "record_key",
        "record_value",
        "interaction_type",
        "item_id",
        "event_time",
    )


PUBLISHED_INTERACTIONS_SQL = f"""
WITH {JSON_MESSAGES_CTE},
records AS (
    SELECT message_id, {json_string("user_id")} AS record_key, {json_string("timestamp")} AS event_time,
           {json_string("metadata.interaction_type")} AS interaction_type, {json_string("metadata.item_id")} AS item_id
    FROM messages WHERE topic = 'inbound' AND {json_string("event_type")} = 'interaction')
SELECT message_id, record_key,
       json_object('user_id', record_key, 'interaction_type', interaction_type, 'item_id', item_id,
                   'timestamp', event_time)::VARCHAR AS record_value,
       interaction_type, item_id, event_time
FROM records WHERE record_key || event_time || interaction_type || item_id IS NOT NULL"""


def feedback_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all feedback messages and return the resulting feedback table."""
    return events.consume_feedback(
        spark, get_table_path(data_dir, "bus_messages"), scratch_path(spark, "feedback")
    )


STORED_FEEDBACK_SQL = f"""
WITH {JSON_MESSAGES_CTE}
SELECT message_id, {json_string("user_id")} AS user_id, {json_string("recommendation_id")} AS recommendation_id,
       {json_string("feedback_text")} AS feedback_text, {json_string("feedback_date")} AS feedback_date
FROM messages
WHERE topic = 'user_feedback' AND user_id || recommendation_id || feedback_text || feedback_date IS NOT NULL"""


def event_validate_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route inbound messages, returning each message's route and dead-letter reason, if any."""
    outputs = events.route_events(
        spark, get_table_path(data_dir, "bus_messages"), scratch_path(spark, "routes")
    )
    null_reason = F.lit(None).cast("string").alias("reason")
    return union_all(
        df.select(
            "message_id",
            F.lit(route).alias("route"),
            "reason" if "reason" in df.columns else null_reason,
        )
        for route, df in outputs.items()
    )


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inbound events by event ID, keeping the first delivery."""
    return events.deduplicate_events(
        spark, get_table_path(data_dir, "bus_messages"), scratch_path(spark, "events")
    )


DEDUPLICATED_EVENTS_SQL = f"""
WITH {JSON_MESSAGES_CTE}
SELECT lower({json_string("event_id")}) AS event_id, message_id, appended_at, msg_value
FROM messages WHERE topic = 'inbound' AND regexp_full_match(event_id, '[0-9a-f]{{24}}')
QUALIFY message_id = min(message_id) OVER (PARTITION BY event_id)"""


def minute_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics and alerts for the inference service."""
    return monitoring.monitor_requests(
        spark, get_table_path(data_dir, "inference_log"), scratch_path(spark, "minutes")
    )


MINUTE_ALERTS_SQL = """
SELECT date_trunc('minute', requested_at) AS minute_start, count(*) AS requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS errors, 100 * errors / requests AS error_rate,
       avg(latency_ms) AS mean_latency_ms, coalesce(mean_latency_ms > 200, false) AS latency_alert,
       error_rate > 5 AS error_alert, requests > 1000 AS rate_alert
FROM (SELECT DISTINCT * FROM inference_log) GROUP BY 1"""


def bus_rate_limit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute throughput by topic and check it against the rate limit and volume threshold."""
    return monitoring.monitor_bus(
        spark, get_table_path(data_dir, "bus_messages"), scratch_path(spark, "volume")
    )


TOPIC_THROUGHPUT_SQL = """
SELECT topic, date_trunc('minute', appended_at) AS minute_start, count(*) AS message_count, count(*) / 60 AS per_second,
       count(*) > 1000 AS over_rate_limit, count(*) > 100000 AS over_volume
FROM bus_messages GROUP BY 1, 2"""


def decayed_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time-decayed feedback score for each item rated in the last 7 days."""
    return monitoring.track_feedback_scores(
        spark, get_table_path(data_dir, "ratings"), scratch_path(spark, "scores")
    )


DECAYED_SCORES_SQL = """
WITH aged AS (
    SELECT *, max(rated_at::DATE) OVER () - rated_at::DATE AS age
    FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5))
SELECT item_id, count(*) FILTER (age < 7) AS recent_count,
       sum(0.95 ** age * rating) FILTER (age < 7) / sum(0.95 ** age) FILTER (age < 7) AS decayed_mean,
       avg(rating) FILTER (age >= 7) AS earlier_mean,
       coalesce(0.7 * decayed_mean + 0.3 * earlier_mean, decayed_mean) AS feedback_score
FROM aged GROUP BY item_id HAVING recent_count > 0"""


def online_factor_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ratings whose user and item are in the saved model, before and after fine-tuning on the ratings stream."""
    tuned_model = learning.update_factors_online(
        spark,
        get_table_path(data_dir, "ratings"),
        data_dir,
        scratch_path(spark, "online"),
    )
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings")).select(
        "rating_id", *USER_ITEM_KEYS, F.col("rating").cast("double")
    )
    baseline_predictions = FactorModel.load(spark, data_dir).predict(
        ratings.distinct(), "prediction_before"
    )
    return tuned_model.predict(baseline_predictions, "prediction_after").drop(
        *USER_ITEM_KEYS
    )
