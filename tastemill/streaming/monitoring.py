"""Streaming aggregates that keep monitoring and feedback tables up to date.

No watermark is set, so arbitrarily late rows are still counted in their event-time minute or day and late
duplicates are still detected. As a result, seen ids are retained indefinitely in an on-disk state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import is_true
from tastemill.operators.feedback import update_feedback_scores
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.serving import has_failed
from tastemill.sources.bus import stream_bus
from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import SCHEMAS, read_parquet_stream
from tastemill.sources.versioned import KeyedTable, VersionedTable
from tastemill.streaming.runner import BatchTable, fold_batches, run_batches

# Alert thresholds per one-minute window. An alert fires only strictly above its threshold.
MAX_LATENCY_MS = 200
MAX_ERROR_PERCENT = 5
MAX_RATE = 1000
MAX_VOLUME = 100_000


def _minute_window_start(time_col: str) -> Column:
    return F.window(time_col, "1 minute")["start"].alias("minute_start")


def monitor_requests(
    spark: SparkSession, request_log: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain a table of requests, errors and latency per minute, with an alert flag for each metric."""
    requests = read_parquet_stream(spark, request_log, SCHEMAS["inference_log"])
    requests = requests.select(
        "request_id", "requested_at", "status_code", "latency_ms"
    )
    deduplicated_df = requests.dropDuplicates(["request_id"])
    error_rate = 100 * F.count_if(has_failed()) / F.count("*")
    minute_metrics = deduplicated_df.groupBy(_minute_window_start("requested_at")).agg(
        F.count("*").alias("requests"),
        F.count_if(has_failed()).alias("errors"),
        error_rate.alias("error_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        is_true(F.avg("latency_ms") > MAX_LATENCY_MS).alias("latency_alert"),
        (error_rate > MAX_ERROR_PERCENT).alias("error_alert"),
        (F.count("*") > MAX_RATE).alias("rate_alert"),
    )
    table = BatchTable.like(minute_metrics, output)
    run_batches(minute_metrics, table.write, output, interval, mode="update")
    return table.latest(["minute_start"])


def monitor_bus(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain a table of message counts per topic and minute, checked against the rate and volume thresholds."""
    count = F.count("*")
    minute_metrics = (
        stream_bus(spark, source)
        .groupBy("topic", _minute_window_start("appended_at"))
        .agg(
            count.alias("message_count"),
            (count / 60).alias("per_second"),
            (count > MAX_RATE).alias("over_rate_limit"),
            (count > MAX_VOLUME).alias("over_volume"),
        )
    )
    table = BatchTable.like(minute_metrics, output)
    run_batches(minute_metrics, table.write, output, interval, mode="update")
    return table.latest(["topic", "minute_start"])


def track_feedback_scores(
    spark: SparkSession, ratings: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each item's feedback score, giving the most weight to the last seven days.

    The score table stores the few daily sums each score needs, so the cost of a batch does not grow with history.
    Only changed scores are written.
    """
    table = KeyedTable(VersionedTable(spark, f"{output}/scores"), ["item_id"])
    valid_df = filter_valid_ratings(
        read_parquet_stream(spark, ratings, SCHEMAS["ratings"])
    ).drop("user_id", "review")
    deduplicated_df = valid_df.dropDuplicates(["rating_id"]).drop("rating_id")
    fold_batches(
        deduplicated_df,
        lambda batch_df: update_feedback_scores(table.read(), batch_df),
        table,
        output,
        interval,
    )
    scores = (
        table.read()
        if table.versions.current()
        else update_feedback_scores(
            None, create_local_df(spark, [], deduplicated_df.schema)
        )
    )
    return scores.where(F.col("recent_count") > 0).drop("days")
