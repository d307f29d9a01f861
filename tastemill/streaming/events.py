"""Event bus streaming jobs. A ``source`` is ``kafka://host:port`` or the path of a table of bus messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import events
from tastemill.operators.relational import ensure_min_partitions
from tastemill.sources.bus import producer_options, stream_bus
from tastemill.sources.storage import materialize
from tastemill.streaming.runner import BatchTable, fan_out, run_batches, run_query

INBOUND = "inbound"
INTERACTIONS = "user_interactions"
FEEDBACK = "user_feedback"


def publish_interactions(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = INTERACTIONS,
    brokers: str | None = None,
    interval: str | None = None,
) -> DataFrame | None:
    """Publish each inbound interaction as a flat JSON record keyed by its user.

    Records are written exactly once to ``<output>/<topic>`` and returned. If ``brokers`` is set, they go to Kafka
    instead, at least once: a restart may resend records, which consumers can deduplicate by the ``message_id`` header.
    """
    messages = stream_bus(spark, source, INBOUND).select("message_id", "msg_value")
    records = events.build_interaction_records(messages)
    if brokers:
        header = F.struct(
            F.lit("message_id").alias("key"),
            F.col("message_id").cast("string").cast("binary").alias("value"),
        )
        writer = records.select(
            "key", "value", F.array(header).alias("headers")
        ).writeStream.format("kafka")
        run_query(
            writer.options(**producer_options(brokers, topic)),
            f"{output}/{topic}",
            interval,
        )
        return None
    output_table = BatchTable.like(records, f"{output}/{topic}", compression="gzip")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.write(
            events.build_interaction_records(ensure_min_partitions(batch_df)), batch_id
        )

    run_batches(messages, write_batch, output_table.path, interval)
    return output_table.read()


def consume_feedback(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = FEEDBACK,
    group: str = "feedback",
    interval: str | None = None,
) -> DataFrame:
    """Append feedback messages to the feedback table, and incomplete ones to a dead-letter table.

    Each consumer ``group`` has its own offsets and tables under ``output``. Returns the group's feedback table.
    """
    outputs = {
        "feedback": lambda df: df.where("is_accepted").select(
            "message_id", *events.FEEDBACK_RECORD_FIELDS
        ),
        "dead_letter": lambda df: df.where(~F.col("is_accepted")).select(
            "message_id", "msg_value", "appended_at"
        ),
    }
    messages = stream_bus(spark, source, topic)
    return fan_out(
        messages, events.feedback_records, outputs, f"{output}/{group}", interval
    )["feedback"]


def route_events(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> dict[str, DataFrame]:
    """Write parsed valid events to one table per type, and raw invalid messages to ``dead_letter`` with a reason."""

    def select_events_by_type(event_type: str, df: DataFrame) -> DataFrame:
        return df.where(F.col("route") == event_type).select("message_id", "event.*")

    def select_dead_letters(df: DataFrame) -> DataFrame:
        return df.where(F.isnotnull("reason")).select(
            "message_id", "msg_value", "appended_at", "reason"
        )

    outputs = {
        event_type: partial(select_events_by_type, event_type)
        for event_type in events.REQUIRED_METADATA
    }
    messages = stream_bus(spark, source, INBOUND).select(
        "message_id", "msg_value", "appended_at"
    )
    return fan_out(
        messages,
        events.validate_events,
        {**outputs, "dead_letter": select_dead_letters},
        output,
        interval,
    )


def deduplicate_events(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate by event id, keeping the message with the lowest id regardless of redelivery or arrival order.

    Spark's ``dropDuplicates`` keeps an arbitrary row within a batch. Instead, the streaming state holds only the
    minimum message id per event, and each batch appends its messages that match those ids. A late message with a
    lower id is also appended and supersedes the stored one, because reads use the latest batch for each event.
    """
    messages = stream_bus(spark, source, INBOUND).select(
        "message_id", "appended_at", "msg_value"
    )
    min_ids = (
        events.extract_event_ids(messages)
        .groupBy("event_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    combined_df = min_ids.unionByName(messages, allowMissingColumns=True)
    output_table = BatchTable.like(combined_df, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        is_min_id = F.isnotnull("event_id")
        updated_ids = df.where(is_min_id).select(*min_ids.columns)
        output_table.write(
            updated_ids.join(
                df.where(~is_min_id).select(*messages.columns), "message_id"
            ),
            batch_id,
        )

    run_batches(combined_df, write_batch, output, interval, mode="update")
    return output_table.latest(["event_id"])
