"""Event bus access, backed by Kafka (``kafka://host:port,...``) or a Parquet table of messages.

Kafka requires the ``spark-sql-kafka`` package on the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.tables import SCHEMAS, read_parquet_stream

KAFKA_URL_PREFIX = "kafka://"
MAX_PARTITIONS = 2**16


def consumer_options(
    kafka_url: str, topic: str | None, messages_per_batch: int = 10_000_000
) -> dict[str, str]:
    """Return Kafka options to read ``topic``, or all non-internal topics if unset, from the earliest offset."""
    return {
        "kafka.bootstrap.servers": kafka_url.removeprefix(KAFKA_URL_PREFIX),
        **({"subscribe": topic} if topic else {"subscribePattern": "[^_].*"}),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(messages_per_batch),
    }


def producer_options(kafka_url: str, topic: str) -> dict[str, str]:
    """Return Kafka options for compressed, idempotent writes acknowledged by all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": kafka_url.removeprefix(KAFKA_URL_PREFIX),
        "topic": topic,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.compression.type": "gzip",
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the bus schema. ``message_id`` is unique per topic and increases within each partition."""
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("appended_at"),
    )


def stream_bus(spark: SparkSession, source: str, topic: str | None = None) -> DataFrame:
    """Return a streaming DataFrame of messages from ``topic``, or from all topics if unset."""
    if source.startswith(KAFKA_URL_PREFIX):
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**consumer_options(source, topic))
            .load()
        )
    messages = read_parquet_stream(spark, source, SCHEMAS["bus_messages"])
    return messages.where(F.col("topic") == topic) if topic else messages
