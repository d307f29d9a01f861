"""Parse and validate event bus messages with a JSON ``msg_value``. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.json_values import (
    as_string,
    as_string_array,
    is_non_null,
    parse_object,
    record_type,
)
from tastemill.functions.scalars import first_true_name, is_date_time
from tastemill.operators.relational import computed_once

# Event schema: top-level fields, ID format and required metadata for each event type.
EVENT_FIELDS = ("event_id", "event_type", "timestamp", "user_id")
EVENT_ID_PATTERN = r"\A[a-fA-F0-9]{24}\z"
METADATA_FIELDS = (
    "interaction_type",
    "item_id",
    "feedback_text",
    "recommendation_id",
    "recommendation_items",
)
REQUIRED_METADATA = {
    "interaction": ("interaction_type", "item_id"),
    "feedback": ("feedback_text", "recommendation_id"),
    "recommendation": ("recommendation_items",),
}
INTERACTION_TYPES = ("click", "view", "like")
MAX_FEEDBACK_LENGTH = 1000

# Fields of the two flat record types exchanged between services.
INTERACTION_RECORD_FIELDS = ("user_id", "interaction_type", "item_id", "timestamp")
FEEDBACK_RECORD_FIELDS = (
    "user_id",
    "recommendation_id",
    "feedback_text",
    "feedback_date",
)

_EVENT_SCHEMA = (
    f"{record_type(*EVENT_FIELDS)[:-1]}, metadata {record_type(*METADATA_FIELDS)}>"
)


def _extract_string_fields(record: Column, fields: Sequence[str]) -> list[Column]:
    return [as_string(record[field]).alias(field) for field in fields]


def _parse_metadata(raw: Column) -> Column:
    """Parse the metadata fields into a struct, setting values that violate the schema to null."""
    values = {field: as_string(raw[field]) for field in METADATA_FIELDS}
    interaction_type = values["interaction_type"]
    feedback_text = values["feedback_text"]
    values["interaction_type"] = F.when(
        interaction_type.isin(*INTERACTION_TYPES), interaction_type
    )
    values["feedback_text"] = F.when(
        F.length(feedback_text) <= MAX_FEEDBACK_LENGTH, feedback_text
    )
    values["recommendation_items"] = as_string_array(raw["recommendation_items"])
    return F.struct(*(value.alias(field) for field, value in values.items()))


def _has_only_allowed_keys(json_text: Column, allowed_keys: Sequence[str]) -> Column:
    return F.array_size(
        F.array_except(F.json_object_keys(json_text), F.lit(list(allowed_keys)))
    ).eqNullSafe(0)


def validate_events(messages: DataFrame) -> DataFrame:
    """Validate messages against the event schema.

    Adds the parsed ``event``, a ``reason`` naming the first failed check, and a ``route``: the event type for
    valid messages, otherwise 'dead_letter'.
    """
    payload = F.col("msg_value")
    raw = F.col("_raw")
    event = F.col("event")
    typed_event = F.struct(
        *_extract_string_fields(raw, EVENT_FIELDS),
        _parse_metadata(raw["metadata"]).alias("metadata"),
    )
    parsed = computed_once(
        computed_once(messages, "_raw", parse_object(payload, _EVENT_SCHEMA)),
        "event",
        typed_event,
    )

    metadata = event["metadata"]
    metadata_errors = [
        raw["metadata"].isNull(),
        ~_has_only_allowed_keys(
            F.from_json(payload, "metadata string")["metadata"], METADATA_FIELDS
        ),
        *(
            is_non_null(raw["metadata"][field]) & metadata[field].isNull()
            for field in METADATA_FIELDS
        ),
        *(
            (event["event_type"] == event_type) & metadata[field].isNull()
            for event_type, fields in REQUIRED_METADATA.items()
            for field in fields
        ),
    ]
    error_conditions = {
        "not_json": raw.isNull(),
        "missing_field": reduce(or_, (event[field].isNull() for field in EVENT_FIELDS)),
        "unknown_field": ~_has_only_allowed_keys(payload, [*EVENT_FIELDS, "metadata"]),
        "bad_id": ~event["event_id"].rlike(EVENT_ID_PATTERN),
        "bad_type": ~event["event_type"].isin(*REQUIRED_METADATA),
        "bad_time": ~is_date_time(event["timestamp"]),
        "bad_metadata": reduce(or_, metadata_errors),
    }
    route = F.when(F.col("reason").isNull(), event["event_type"]).otherwise(
        "dead_letter"
    )
    return (
        computed_once(parsed, "reason", first_true_name(error_conditions))
        .withColumn("route", route)
        .drop("_raw")
    )


def build_interaction_records(messages: DataFrame) -> DataFrame:
    """Flatten complete interaction events into JSON records keyed by user ID, returning ``message_id, key, value``."""
    raw, record = F.col("raw"), F.col("record")
    values = {
        name: raw[name] if name in EVENT_FIELDS else raw["metadata"][name]
        for name in INTERACTION_RECORD_FIELDS
    }
    flat_record = F.struct(
        *(as_string(value).alias(name) for name, value in values.items())
    )
    events = computed_once(
        messages, "raw", parse_object(F.col("msg_value"), _EVENT_SCHEMA)
    )
    interactions = computed_once(
        events.where(as_string(raw["event_type"]) == "interaction"),
        "record",
        flat_record,
    )
    complete = interactions.where(
        reduce(and_, (record[name].isNotNull() for name in INTERACTION_RECORD_FIELDS))
    )
    return complete.select(
        "message_id", record["user_id"].alias("key"), F.to_json(record).alias("value")
    )


def feedback_records(messages: DataFrame) -> DataFrame:
    """Add the four feedback fields as string columns, plus ``is_accepted``, which is true if all are non-null."""
    parsed = computed_once(
        messages,
        "_raw",
        parse_object(F.col("msg_value"), record_type(*FEEDBACK_RECORD_FIELDS)),
    )
    records = parsed.select(
        *messages.columns,
        *_extract_string_fields(F.col("_raw"), FEEDBACK_RECORD_FIELDS),
    )
    return records.withColumn(
        "is_accepted", reduce(and_, map(F.isnotnull, FEEDBACK_RECORD_FIELDS))
    )


def extract_event_ids(messages: DataFrame) -> DataFrame:
    """Return the lowercased ``event_id`` and the ``message_id`` of each message with a well-formed event ID."""
    event_id = as_string(
        parse_object(F.col("msg_value"), record_type("event_id"))["event_id"]
    )
    with_ids = computed_once(messages, "event_id", event_id).where(
        F.col("event_id").rlike(EVENT_ID_PATTERN)
    )
    return with_ids.select(F.lower("event_id").alias("event_id"), "message_id")
