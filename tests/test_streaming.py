"""Streaming tests covering incremental input, restarts and micro-batch replay."""

import logging
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tastemill.plans import streams
from tastemill.sources import bus
from tastemill.sources.files import CSV_WRITE_OPTIONS
from tastemill.sources.tables import read_table
from tastemill.streaming import events, monitoring
from tests.odd_tables import INBOUND_EVENT_CASES, TIMES, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    to_pandas,
    collect_rows,
    run_sql,
    write_table,
)


def inject_failure_after_write(monkeypatch, target, method_name: str) -> list:
    """Patch a write method to fail once, after writing but before the batch is committed."""
    original = getattr(target, method_name)
    failed_calls = []

    def write_then_fail(*args):
        original(*args)
        if not failed_calls:
            failed_calls.append(args)
            raise OSError("made-up crash")

    monkeypatch.setattr(target, method_name, write_then_fail)
    return failed_calls


def test_late_and_duplicate_requests_are_counted_exactly_once(spark, tmp_path):
    def make_request(request_id, day):
        return {
            "request_id": request_id,
            "requested_at": datetime(2024, 3, day),
            "endpoint": "/predict",
        }

    for batch_name, rows in {
        "1": [make_request(1, 20)],
        "2": [make_request(1, 20), make_request(2, 19), make_request(3, 1)],
    }.items():
        write_table(tmp_path / "in" / batch_name, "inference_log", rows)
        metrics_df = monitoring.monitor_requests(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_same_rows(
        metrics_df.select(F.day("minute_start"), "requests"), [(1, 1), (19, 1), (20, 1)]
    )


@pytest.mark.parametrize(
    "batches", [[[5, 1, 3]], [[1], [5], [3]], [[5], [1], [3]]], ids=str
)
def test_deduplication_keeps_lowest_message_id_regardless_of_batch_order(
    spark, tmp_path, batches
):
    message = {
        "topic": "inbound",
        "msg_value": INBOUND_EVENT_CASES[0][0],
        "appended_at": TIMES[0],
    }
    for message_ids in batches:
        write_table(
            tmp_path / "in" / str(message_ids[0]),
            "bus_messages",
            [{"message_id": n, **message} for n in message_ids],
        )
        deduplicated_df = events.deduplicate_events(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert collect_rows(deduplicated_df.select("message_id")) == [(1,)]


def test_every_inbound_message_is_routed(spark, empty_dir):
    folder = data_dir("sf0.001")
    routes_pdf = to_pandas(streams.event_validate_route_stream(spark, folder))
    assert_same_rows(
        zip(routes_pdf.message_id.tolist()),
        run_sql("SELECT message_id FROM bus_messages WHERE topic = 'inbound'", folder),
    )
    assert ((routes_pdf.route == "dead_letter") == routes_pdf.reason.notna()).all()
    assert streams.event_validate_route_stream(spark, empty_dir).isEmpty()


def append_csv(df, folder: Path) -> None:
    df.write.mode("append").options(**CSV_WRITE_OPTIONS, header=True).csv(str(folder))


def test_online_updates_reduce_mean_squared_error(spark, empty_dir):
    pdf = to_pandas(streams.online_factor_update_stream(spark, data_dir("sf0.001")))
    assert pdf.rating_id.is_unique
    assert ((pdf.rating - pdf.prediction_after) ** 2).mean() < (
        (pdf.rating - pdf.prediction_before) ** 2
    ).mean()
    assert streams.online_factor_update_stream(spark, empty_dir).isEmpty()


def test_from_kafka_converts_records_to_bus_messages(spark, empty_dir):
    kafka_df = spark.range(4).select(
        F.lit(b"7").alias("key"),
        F.lit("é".encode()).alias("value"),
        F.lit("inbound").alias("topic"),
        (F.col("id") % 2).cast("int").alias("partition"),
        F.floor(F.col("id") / 2).alias("offset"),
        F.timestamp_seconds(F.lit(1_704_067_200)).alias("timestamp"),
    )
    messages_df = bus.from_kafka(kafka_df)
    assert messages_df.dtypes == read_table(spark, empty_dir, "bus_messages").dtypes
    assert collect_rows(messages_df) == [
        (message_id, "inbound", message_id % 2, "7", "é", TIMES[0])
        for message_id in (0, 1, 65_536, 65_537)
    ]
    assert (
        bus.consumer_options("kafka://a:1,b:2", "inbound").items()
        >= {
            "kafka.bootstrap.servers": "a:1,b:2",
            "subscribe": "inbound",
        }.items()
    )
