"""Scratch storage, file formats, versioned tables, retries and concurrency."""

import threading
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tastemill.runtime import retry, run_concurrently
from tastemill.sources import files, storage
from tastemill.sources.storage import create_local_df
from tests.odd_tables import TEXTS
from tests.support import assert_same_rows, session_settings


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        storage.qualify_path(spark, path).startswith(
            storage.qualify_path(spark, checkpoint_dir)
        )
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_files = storage.materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        storage.exists(spark, path) for path in scoped_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(mock_spark, "table")


def test_overlapping_paths_are_rejected(spark):
    storage.require_disjoint_paths(spark, "/data/in", "/data/in-2", "/data/in.old")
    with pytest.raises(ValueError, match="overlap"):
        storage.require_disjoint_paths(
            spark, "/data/in/x/..", "/data/in-2", "file:/data/in/out"
        )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [*TEXTS, "\\N", '"', "\0", "#no comment", "ends in \\", "\r", "\ufeffmark"]
    rows = [
        (text, datetime(2024, 3, 10, 2, 30, 0, 1), Decimal("-0.10")) for text in texts
    ] + [(None, None, None)]
    df = create_local_df(
        spark, rows, "text string, time timestamp_ntz, price decimal(10,2)"
    )
    assert_same_rows(files.write_csv(df, str(tmp_path / "csv"), delimiter=";"), rows)


def test_read_csv_infers_schema_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,score\n1,2.5\n")
    assert files.read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "int"),
        ("score", "double"),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path), "score double, id int").collect()


def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    csv_text = "id,text\n" + '1,"say ""hi"", twice"\n' * 2000
    for last_record, is_split in (
        ('2,"one line"\n', True),
        ('2,"two\nlines"\n', False),
    ):
        (tmp_path / "a.csv").write_text(csv_text + last_record)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
            df = files.read_csv(spark, str(tmp_path), "id int, text string")
            assert (df.rdd.getNumPartitions() > 1) == is_split
            assert_same_rows(
                df.groupBy("id", "text").count(),
                [(1, 'say "hi", twice', 2000), (2, last_record[3:-2], 1)],
            )


def test_read_rating_triples_with_and_without_header(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("user,item,rating\n1,2,3.5\n")
    (tmp_path / "b.csv").write_text(f"{2**40},5,4\n6,7,1\n8,x,1\n")
    assert_same_rows(
        files.read_rating_triples(spark, str(tmp_path)),
        [(1, 2, 3.5), (2**40, 5, 4.0), (6, 7, 1.0)],
    )
    assert "Left out 2 of 5 lines" in caplog.text


def test_validate_target_allows_zero_rows_unless_min_rows_is_set(spark, tmp_path):
    files.write_parquet(spark.range(0), str(tmp_path))
    files.validate_target(spark, str(tmp_path))
    with pytest.raises(files.EmptyTargetError, match="0 rows"):
        files.validate_target(spark, str(tmp_path), min_rows=1)


def test_validate_target_rejects_missing_or_empty_directory(spark, tmp_path):
    for target in (tmp_path / "absent", tmp_path):
        with pytest.raises(files.EmptyTargetError):
            files.validate_target(spark, str(target))


def test_retry_stops_on_first_success_or_after_max_attempts():
    divisors = iter([0, 0, 2])
    assert retry(lambda: 8 / next(divisors), tries=3, pause_seconds=0) == 4
    divisors = iter([0, 0, 2])
    with pytest.raises(ZeroDivisionError):
        retry(lambda: 8 / next(divisors), tries=2, pause_seconds=0)


def test_actions_run_concurrently(spark):
    barrier = threading.Barrier(3, timeout=30)
    futures = run_concurrently(
        spark, {**dict.fromkeys("abc", barrier.wait), "bad": lambda: 1 / 0}
    )
    assert [name for name, future in futures.items() if future.exception()] == ["bad"]


def test_spark_jobs_are_cancelled_on_timeout(spark):
    slow_df = spark.range(0, 10**15, 1, 2).agg(F.max(F.xxhash64("id")))
    with pytest.raises(TimeoutError, match="slow"):
        run_concurrently(
            spark, {"slow": slow_df.collect, "quick": lambda: None}, timeout_seconds=1
        )
