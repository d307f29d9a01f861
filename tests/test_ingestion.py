"""Tests for API, database and landing file ingestion, using plain Python parsing as the reference."""

import csv
import io
import json
import os
import re
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from tastemill.jobs import lake
from tastemill.jobs.feedback import run_feedback_loop
from tastemill.sources.database import Database, Extract
from tastemill.sources.lake import Tree
from tests.support import assert_same_rows, data_dir, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_dir, empty_dir):
    return {"sample": data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def read_landing_files(folder, pattern):
    files = run_sql("SELECT file_path, file_text FROM lake_files", folder)
    return {path: text for path, text in files if re.fullmatch(pattern, path)}


def try_parse_json(text, **options):
    try:
        return json.loads(text, **options)
    except ValueError:
        return None


def read_csv_records(folder):
    for path, text in read_landing_files(folder, r"source/.*\.(?i:csv)").items():
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        yield from ((path, records[0], fields) for fields in records[1:])


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


class RecordingJdbcReader:
    """Fake Spark JDBC reader that records the options of each read and serves a table with IDs 5 to 14."""

    def __init__(self, spark):
        self.spark, self.reads = spark, []

    def format(self, name):
        assert name == "jdbc"
        return self

    def options(self, **options):
        self.reads.append(options)
        return self

    def load(self):
        df = self.spark.range(5, 15)
        return df.selectExpr("min(id)", "max(id)") if "query" in self.reads[-1] else df


def test_jdbc_read_is_partitioned_by_key_range(spark):
    reader = RecordingJdbcReader(spark)
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:postgresql://db.example/shop", {"password": "not-a-secret"}, connections=4
    )
    sql = "SELECT id FROM orders JOIN users USING (user_id)"
    assert_same_rows(
        database.read(SimpleNamespace(read=reader), Extract("all", sql + ";", ["id"])),
        zip(range(5, 15)),
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 5,
        "upperBound": 14,
        "numPartitions": 4,
    }
    assert reader.reads[-1]["dbtable"] == f"({sql}\n) extracted"
    assert (
        reader.reads[-1].items()
        >= {
            **partition_options,
            **database.properties,
            "url": database.location,
        }.items()
    )
    assert "not-a-secret" not in repr(database)


def write_files(
    root: Path, files: dict[str, bytes], modified_at: datetime | None = None
) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        if modified_at:
            os.utime(
                root / name, (modified_at.replace(tzinfo=timezone.utc).timestamp(),) * 2
            )


def read_files(root: Path) -> dict[str, bytes]:
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_load_directory_copies_new_files_and_skips_existing(spark, tmp_path):
    files = {
        "a/b/c d.GZ": bytes(range(256)) * 9000,
        "a/_empty": b"",
        ".hidden": b"h",
        "kept.txt": b"new",
    }
    write_files(tmp_path / "in box", files)
    write_files(tmp_path / "lake", {"kept.txt": b"old"})
    report_df = lake.load_directory(spark, f"{tmp_path}/in box", f"{tmp_path}/lake")
    assert read_files(tmp_path / "lake") == {**files, "kept.txt": b"old"}
    assert_same_rows(
        report_df.drop("checksum"),
        [
            ("a/b/c d.GZ", "loaded", ".gz", 2_304_000),
            ("a/_empty", "loaded", "", 0),
            (".hidden", "loaded", "", 1),
            ("kept.txt", "skipped", ".txt", 3),
        ],
    )
    assert (
        lake.load_directory(spark, f"{tmp_path}/in box", f"{tmp_path}/lake")
        .where("action = 'loaded'")
        .isEmpty()
    )


def test_interrupted_copy_leaves_no_partial_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"first half"
        raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        Tree.at(f"{tmp_path}/lake").add("file", yield_chunk_then_fail())
    assert read_files(tmp_path) == {}


def test_archive_moves_old_files_without_overwriting(spark, tmp_path):
    old_ts = datetime(2024, 3, 1)
    recent_ts = datetime(2024, 3, 1, 0, 0, 1)
    write_files(tmp_path / "lake", {"a/old": b"12", "a/clash": b"mine"}, old_ts)
    write_files(tmp_path / "lake", {"young": b"1"}, recent_ts)
    write_files(tmp_path / "archive", {"a/clash": b"theirs"}, old_ts)
    now = datetime(2024, 4, 1)
    listing_path = f"{tmp_path}/listing"
    usage_df = lake.archive_old_files(
        spark, f"{tmp_path}/lake", f"{tmp_path}/archive", 30, now, listing_path
    )
    expected_locations = [
        ("young", "live"),
        ("a/clash", "live"),
        ("a/old", "archive"),
        ("a/clash", "archive"),
    ]
    assert_same_rows(
        spark.read.parquet(listing_path).select("file_path", "location"),
        expected_locations,
    )
    assert read_files(tmp_path / "lake") == {"young": b"1", "a/clash": b"mine"}
    assert read_files(tmp_path / "archive") == {"a/old": b"12", "a/clash": b"theirs"}
    assert_same_rows(
        usage_df,
        [
            ("live", "", 1, 1, recent_ts, recent_ts),
            ("live", "a", 1, 4, old_ts, old_ts),
            ("archive", "a", 2, 8, old_ts, old_ts),
        ],
    )
    assert_same_rows(
        lake.storage_usage(spark, f"{tmp_path}/archive"), [("a", 2, 8, old_ts, old_ts)]
    )


@pytest.mark.parametrize("prefix", ["", "a/1", "a/1/", "a*", "A"])
def test_list_stored_files_matches_literal_prefix_including_partial_names(
    spark, tmp_path, prefix
):
    files = {"a/1/x": b"1", "a/12/y/z": b"", "a/2": b"22", "a*b": b"333"}
    write_files(tmp_path, files)
    expected = [
        (path, len(content))
        for path, content in files.items()
        if path.startswith(prefix)
    ]
    assert_same_rows(
        lake.list_stored_files(spark, str(tmp_path), prefix).drop("modified_at"),
        expected,
    )
