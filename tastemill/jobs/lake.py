"""Data lake jobs for file loading, archival and storage usage reporting."""

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import moment
from tastemill.operators.documents import file_type
from tastemill.sources.files import write_parquet
from tastemill.sources.lake import Tree, flat_map_files, list_files
from tastemill.sources.storage import (
    exists,
    materialize_with_metrics,
    qualify_path,
    require_disjoint_paths,
)

log = logging.getLogger(__name__)


def _resolve_trees(
    spark: SparkSession, source: str, destination: str
) -> tuple[Tree, Tree]:
    require_disjoint_paths(spark, source, destination)
    if not exists(spark, source):
        raise FileNotFoundError(f"There is no folder at {source}")
    return Tree.at(qualify_path(spark, source)), Tree.at(
        qualify_path(spark, destination)
    )


def load_directory(spark: SparkSession, directory: str, destination: str) -> DataFrame:
    """Recursively copy files from ``directory`` to ``destination``, skipping any that already exist.

    Returns each file's ``action``, 'loaded' or 'skipped', with the type, size and checksum of the stored copy.
    """
    source, lake = _resolve_trees(spark, directory, destination)

    def load_file(file_path: str, action: str) -> Iterator[tuple]:
        if not lake.has(file_path):
            lake.add(file_path, source.chunks(file_path))
        yield file_path, action, *lake.measure(file_path)

    # Determine each action before copying anything, so that a retried task still reports it correctly.
    existing_files = list_files(spark, lake).select(
        "file_path", F.lit("skipped").alias("action")
    )
    load_plan = (
        list_files(spark, source)
        .select("file_path")
        .join(existing_files, "file_path", "left")
        .fillna({"action": "loaded"})
    )
    report = flat_map_files(
        load_plan,
        load_file,
        "file_path string, action string, size_bytes bigint, checksum string",
    )
    report, metrics = materialize_with_metrics(
        report, loaded=F.count_if(F.col("action") == "loaded")
    )
    log.info(
        "Loaded %d of %d files into %s", metrics["loaded"], metrics["rows"], destination
    )
    return report.select(
        "file_path",
        "action",
        file_type(F.col("file_path")).alias("file_type"),
        "size_bytes",
        "checksum",
    )


def archive_old_files(
    spark: SparkSession,
    folder: str,
    archive: str,
    threshold_days: int = 30,
    now: datetime | None = None,
    listing: str | None = None,
) -> DataFrame:
    """Move files older than ``threshold_days`` full days to an archive by renaming within the same file system.

    Nothing is deleted or overwritten: a file is skipped if its path already exists in the archive.
    Returns storage usage by location and top-level prefix. Writes each file's current location to ``listing``, if set.
    """
    live_tree, archive_tree = _resolve_trees(spark, folder, archive)
    if listing:
        require_disjoint_paths(spark, folder, archive, listing)
    if not live_tree.file_system.equals(archive_tree.file_system):
        raise ValueError("The archive must be on the same file system as the folder")
    cutoff = moment(
        (now or datetime.now(timezone.utc)) - timedelta(days=threshold_days + 1)
    )

    def archive_file(file_path: str) -> Iterator[tuple]:
        if not archive_tree.has(file_path):
            archive_tree.adopt(live_tree.path(file_path), file_path)
        yield (file_path,)

    files = list_files(spark, live_tree)
    archived = list_files(spark, archive_tree)
    eligible = files.where(F.col("modified_at") <= cutoff).join(
        archived, "file_path", "left_anti"
    )
    moved, _ = materialize_with_metrics(
        flat_map_files(eligible.select("file_path"), archive_file, "file_path string")
    )
    archive_label = F.lit("archive").alias("location")
    inventory = files.join(
        moved.select("file_path", archive_label), "file_path", "left"
    ).fillna({"location": "live"})
    inventory = inventory.unionByName(archived.select("*", archive_label))
    return _summarize_storage_usage(
        write_parquet(inventory, listing) if listing else inventory, ["location"]
    )


def list_stored_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Recursively list file paths, sizes and modification times, filtered by a literal relative path ``prefix``."""
    return list_files(spark, Tree.at(qualify_path(spark, folder)), prefix)


def storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file count, total bytes and modification time range for each top-level prefix in ``folder``."""
    return _summarize_storage_usage(
        list_files(spark, Tree.at(qualify_path(spark, folder))), []
    )


def _summarize_storage_usage(files: DataFrame, group_columns: list[str]) -> DataFrame:
    prefix = F.regexp_extract("file_path", r"\A([^/]*)/", 1).alias("prefix")
    usage = files.groupBy(*group_columns, prefix).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("oldest"),
        F.max("modified_at").alias("newest"),
    )
    usage, totals = materialize_with_metrics(
        usage, files=F.sum("file_count"), size=F.sum("total_bytes")
    )
    log.info("%d files take %d bytes", totals["files"] or 0, totals["size"] or 0)
    return usage
