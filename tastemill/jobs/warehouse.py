"""Jobs that load item listings into the warehouse."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import is_true, moment
from tastemill.operators.catalog import (
    get_latest_listings,
    summarize_categories,
    summarize_price_bands,
)
from tastemill.operators.cleaning import add_missing_columns
from tastemill.operators.integrity import reconcile
from tastemill.operators.relational import union_all
from tastemill.runtime import retry, run_concurrently
from tastemill.sources.files import (
    merge_sources,
    validate_target,
    write_csv,
    write_parquet,
)
from tastemill.sources.storage import (
    materialize_with_metrics,
    require_disjoint_paths,
    create_local_df,
)
from tastemill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 << 20
_LOAD_REPORT_SCHEMA = """
    source_name string, status string, price_category string, total_items bigint, avg_price double,
    max_price decimal(10,2), min_price decimal(10,2)"""
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class LoadPaths:
    """Input and output paths for a price-band load."""

    name: str
    source: str
    target: str
    report: str


def _load_with_retries(
    spark: SparkSession,
    source: str,
    target: str,
    transform: Callable,
    tries: int,
    min_rows: int = 0,
) -> DataFrame:
    """Read and transform the source, then overwrite and validate the target. Any failure retries the whole load."""
    require_disjoint_paths(spark, source, target)

    def run_load() -> DataFrame:
        target_df = write_parquet(transform(spark.read.parquet(source)), target)
        validate_target(spark, target, min_rows)
        return target_df

    return retry(run_load, tries)


def load_category_summary(
    spark: SparkSession, source: str, target: str, tries: int = 3, min_rows: int = 0
) -> DataFrame:
    """Write the count and mean price of active listings per category. Fails on fewer than ``min_rows`` output rows."""
    return _load_with_retries(
        spark, source, target, summarize_categories, tries, min_rows
    )


def load_cleaned_summary(
    spark: SparkSession, source: str, target: str, expected_schema: str, tries: int = 3
) -> DataFrame:
    """Add any missing source columns and write the category summary using each item's latest listing."""

    def transform(listings_df: DataFrame) -> DataFrame:
        conformed_df = add_missing_columns(listings_df, expected_schema)
        projected_df = conformed_df.select(
            "item_id", "updated_at", "price", "category", "is_active", "stock_quantity"
        )
        return summarize_categories(get_latest_listings(projected_df))

    return _load_with_retries(spark, source, target, transform, tries)


def load_price_bands(
    spark: SparkSession, source: str, target: str, report: str, tries: int = 1
) -> DataFrame:
    """Write price-band statistics for each category's ten highest-priced listings as a table and a CSV report."""
    require_disjoint_paths(spark, source, target, report)
    target_df = _load_with_retries(spark, source, target, summarize_price_bands, tries)
    write_csv(target_df, report, header=False)
    return target_df


def load_concurrently(
    spark: SparkSession, loads: Sequence[LoadPaths], timeout_minutes: float = 60
) -> DataFrame:
    """Run price-band loads concurrently. A failed load produces one 'failed' status row without stopping the others."""
    actions = {
        load: partial(load_price_bands, spark, load.source, load.target, load.report)
        for load in loads
    }
    results, failures = [], []
    for load, future in run_concurrently(
        spark, actions, timeout_seconds=60 * timeout_minutes
    ).items():
        if future.exception():
            log.error("The load %s failed: %s", load.name, future.exception())
            failures.append((load.name, "failed"))
        else:
            results.append(
                future.result().withColumns(
                    {"source_name": F.lit(load.name), "status": F.lit("ok")}
                )
            )
    return union_all([create_local_df(spark, failures, _LOAD_REPORT_SCHEMA), *results])


def load_merged(spark: SparkSession, sources: Sequence[str], target: str) -> DataFrame:
    """Store several Parquet sources as one table, matching columns by name and skipping unreadable sources."""
    require_disjoint_paths(spark, *set(sources), target)
    return write_parquet(merge_sources(spark, sources)[0], target)


def reconcile_loads(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Reconcile the target against its source by upstream system and day."""
    group_keys = {
        "source_name": F.col("source_name"),
        "load_day": F.col("updated_at").cast("date"),
    }
    return reconcile(spark.read.parquet(source), spark.read.parquet(target), group_keys)


def load_increment(
    spark: SparkSession,
    source: str,
    target: str,
    archive: str,
    last_updated: datetime,
    retention_days: int = 30,
    now: datetime | None = None,
) -> DataFrame:
    """Append the rows changed after ``last_updated``, archive those past retention, and compact the target.

    The target and archive are versioned tables. The job can be interrupted at any point and rerun, even with a later
    ``now``, without losing or duplicating rows. Returns the rows of both tables with a ``location`` column.

    Target files are range-partitioned by time, and only small files or those containing expired rows are
    rewritten. Superseded files are deleted if this run wrote them, and logged otherwise.
    """
    require_disjoint_paths(spark, source, target, archive)
    target_table = VersionedTable(spark, target)
    archive_table = VersionedTable(spark, archive)
    source_df = spark.read.parquet(source)
    now = now or datetime.now(timezone.utc)

    _finish_archiving(target_table, archive_table)
    _append_changes(source_df, target_table, archive_table, last_updated)
    _archive_expired_rows(
        target_table,
        archive_table,
        (now.astimezone(timezone.utc) if now.tzinfo else now)
        - timedelta(days=retention_days),
    )
    if len(target_table.current()) > 1:
        _compact_files(target_table, "compacted")
    if superseded := target_table.prune():
        log.warning(
            "Earlier runs left files in %s that are superseded and may be removed: %s",
            target,
            superseded,
        )

    dfs_by_location = {"target": target_table.read(), "archive": archive_table.read()}
    return union_all(
        (source_df.limit(0) if df is None else df).select(
            F.lit(location).alias("location"), "*"
        )
        for location, df in dfs_by_location.items()
    )


def _append_changes(
    rows: DataFrame,
    target_table: VersionedTable,
    archive_table: VersionedTable,
    last_updated: datetime,
) -> None:
    """Append changed rows not already written by an earlier attempt. Parquet statistics make that check cheap."""
    is_changed = F.col("updated_at") > moment(last_updated)
    changes_df = rows.where(is_changed)
    for existing_df in (target_table.read(), archive_table.read()):
        if existing_df is not None and not existing_df.where(is_changed).isEmpty():
            changes_df = changes_df.exceptAll(
                existing_df.where(is_changed).select(*rows.columns)
            )
    changes_df, metrics = materialize_with_metrics(changes_df)
    log.info("Appending %d changed rows", metrics["rows"])
    if metrics["rows"]:
        target_table.append(changes_df.repartitionByRange("updated_at"), "changes")


def _archive_expired_rows(
    target_table: VersionedTable, archive_table: VersionedTable, cutoff: datetime
) -> None:
    """Move expired rows to the archive, labelling the commit with the target version they were copied from."""
    if not target_table.current():
        return
    expired_df = target_table.read().where(F.col("updated_at") < moment(cutoff))
    if not expired_df.isEmpty():
        archive_table.append(
            expired_df.hint("rebalance"),
            f"{target_table.current()[-1].number}-before-{cutoff:{_CUTOFF_FORMAT}}",
        )
        _finish_archiving(target_table, archive_table)


def _finish_archiving(
    target_table: VersionedTable, archive_table: VersionedTable
) -> None:
    """If the most recently archived rows are still in the target, rewrite its files without them."""
    if not (target_table.current() and archive_table.current()):
        return
    archived_from_version, _, cutoff = archive_table.current()[-1].label.partition(
        "-before-"
    )
    if archived_from_version == str(target_table.current()[-1].number):
        is_expired = is_true(
            F.col("updated_at") < moment(datetime.strptime(cutoff, _CUTOFF_FORMAT))
        )
        _compact_files(target_table, "retained", is_expired)


def _compact_files(
    table: VersionedTable, label: str, is_expired: Column | None = None
) -> None:
    """Compact small files and files with expired rows, dropping the expired rows. Other files are left unchanged."""
    file_sizes, is_expired = table.files(), (
        F.lit(False) if is_expired is None else is_expired
    )
    files_with_expired_rows = {
        name
        for (name,) in table.read()
        .where(is_expired)
        .select("_metadata.file_name")
        .distinct()
        .collect()
    }
    files_to_rewrite = {
        name
        for name, size in file_sizes.items()
        if size < SMALL_FILE_BYTES or name.rpartition("/")[2] in files_with_expired_rows
    }
    rewrite_df = (
        table.read(files_to_rewrite) if files_to_rewrite else table.read().limit(0)
    )
    table.replace(
        rewrite_df.where(~is_expired).repartitionByRange("updated_at"),
        label,
        keeping=file_sizes.keys() - files_to_rewrite,
    )
