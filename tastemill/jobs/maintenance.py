"""Warehouse table maintenance: validated loads, cascading deletes, bridge tables and upserts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.catalog import build_label_table, build_mapping_table
from tastemill.operators.integrity import is_removed, mark_deletions
from tastemill.operators.ratings import get_latest_ratings
from tastemill.operators.relational import union_all
from tastemill.operators.tags import item_tags
from tastemill.operators.warehouse_rules import (
    FOREIGN_KEYS,
    LINKED_TABLES,
    validate_items,
)
from tastemill.runtime import gather
from tastemill.sources.files import write_parquet, write_with_quarantine
from tastemill.sources.storage import require_disjoint_paths
from tastemill.sources.tables import read_table, get_table_path
from tastemill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def load_catalog(
    staged: DataFrame, target: str, load_time: datetime | None = None
) -> DataFrame:
    """Load staged items, applying column defaults and quarantining rows that violate a constraint."""
    return write_with_quarantine(
        validate_items(staged, load_time or datetime.now(timezone.utc)), target
    )


def apply_deletions(
    spark: SparkSession, data_dir: str, output: str, deletions: Mapping[str, str]
) -> DataFrame:
    """Delete rows matching per-table SQL predicates, applying the warehouse's CASCADE and SET NULL rules.

    Writes the remaining rows of all linked tables to ``output``. Returns the action applied to each affected record.
    """
    require_disjoint_paths(spark, data_dir, output)
    tables = {name: read_table(spark, data_dir, name) for name in LINKED_TABLES}
    if unknown_tables := deletions.keys() - tables.keys():
        raise ValueError(f"Cannot delete from unknown tables: {sorted(unknown_tables)}")
    marked = mark_deletions(
        tables,
        FOREIGN_KEYS,
        {name: F.expr(condition) for name, condition in deletions.items()},
    )
    gather(
        spark,
        *(
            partial(
                write_parquet,
                df.where(~is_removed()).drop("action"),
                get_table_path(output, name),
            )
            for name, df in marked.items()
        ),
    )
    affected = union_all(
        df.dropna(subset=["action"]).select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).alias("record_id"),
            "action",
        )
        for name, df in marked.items()
    )
    return affected.groupBy(*affected.columns).agg(F.count("*").alias("row_count"))


def build_bridges(catalog: DataFrame, accounts: DataFrame, output: str) -> DataFrame:
    """Write the tag and role dimension tables and the item-tag and user-role bridge tables. Returns all mappings."""
    roles = F.array_distinct(F.array_remove(F.array_compact("role_names"), ""))

    def write_bridge(name: str, label_type: str, links: DataFrame) -> DataFrame:
        links = links.toDF("owner_id", "label")
        labels = write_parquet(build_label_table(links), f"{output}/{label_type}s")
        mapping = write_parquet(
            build_mapping_table(links, labels), f"{output}/{name}_mapping"
        )
        return mapping.join(labels, "label_id").select(
            F.lit(name).alias("bridge"), "owner_id", "label", "label_id", "owner_count"
        )

    return union_all(
        gather(
            catalog.sparkSession,
            partial(write_bridge, "item_tag", "tag", item_tags(catalog)),
            partial(
                write_bridge,
                "user_role",
                "role",
                accounts.select("user_id", F.explode(roles)),
            ),
        )
    )


@dataclass(frozen=True)
class RatingStore:
    """Merge-on-read store of the latest rating for each user-item pair.

    A merge only appends its batch and reads deduplicate to the latest rating, so batches may arrive out of order
    or be replayed. The full table is compacted only after ``max_pending`` merges.
    """

    table: VersionedTable
    max_pending: int = 8

    def merge(self, ratings: DataFrame) -> None:
        """Upsert a batch, ignoring out-of-range ratings."""
        self.table.append(get_latest_ratings(ratings), "batch")
        if len(self.table.current()) > self.max_pending:
            self.table.replace(self.read(), "merged")

    def read(self) -> DataFrame | None:
        """Return a snapshot unaffected by later merges, or None if nothing has been merged yet."""
        ratings = self.table.read()
        return get_latest_ratings(ratings) if len(self.table.current()) > 1 else ratings


def merge_ratings(ratings: DataFrame, store: str) -> DataFrame:
    """Upsert a batch of ratings into ``store``, keeping the latest rating for each user-item pair."""
    ratings_store = RatingStore(VersionedTable(ratings.sparkSession, store))
    ratings_store.merge(ratings)
    return ratings_store.read()
