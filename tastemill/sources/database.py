"""Relational database source that runs SQL queries over JDBC or against a Parquet export."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.storage import list_child_names
from tastemill.sources.tables import get_table_path


@dataclass(frozen=True)
class Extract:
    """A named SQL query. ``order`` lists the result columns to sort by."""

    name: str
    sql: str
    order: Sequence[str]


@dataclass(frozen=True)
class Database:
    """A database source. ``location`` is a JDBC URL (used with connection ``properties``) or an export directory."""

    location: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 1000

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Return the query result, preserving the source's column names and types."""
        subquery = f"({extract.sql.strip().rstrip(';')}\n) extracted"
        if not self.location.startswith("jdbc:"):
            return spark.sql(
                f"{self._exported_tables(spark, extract.sql)} SELECT * FROM {subquery}"
            )

        def read_jdbc(**options) -> DataFrame:
            return (
                spark.read.format("jdbc")
                .options(**self.properties, url=self.location, **options)
                .load()
            )

        key = extract.order[0]
        low, high = read_jdbc(
            query=f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {subquery}"
        ).first()
        # Range-partition on an integer key, one range per connection. Unlike offset pagination, this is stable.
        partition_options = {
            "partitionColumn": key,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return read_jdbc(
            dbtable=subquery,
            fetchsize=self.fetch_size,
            **partition_options if isinstance(low, int) else {},
        )

    def _exported_tables(self, spark: SparkSession, sql: str) -> str:
        """Build a WITH clause for the exported tables referenced in ``sql``, to avoid creating temporary views."""
        candidate_names = {
            f"{token}.parquet" for token in re.findall(r"\w+", sql.lower())
        }
        tables = (
            name[: -len(".parquet")]
            for name in list_child_names(spark, self.location)
            if name.lower() in candidate_names
        )
        paths = {
            table: get_table_path(self.location, table).replace("`", "``")
            for table in tables
        }
        ctes = [
            f"`{table}` AS (SELECT * FROM parquet.`{path}`)"
            for table, path in paths.items()
        ]
        return f"WITH {', '.join(ctes)}" if ctes else ""
