"""Skew-resistant joins, rankings and row generators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastemill.functions.scalars import tie_key
from tastemill.sources.storage import materialize_with_metrics

JOIN_BLOCK_ROWS = 1000
_RANGE_CHUNK_SIZE = 65_536


def require_columns(frame: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any ``columns`` missing from ``frame``."""
    missing = [column for column in columns if column not in frame.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def join_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``aggregates``, which has one row per key and is usually derived from ``rows``, back onto ``rows``.

    This replaces a window partitioned by the key, which would send a hot key to one task. The join is null-safe,
    so null keys match. That also forces a separate shuffle on each side, which adaptive query execution (AQE)
    needs to split skewed partitions: it never splits a join directly on top of an aggregate.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {name: f"_attached_{name}" for name in join_keys}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(aggregates.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting keys that are skewed on either or both sides. Each side is read twice.

    AQE detects skew from input size, so it misses the row explosion of a many-to-many join. Each hot key is
    salted into blocks of about ``JOIN_BLOCK_ROWS`` rows, and every pair of blocks is joined independently.
    """

    def count_blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count("*") / JOIN_BLOCK_ROWS).alias(name))

    block_counts = count_blocks(left, "_rows").join(
        count_blocks(right, "_columns"), key
    )
    hot_keys, metrics = materialize_with_metrics(
        block_counts.where(F.greatest("_rows", "_columns") > 1)
    )
    if not metrics["rows"]:
        return left.join(right, key)

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_counts = side.join(hot_keys, key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted_df = with_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*side.columns), salt_col)
        )
        return spread(
            salted_df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            ),
            *hot_keys.columns,
        )

    joined_df = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), hot_keys.columns
    )
    return joined_df.drop("_rows", "_columns")


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a one-based ``rank``.

    Spark applies the limit in each map task, so skewed groups are reduced before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("rank", rank).where(F.col("rank") <= limit)


def top_n_by_score(
    frame: DataFrame, key: str, member: str, limit: int, score: str = "score"
) -> DataFrame:
    """Return the highest-scoring rows per key as ``key, rank, member, ...``, breaking ties by ascending member."""
    ranked_df = top_n_per_group(
        frame, [key], [tie_key(F.col(score)).desc(), member], limit
    )
    return ranked_df.select(
        key,
        "rank",
        member,
        *(name for name in frame.columns if name not in (key, "rank", member)),
    )


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on input row order.
    """
    other_columns = [name for name in frame.columns if name not in (*keys, *order)]
    latest_df = frame.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in frame.columns)
    )


def computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, evaluated once for reuse in later filters and lambdas.

    Catalyst would inline a plain projection at each use; the generator acts as an optimisation barrier.
    """
    return frame.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def spread(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``frame`` across all shuffle partitions before a step that is expensive for its input size.

    The partition count is explicit because AQE would otherwise coalesce partitions that are small in bytes.
    """
    spark = frame.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return frame.repartition(num_partitions, *keys)


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition an input with too few splits before expensive per-row work. Large inputs are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() <= parallelism // 2
        else frame
    )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``tile``, an id below ``num_tiles``, and run ``kernel`` on each tile with rows on both sides.

    Partitioning by id gives each tile its own task; hash partitioning would distribute tiles unevenly.
    """

    def group_by_tile(rows: DataFrame) -> GroupedData:
        # Fresh aliases avoid ambiguous column references when both sides derive from the same table.
        columns = (
            (F.col(name).cast("int") if name == "tile" else F.col(name)).alias(name)
            for name in rows.columns
        )
        return rows.select(*columns).repartitionById(num_tiles, "tile").groupBy("tile")

    def run_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            kernel(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else pa.table({})
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(run_kernel, schema)
    )


def expand_range(frame: DataFrame, name: str, end: Column) -> DataFrame:
    """Explode each row into one row per integer from 1 to ``end`` (at least 1), chunking long ranges across tasks."""
    short_ranges = frame.where(end <= _RANGE_CHUNK_SIZE).withColumn("_start", F.lit(1))
    chunk_starts = F.explode(F.sequence(F.lit(1), end, F.lit(_RANGE_CHUNK_SIZE)))
    long_ranges = frame.where(end > _RANGE_CHUNK_SIZE).withColumn(
        "_start", chunk_starts
    )
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + (_RANGE_CHUNK_SIZE - 1), end)
    )
    return (
        short_ranges.unionByName(spread(long_ranges, *long_ranges.columns))
        .withColumn(name, F.explode(numbers))
        .drop("_start")
    )


def deduplicate_array_by_field(
    frame: DataFrame, name: str, structs: Column, field: str
) -> DataFrame:
    """Add the array ``structs`` deduplicated by ``field``, keeping first occurrences in their original order.

    Elements with a null ``field`` are dropped. Deduplication happens within each row, so it needs no shuffle.
    """
    elements = F.col(name)
    sorted_by_key = F.col("_by_key")
    has_duplicates = F.size(F.array_distinct(elements[field])) < F.size(elements)
    indexed = F.transform(
        elements,
        lambda s, i: F.struct(s[field].alias("key"), i.alias("at"), s.alias("element")),
    )
    first_per_key = F.filter(
        sorted_by_key,
        lambda s, i: ~s["key"].eqNullSafe(F.get(sorted_by_key, i - 1)["key"]),
    )
    deduplicated = F.sort_array(
        F.transform(first_per_key, lambda s: s.dropFields("key"))
    )["element"]
    return (
        computed_once(frame, name, F.filter(structs, lambda s: s[field].isNotNull()))
        .transform(
            computed_once, "_by_key", F.when(has_duplicates, F.sort_array(indexed))
        )
        .transform(computed_once, name, F.coalesce(deduplicated, elements))
        .drop("_by_key")
    )


def add_global_top_n(
    frame: DataFrame, candidates: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Pair every row of ``frame`` with the top ``limit`` rows of ``candidates``, ranked from 1, without a join."""
    top_rows = candidates.orderBy(*order).limit(limit).collect()
    entries = F.array(
        *(F.struct(*map(F.lit, (rank, *row))) for rank, row in enumerate(top_rows, 1))
    )
    return frame.select(
        "*",
        F.inline(
            entries.cast(
                f"array<struct<rank int, {candidates.schema.toNullable().toDDL()}>>"
            )
        ),
    )
