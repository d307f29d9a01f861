"""Running totals, row numbers and pagination over a whole table, without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.relational import join_aggregates
from tastemill.sources.storage import materialize, create_local_df


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of each amount, including the current row, restarting for each ``within`` value.

    Rows are range-partitioned into roughly equal sizes, so a skewed group can span several partitions. Each task
    sums one partition and adds an offset from the preceding ones. ``order_by`` should uniquely order the rows.
    """
    group = F.col(within) if within else F.lit(0)
    repartitioned_df = df.repartitionByRange(*([within] if within else []), *order_by)
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        repartitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_group": group}
        )
    )

    running_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = join_aggregates(
        partitioned_df,
        F.broadcast(_compute_range_offsets(partitioned_df, amounts)),
        ["_range", "_group"],
        "left",
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(f"_carried_{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    return with_offsets.select(
        *df.columns, *(total.alias(name) for name, total in totals.items())
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Return at most one offset row per partition: the running totals of the preceding partition's last group."""
    subtotals_df = partitioned_df.groupBy("_range", "_group").agg(
        *(F.sum(amount).alias(f"_carried_{name}") for name, amount in amounts.items())
    )
    last_groups = (
        subtotals_df.groupBy("_range")
        .agg(F.max(F.struct(*subtotals_df.columns[1:])))
        .collect()
    )

    offsets, prev_group, prev_totals = [], None, None
    for partition_id, (group, *totals) in sorted(last_groups, key=lambda row: row[0]):
        if prev_totals is not None:
            offsets.append((partition_id, prev_group, *prev_totals))
            if group == prev_group:
                totals = [
                    offset + subtotal for offset, subtotal in zip(prev_totals, totals)
                ]
        prev_group, prev_totals = group, totals
    return create_local_df(partitioned_df.sparkSession, offsets, subtotals_df.schema)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add zero-based row numbers ordered by ``order_by``, restarting for each ``within`` value."""
    return add_running_totals(df, order_by, {output_col: F.lit(1)}, within).withColumn(
        output_col, F.col(output_col) - 1
    )


def paginate(df: DataFrame, keys: str | Sequence[str], page_size: int) -> DataFrame:
    """Add a zero-based ``page_no``, ordering rows by ``keys`` ascending with nulls first.

    Ties are broken by a hash of the row, so pages are deterministic even with duplicate keys.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    order_by = [*([keys] if isinstance(keys, str) else keys), "_content"]
    numbered_df = add_row_numbers(
        df.withColumn("_content", F.xxhash64(F.to_json(F.struct("*")))),
        order_by,
        "page_no",
    )
    return numbered_df.withColumn("page_no", F.expr(f"page_no div {page_size:d}")).drop(
        "_content"
    )
