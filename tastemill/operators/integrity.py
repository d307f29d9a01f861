"""Batch validation and enforcement of relational constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import first_true_name
from tastemill.operators.relational import union_all


@dataclass(frozen=True)
class Constraint:
    """Base class for single-column constraints."""

    rule: ClassVar[str]
    column: str

    def is_broken(self) -> Column:
        """Return a predicate for rows that violate the constraint. As in SQL, a null result is not a violation."""
        raise NotImplementedError

    def violations(self) -> Column:
        """Return an aggregate expression that counts the rows violating the constraint."""
        return F.count_if(self.is_broken())


@dataclass(frozen=True)
class NotNull(Constraint):
    rule = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Unique(Constraint):
    rule = "unique"

    def violations(self) -> Column:
        return F.count(self.column) - F.count_distinct(self.column)


@dataclass(frozen=True)
class OneOf(Constraint):
    rule = "allowed"
    values: Sequence[str]

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Between(Constraint):
    rule = "allowed"
    lowest: float
    highest: float

    def is_broken(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)


@dataclass(frozen=True)
class MaxLength(Constraint):
    rule = "length"
    code_points: int

    def is_broken(self) -> Column:
        return F.length(self.column) > self.code_points


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child.column`` to the primary key (first column) of ``parent``."""

    child: str
    column: str
    parent: str
    on_delete: Literal["cascade", "set_null", "no_action"] = "no_action"


def count_constraint_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Sequence[Constraint]]
) -> DataFrame:
    """Return one row per constraint with its violation count, scanning each table once."""

    def check_table(table_name: str) -> DataFrame:
        results = (
            F.struct(
                F.lit(constraint.rule).alias("rule"),
                F.lit(table_name).alias("table_name"),
                F.lit(constraint.column).alias("column_name"),
                F.count("*").alias("checked_rows"),
                constraint.violations().alias("violations"),
            )
            for constraint in constraints[table_name]
        )
        return (
            tables[table_name]
            .agg(F.array(*results).alias("findings"))
            .select(F.inline("findings"))
        )

    return union_all(map(check_table, constraints))


def _keys(df: DataFrame) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias("_parent"))


def find_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the orphan count for each foreign key and missing parent ID.

    Child rows are aggregated before the join to avoid skew from hot keys.
    """

    def find_missing_parents(fk: ForeignKey) -> DataFrame:
        child_counts = (
            tables[fk.child].groupBy(F.col(fk.column).alias("_parent")).count().dropna()
        )
        unmatched = child_counts.join(_keys(tables[fk.parent]), "_parent", "left_anti")
        return unmatched.select(
            F.lit(fk.child), F.lit(fk.column), "_parent", "count"
        ).toDF("child_table", "child_column", "missing_id", "orphan_rows")

    return union_all(map(find_missing_parents, foreign_keys))


def is_removed() -> Column:
    """Return a predicate for rows that ``mark_deletions`` marked for removal."""
    return F.col("action").isNotNull() & (F.col("action") != "set_null")


def mark_deletions(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    delete_conditions: Mapping[str, Column],
) -> dict[str, DataFrame]:
    """Add an ``action`` column to each table: 'deleted', 'cascaded', 'set_null' (foreign key already nulled) or null.

    ``delete_conditions`` selects the rows to delete per table. Parents must precede their children in ``tables``
    for cascades to propagate. Self-referencing foreign keys only propagate direct deletions.
    """
    marked = {}
    for name, table in tables.items():
        df = marked[name] = table.withColumn(
            "action", F.when(delete_conditions.get(name, F.lit(False)), "deleted")
        )
        for fk in foreign_keys:
            if fk.child == name and fk.on_delete != "no_action":
                df = _apply_on_delete(
                    df, fk, _keys(marked[fk.parent].where(is_removed()))
                )
        marked[name] = df
    return marked


def _apply_on_delete(
    df: DataFrame, fk: ForeignKey, deleted_keys: DataFrame
) -> DataFrame:
    is_parent_deleted = F.col("_parent").isNotNull()
    fk_action = first_true_name(
        {"cascaded" if fk.on_delete == "cascade" else "set_null": is_parent_deleted}
    )
    updates = {
        "action": F.when(is_removed(), F.col("action")).otherwise(
            F.coalesce(fk_action, "action")
        )
    }
    if fk.on_delete == "set_null":
        updates[fk.column] = F.when(~is_parent_deleted, F.col(fk.column))
    return (
        df.join(deleted_keys, F.col(fk.column) == F.col("_parent"), "left")
        .withColumns(updates)
        .drop("_parent")
    )


def reconcile(
    source: DataFrame, target: DataFrame, load_keys: Mapping[str, Column]
) -> DataFrame:
    """Return a ``verdict`` per load, checking that row counts match and the target has no negative prices."""

    def tag_rows(df: DataFrame, is_target: bool) -> DataFrame:
        is_negative = F.col("price") < 0 if is_target else F.lit(False)
        keys = (value.alias(name) for name, value in load_keys.items())
        return df.select(
            *keys, F.lit(is_target).alias("is_target"), is_negative.alias("is_negative")
        )

    counts = (
        tag_rows(source, False)
        .unionByName(tag_rows(target, True))
        .groupBy(*load_keys)
        .agg(
            F.count_if(~F.col("is_target")).alias("source_rows"),
            F.count_if("is_target").alias("target_rows"),
            F.count_if("is_negative").alias("negative_prices"),
        )
    )
    error_conditions = {
        "row_count_mismatch": F.col("source_rows") != F.col("target_rows"),
        "negative_price": F.col("negative_prices") > 0,
    }
    return counts.withColumn(
        "verdict", F.coalesce(first_true_name(error_conditions), F.lit("valid"))
    )
