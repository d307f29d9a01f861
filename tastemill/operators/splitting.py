"""Deterministic random splits and folds that depend only on a seed and each row's keys.

A row gets the same assignment regardless of partitioning, cluster size or task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import first_true_name
from tastemill.functions.vectors import hash_uniform
from tastemill.operators.relational import expand_range

DEFAULT_SEED = 1234


def assign_random_split(
    keys: Sequence[Column | str],
    fractions: Mapping[str, float],
    default_split: str,
    seed: int,
) -> Column:
    """Assign a split name using the probabilities in ``fractions``; the remainder goes to ``default_split``."""
    if min(fractions.values()) < 0 or round(sum(fractions.values()), 12) >= 1:
        raise ValueError(
            f"The shares {dict(fractions)} must not be negative and must sum to less than 1"
        )
    random_value = hash_uniform(F.lit(seed), *keys)
    conditions = {
        name: random_value < threshold
        for name, threshold in zip(fractions, accumulate(fractions.values()))
    }
    return F.coalesce(first_true_name(conditions), F.lit(default_split))


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split_name`` column set to 'train' or 'test'."""
    return df.withColumn(
        "split_name", assign_random_split(keys, {"train": train_fraction}, "test", seed)
    )


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.where(F.col("split_name") == split_name)


def assign_random_fold(
    keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a uniformly distributed fold index from 0 to ``num_folds - 1``."""
    return F.floor(hash_uniform(F.lit(seed), *keys) * num_folds).cast("int")


def split_rows(
    df: DataFrame,
    fractions: Mapping[str, float],
    default_split: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` to a table without a key. Duplicate rows are numbered so each is assigned independently."""
    split_name = assign_random_split(
        [*df.columns, "_copy"], fractions, default_split, seed
    )
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return expand_range(row_counts, "_copy", F.col("_copies")).select(
        *df.columns, split_name.alias("split_name")
    )
