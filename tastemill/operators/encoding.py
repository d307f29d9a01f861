"""Categorical encoding and standard model preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.cleaning import handle_missing
from tastemill.operators.ordering import add_row_numbers
from tastemill.operators.relational import join_aggregates
from tastemill.operators.scaling import normalize


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string ``columns`` into non-null ``feature, value`` rows so they can be processed in one pass."""
    return df.unpivot([], list(columns), "feature", "value").where(
        F.col("value").isNotNull()
    )


def fill_with_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in string ``columns`` with each column's mode, breaking ties by the smallest value."""
    counts = _unpivot_values(df, columns).groupBy("feature", "value").count()
    modes = (
        counts.groupBy("feature")
        .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
        .collect()
    )
    return df.withColumns(
        {column: F.coalesce(column, F.lit(mode)) for column, mode in modes}
    )


def frequency_encode(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_frequency``, the number of rows with the same value. Null values get a null frequency."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(f"{column}_frequency"))
    )
    return join_aggregates(df, counts, column, "left")


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode string ``columns`` as zero-based integer labels, assigned in code point order."""
    codes = add_row_numbers(
        _unpivot_values(df, columns).distinct(), ["value"], "code", within="feature"
    )
    for column in columns:
        lookup = codes.where(F.col("feature") == column).select(
            F.col("value").alias(column), F.col("code").alias("_code")
        )
        df = (
            join_aggregates(df, lookup, column, "left")
            .withColumn(column, F.col("_code").cast("int"))
            .drop("_code")
        )
    return df


def preprocess(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str] = ()
) -> DataFrame:
    """Median-impute and standardise ``numeric_cols``; mode-impute and label-encode ``string_cols``."""
    scaled = normalize(
        handle_missing(df, "median", numeric_cols),
        "standard",
        numeric_cols,
        on_constant="zero",
    )
    return (
        label_encode(fill_with_mode(scaled, string_cols), string_cols)
        if string_cols
        else scaled
    )
