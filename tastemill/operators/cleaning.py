"""Handle missing columns, missing values and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.scalars import is_true
from tastemill.operators.quantiles import compute_distributions
from tastemill.operators.relational import require_columns
from tastemill.operators.scaling import nan_to_null, fit_scalers, compute_column_stats

STRATEGIES = ("mean", "median", "drop")


def add_missing_columns(df: DataFrame, expected_schema: str | StructType) -> DataFrame:
    """Add any missing columns from ``expected_schema`` as typed nulls, preserving extra columns."""
    schema = (
        StructType.fromDDL(expected_schema)
        if isinstance(expected_schema, str)
        else expected_schema
    )
    existing_columns = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name.lower() not in existing_columns
        }
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising an error if one does not exist, since that usually indicates a typo."""
    require_columns(df, columns)
    return df.drop(*columns)


def filled(column: str, fill_value: float | None) -> Column:
    """Replace null and NaN with ``fill_value``, returning doubles; ``fillna`` would cast it to the column's type."""
    return F.coalesce(nan_to_null(column), F.lit(fill_value).cast("double"))


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null and NaN in each given numeric column with its value from ``fill_values``."""
    return df.withColumns(
        {column: filled(column, value) for column, value in fill_values.items()}
    )


def handle_missing(df: DataFrame, strategy: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in numeric ``columns`` with the 'mean' or exact 'median', or 'drop' the affected rows."""
    normalized_strategy = strategy.lower()
    if normalized_strategy not in STRATEGIES:
        raise ValueError(
            f"Unknown missing-value strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}"
        )
    if not columns:
        return df
    if normalized_strategy == "drop":
        return df.dropna(subset=list(columns))
    if normalized_strategy == "mean":
        return fill_numeric_nulls(
            df,
            {
                column: stats.mean
                for column, stats in compute_column_stats(df, columns).items()
            },
        )
    distributions = compute_distributions(df, columns, [0.5])
    return fill_numeric_nulls(
        df, {column: dist.interpolated(0.5) for column, dist in distributions.items()}
    )


def is_iqr_outlier(df: DataFrame, column: str, multiplier: float = 1.5) -> Column:
    """Flag values more than ``multiplier`` interquartile ranges outside the column's exact quartiles."""
    dist = compute_distributions(df, [column], [0.25, 0.75])[column]
    if not dist.count:
        return F.lit(False)
    q1 = dist.interpolated(0.25)
    q3 = dist.interpolated(0.75)
    # Round the bounds so that floating-point error does not misclassify a value that lies exactly on one.
    lower, upper = (
        float(f"{bound:.12e}")
        for bound in (q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
    )
    return is_true(~nan_to_null(column).between(min(lower, q1), max(upper, q3)))


def z_score(df: DataFrame, column: str) -> Column:
    """Return the z-score using the population standard deviation, or null for a constant column."""
    return fit_scalers(df, "standard", [column])[column].apply(
        nan_to_null(column), "null"
    )


def flag_outliers(df: DataFrame, column: str, z_threshold: float = 3.0) -> DataFrame:
    """Add ``z_score`` and the flags ``z_outlier`` and ``iqr_outlier``. A missing value is never an outlier."""
    z = z_score(df, column)
    return df.withColumns(
        {
            "z_score": z,
            "z_outlier": is_true(F.abs(z) > z_threshold),
            "iqr_outlier": is_iqr_outlier(df, column),
        }
    )


def remove_outliers(
    df: DataFrame, column: str, rule: str = "iqr", z_threshold: float = 3.0
) -> DataFrame:
    """Remove outliers using the 'iqr' or 'zscore' rule. Rows with a missing value are kept."""
    if rule == "iqr":
        return df.where(~is_iqr_outlier(df, column))
    if rule == "zscore":
        return df.where(~is_true(F.abs(z_score(df, column)) > z_threshold))
    raise ValueError(f"Unknown outlier rule {rule!r}; expected iqr or zscore")
