"""Column statistics and normalisation, over a whole table or within groups."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tastemill.functions.scalars import exact_mean, safe_divide, snap_to_zero
from tastemill.operators.quantiles import compute_distributions
from tastemill.operators.relational import join_aggregates

log = logging.getLogger(__name__)

SCALING_METHODS = ("minmax", "zscore", "standard", "robust", "l2", "log")
OnConstant = Literal["keep", "zero", "null"]


class ColumnStats(NamedTuple):
    """Statistics of a column's non-null values. A field is None if there are too few values to compute it."""

    low: float | None
    high: float | None
    mean: float | None
    sample_deviation: float | None
    population_deviation: float | None
    norm: float | None


@dataclass(frozen=True)
class Scaler:
    """A linear scaler that computes ``(x - center) / spread``."""

    center: float | None
    spread: float | None

    def apply(self, value: Column, on_constant: OnConstant = "keep") -> Column:
        """Scale ``value``. If the spread is 0 or undefined, ``on_constant`` selects the original value, 0 or null."""
        x = value.cast("double")
        if self.spread:
            return (x - self.center) / self.spread
        return {
            "keep": x,
            "zero": F.when(x.isNotNull(), 0.0),
            "null": F.lit(None).cast("double"),
        }[on_constant]

    @classmethod
    def between(cls, low: float | None, high: float | None) -> "Scaler":
        """Create a scaler that maps ``low`` to 0 and ``high`` to 1."""
        return cls(low, None if low is None else high - low)

    @classmethod
    def of(cls, stats: ColumnStats, method: str) -> "Scaler":
        """Create a minmax, zscore (sample stddev), standard (population stddev) or l2 scaler from ``stats``."""
        return {
            "minmax": cls.between(stats.low, stats.high),
            "zscore": cls(stats.mean, stats.sample_deviation),
            "standard": cls(stats.mean, stats.population_deviation),
            "l2": cls(0.0, stats.norm),
        }[method]


def nan_to_null(column: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def _build_stats_expr(df: DataFrame, column: str) -> Column:
    """Build the aggregate expression for ``ColumnStats``, avoiding rounding error for constant columns."""
    x = nan_to_null(column)
    is_decimal = isinstance(df.schema[column].dataType, DecimalType)
    has_variance = F.min(x) < F.max(x)
    stat_exprs = (
        F.min(x),
        F.max(x),
        F.when(has_variance, exact_mean(column if is_decimal else x)).otherwise(
            F.min(x)
        ),
        F.stddev_samp(x) * has_variance.cast("int"),
        F.stddev_pop(x) * has_variance.cast("int"),
        F.sqrt(F.sum(x * x)),
    )
    return F.struct(
        *(expr.alias(name) for name, expr in zip(ColumnStats._fields, stat_exprs))
    )


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics for all ``columns`` in a single pass."""
    row = df.agg(*(_build_stats_expr(df, column) for column in columns)).first()
    return {column: ColumnStats(*stats) for column, stats in zip(columns, row)}


def fit_scalers(
    df: DataFrame, method: str, columns: Sequence[str]
) -> dict[str, Scaler]:
    """Fit a scaler for each column. Robust scaling maps the first quartile to 0 and the third to 1."""
    if method == "robust":
        distributions = compute_distributions(df, columns, [0.25, 0.75])
        return {
            column: Scaler.between(dist.element(0.25), dist.element(0.75))
            for column, dist in distributions.items()
        }
    return {
        column: Scaler.of(stats, method)
        for column, stats in compute_column_stats(df, columns).items()
    }


def resolve_scaling_method(name: str) -> str:
    """Resolve a case-insensitive scaling method name, accepting 'z-score' as an alias for 'zscore'."""
    method = name.lower().replace("z-score", "zscore")
    if method not in SCALING_METHODS:
        raise ValueError(
            f"Unknown normalisation method {name!r}; expected one of {', '.join(SCALING_METHODS)}"
        )
    return method


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` present in ``df``, logging a warning for each missing one."""
    for column in columns:
        if column not in df.columns:
            log.warning("Column %s does not exist and is skipped", column)
    return [column for column in columns if column in df.columns]


def normalize(
    df: DataFrame, method: str, columns: Sequence[str], on_constant: OnConstant = "keep"
) -> DataFrame:
    """Replace ``columns`` with their normalised values, skipping missing columns."""
    method, columns = resolve_scaling_method(method), get_existing_columns(df, columns)
    if method == "log" or not columns:
        return df.withColumns({column: F.log1p(column) for column in columns})
    scaled = {
        name: scaler.apply(F.col(name), on_constant)
        for name, scaler in fit_scalers(df, method, columns).items()
    }
    if method in ("zscore", "standard"):
        scaled = {name: snap_to_zero(value) for name, value in scaled.items()}
    return df.withColumns(scaled)


def scale_within_groups(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Add per-group ``minmax`` and ``zscore`` scaling of ``column``, and ``robust`` scaling by global quartiles.

    Each is null where its divisor is 0 or undefined.
    """
    robust_scaler = fit_scalers(df, "robust", [column])[column]
    x = F.col(column).cast("double")
    stats = F.col("_stats")
    scaled = {
        "minmax": safe_divide(x - stats["low"], stats["high"] - stats["low"]),
        "zscore": safe_divide(x - stats["mean"], stats["sample_deviation"]),
        "robust": robust_scaler.apply(x, "null"),
    }
    with_stats = join_aggregates(
        df,
        df.groupBy(group_col).agg(_build_stats_expr(df, column).alias("_stats")),
        group_col,
    )
    return with_stats.withColumns(
        {name: snap_to_zero(value) for name, value in scaled.items()}
    ).drop("_stats")


def scale_by_approx_quartiles(
    df: DataFrame, column: str, rank_error: float = 0.0005
) -> DataFrame:
    """Apply single-pass robust scaling, adding ``scaled`` and quartiles ``q1``, ``q3`` accurate to ``rank_error``."""
    sketch = F.percentile_approx(
        nan_to_null(column), [0.25, 0.75], round(1 / rank_error)
    )
    q1, q3 = df.agg(sketch).first()[0] or (None, None)
    quartiles = {"q1": F.lit(q1).cast("double"), "q3": F.lit(q3).cast("double")}
    return df.withColumns(
        {**quartiles, "scaled": Scaler.between(q1, q3).apply(F.col(column))}
    )


def equal_width_bin(
    value: Column,
    stats: ColumnStats,
    num_bins: int,
    labels: Sequence[str] | None = None,
) -> Column:
    """Return the zero-based index, or the label, of the equal-width bin containing ``value``.

    The bins span the column's range and are closed on the right; the first also includes the minimum. All values
    of a constant column fall in the middle bin.
    """
    if labels is not None and len(labels) != num_bins:
        raise ValueError(f"Expected {num_bins} labels, got {len(labels)}")
    if stats.low == stats.high:
        bin_index = F.lit((num_bins - 1) // 2)
    else:
        bin_index = (
            F.ceil((value - stats.low) * num_bins / (stats.high - stats.low)) - 1
        )
    bin_index = F.when(
        value.isNotNull(), F.least(F.greatest(bin_index, F.lit(0)), F.lit(num_bins - 1))
    ).cast("int")
    return bin_index if labels is None else F.get(F.lit(list(labels)), bin_index)
