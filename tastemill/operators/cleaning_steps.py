"""Clean a table whose schema is not known in advance: type inference, named steps and a per-column report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import is_true, is_finite, parse_date
from tastemill.functions.text import standardize
from tastemill.operators.cleaning import handle_missing, remove_outliers
from tastemill.operators.scaling import equal_width_bin, normalize, compute_column_stats
from tastemill.sources.storage import materialize_with_metrics, release

log = logging.getLogger(__name__)

# Inferable types in order of precedence, each mapped to its Spark type and the regex that values must match.
TYPES = {
    "integer": ("bigint", r"\A[+-]?\d+\z"),
    "number": ("double", r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"),
    "timestamp": (
        "timestamp_ntz",
        r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?Z?)?\z",
    ),
}
NUMERIC_TYPES = ("integer", "number")
# Column types supported by each action; None means any type.
ACTIONS = {
    "deduplicate": None,
    "fill": NUMERIC_TYPES,
    "standardize_text": ("text",),
    "remove_outliers": NUMERIC_TYPES,
    "parse_dates": ("text", "timestamp", "integer"),
    "scale": NUMERIC_TYPES,
    "log": NUMERIC_TYPES,
    "bin": NUMERIC_TYPES,
    "drop": None,
}


@dataclass(frozen=True)
class Step:
    """One of the ``ACTIONS``, applied to ``columns`` or, by default, to all columns of a supported type.

    ``deduplicate`` always compares whole rows. ``option`` (defaults in parentheses) is the strategy for ``fill``
    (mean), the rule for ``remove_outliers`` (iqr), the pattern for ``parse_dates`` (yyyy-MM-dd), the method for
    ``scale`` (minmax) or the number of equal-width bins for ``bin`` (5).
    """

    action: str
    columns: Sequence[str] = ()
    option: str | int | None = None

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(
                f"Unknown cleaning action {self.action!r}; expected one of {', '.join(ACTIONS)}"
            )
        if self.action in ("drop", "parse_dates") and not self.columns:
            raise ValueError(f"The action {self.action} needs its columns to be named")


class CleaningState:
    """Tracks a DataFrame of raw string columns as cleaning steps are applied.

    Columns use positional aliases internally, so the source header may contain arbitrary names.

    Attributes:
        names: the original name of each remaining column, keyed by alias.
        inferred: per column, the first of ``TYPES`` that matches all non-null, non-empty values, or 'text'.
    """

    def __init__(self, raw_df: DataFrame):
        self.names = {
            f"c{position}": name for position, name in enumerate(raw_df.columns)
        }
        aliased_df = raw_df.toDF(*self.names).select(
            *(F.nullif(alias, F.lit("")).alias(alias) for alias in self.names)
        )
        self.rows, metrics = materialize_with_metrics(
            aliased_df, **{alias: _infer_type(F.col(alias)) for alias in self.names}
        )
        self._stored = self.rows
        self._count = metrics["rows"]
        self.inferred = {alias: metrics[alias] for alias in self.names}
        self._types = dict(self.inferred)
        casts = {
            alias: F.col(alias).cast(TYPES[kind][0])
            for alias, kind in self.inferred.items()
            if kind in TYPES
        }
        self.rows = self.rows.withColumns(
            casts | {f"{alias}_filled": F.lit(False) for alias in self.names}
        )

    def apply(self, step: Step) -> None:
        """Apply one step. Missing columns raise an error; named columns of an unsupported type are logged and skipped."""
        alias_by_name = {name: alias for alias, name in self.names.items()}
        if missing := [name for name in step.columns if name not in alias_by_name]:
            raise ValueError(f"Missing required columns: {', '.join(missing)}")
        selected = [alias_by_name[name] for name in step.columns or alias_by_name]
        allowed_types = ACTIONS[step.action]
        compatible = [
            alias
            for alias in selected
            if allowed_types is None or self._types[alias] in allowed_types
        ]
        for alias in selected if step.columns else ():
            if alias not in compatible:
                log.warning(
                    "Column %s holds %s, so %s skips it",
                    self.names[alias],
                    self._types[alias],
                    step.action,
                )
        if compatible:
            getattr(self, f"_{step.action}")(compatible, step.option)

    def cleaned(self) -> DataFrame:
        """Return the current DataFrame with its original column names."""
        return self.rows.select(*self.names).toDF(*self.names.values())

    def report(self) -> DataFrame:
        """Return one row of summary statistics per remaining column."""

        def profile_column(alias: str) -> Column:
            value, kind = F.col(alias), self._types[alias]
            non_empty = F.nullif(value, F.lit("")) if kind == "text" else value
            numeric_value = (value if kind in NUMERIC_TYPES else F.lit(None)).cast(
                "double"
            )
            return F.struct(
                F.lit(self.names[alias]).alias("column_name"),
                F.lit(self.inferred[alias]).alias("inferred_type"),
                F.count("*").alias("row_count"),
                F.count_if(f"{alias}_filled").alias("filled_count"),
                F.count_if(non_empty.isNull()).alias("missing_count"),
                (
                    F.count_distinct(non_empty)
                    if kind == "text"
                    else F.lit(None).cast("long")
                ).alias("distinct_count"),
                F.min(numeric_value).alias("min_value"),
                F.avg(numeric_value).alias("mean_value"),
                F.max(numeric_value).alias("max_value"),
            )

        return self.rows.agg(
            F.array(*map(profile_column, self.names)).alias("columns")
        ).select(F.inline("columns"))

    def _keep(self, df: DataFrame, removal_reason: str) -> None:
        self.rows, metrics = materialize_with_metrics(df)
        log.info("Removed %d %s", self._count - metrics["rows"], removal_reason)
        release(self._stored)
        self._stored, self._count = self.rows, metrics["rows"]

    def _replace(
        self, aliases: list[str], kind: str, convert: Callable[[str], Column]
    ) -> None:
        self.rows = self.rows.withColumns({alias: convert(alias) for alias in aliases})
        self._types |= dict.fromkeys(aliases, kind)

    def _deduplicate(self, aliases: list[str], option: None) -> None:
        filled_flags = (
            F.min(f"{alias}_filled").alias(f"{alias}_filled") for alias in self.names
        )
        self._keep(self.rows.groupBy(*self.names).agg(*filled_flags), "duplicates")

    def _fill(self, aliases: list[str], strategy: str | None) -> None:
        # Skip columns without nulls to avoid casting integers to doubles.
        null_counts = self.rows.agg(
            *(F.count_if(F.isnull(alias)) for alias in aliases)
        ).first()
        aliases = [alias for alias, count in zip(aliases, null_counts) if count]
        flagged_df = self.rows.withColumns(
            {
                f"{alias}_filled": F.col(f"{alias}_filled") | F.isnull(alias)
                for alias in aliases
            }
        )
        self.rows = handle_missing(flagged_df, strategy or "mean", aliases)

    def _standardize_text(self, aliases: list[str], option: None) -> None:
        self._replace(aliases, "text", lambda alias: standardize(F.col(alias)))

    def _remove_outliers(self, aliases: list[str], rule: str | None) -> None:
        for alias in aliases:
            self._keep(
                remove_outliers(self.rows, alias, rule or "iqr"),
                f"outliers of {self.names[alias]}",
            )

    def _parse_dates(self, aliases: list[str], pattern: str | None) -> None:
        def parse_column(alias: str) -> Column:
            value = F.col(alias)
            return (
                value.cast("date")
                if self._types[alias] == "timestamp"
                else parse_date(value.cast("string"), pattern)
            )

        self._replace(aliases, "timestamp", parse_column)

    def _scale(self, aliases: list[str], method: str | None) -> None:
        self.rows = normalize(self.rows, method or "minmax", aliases, "zero")

    def _log(self, aliases: list[str], option: None) -> None:
        self._replace(aliases, "number", F.log1p)

    def _bin(self, aliases: list[str], num_bins: int | None) -> None:
        stats = compute_column_stats(self.rows, aliases)
        self._replace(
            aliases,
            "integer",
            lambda alias: equal_width_bin(
                F.col(alias), stats[alias], int(num_bins or 5)
            ),
        )

    def _drop(self, aliases: list[str], option: None) -> None:
        self.names = {
            alias: name for alias, name in self.names.items() if alias not in aliases
        }
        self.rows = self.rows.drop(*aliases)


def _infer_type(text: Column) -> Column:
    def matches_type(spark_type: str, pattern: str) -> Column:
        value = text.try_cast(spark_type)
        is_valid = is_finite(value) if spark_type == "double" else value.isNotNull()
        return is_true(
            F.bool_and(F.when(text.isNotNull(), text.rlike(pattern) & is_valid))
        )

    return F.coalesce(
        *(F.when(matches_type(*type_spec), name) for name, type_spec in TYPES.items()),
        F.lit("text"),
    )
