"""Preprocess raw data for training: cleaning, normalization and splitting."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import exact_mean, parse_date
from tastemill.functions.text import standardize
from tastemill.operators.cleaning import (
    drop_columns,
    fill_numeric_nulls,
    flag_outliers,
    handle_missing,
    remove_outliers,
)
from tastemill.operators.cleaning_steps import CleaningState, Step
from tastemill.operators.relational import require_columns, union_all
from tastemill.operators.scaling import (
    Scaler,
    equal_width_bin,
    resolve_scaling_method,
    normalize,
    get_existing_columns,
    compute_column_stats,
)
from tastemill.operators.splitting import DEFAULT_SEED, part, split_rows
from tastemill.runtime import gather
from tastemill.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    read_csv,
    write_csv,
    write_parquet,
)
from tastemill.sources.storage import (
    exists,
    materialize,
    materialize_with_metrics,
    require_disjoint_paths,
)
from tastemill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def clean_listings(
    spark: SparkSession,
    source: str,
    output: str,
    drop: Sequence[str] = ("import_note",),
    age_bins: int = 5,
    multi_line: bool | None = None,
) -> DataFrame | None:
    """Write a cleaned listings CSV: deduplicate, impute, drop price outliers, normalize dates and text, scale and bin.

    If the source is missing, logs an error and returns None without writing output.
    """
    if not exists(spark, source):
        log.error("There is nothing to clean at %s", source)
        return None
    require_disjoint_paths(spark, source, output)
    raw = read_csv(spark, source, SCHEMAS["item_feed"], multi_line=multi_line)
    require_columns(raw, drop)
    means = {name: exact_mean(name) for name in ("price", "units_sold", "age_days")}
    deduplicated, metrics = materialize_with_metrics(
        raw.groupBy(*raw.columns).count(), read=F.sum("count"), **means
    )
    imputed = fill_numeric_nulls(
        drop_columns(deduplicated, [*drop, "count"]),
        {name: metrics[name] for name in means},
    )
    inliers = remove_outliers(imputed, "price")
    observation = Observation()
    column_stats = compute_column_stats(
        inliers.observe(observation, F.count("*").alias("rows")), ["price", "age_days"]
    )
    duplicate_count = (metrics["read"] or 0) - metrics["rows"]
    outlier_count = metrics["rows"] - observation.get["rows"]
    log.info("Removed %d duplicates and %d outliers", duplicate_count, outlier_count)

    column_exprs = {
        "listed_on": parse_date(F.col("listed_on")),
        "description": standardize(F.col("description")),
        "price_scaled": Scaler.of(column_stats["price"], "minmax").apply(
            F.col("price"), "zero"
        ),
        "sales_log": F.log1p("units_sold"),
        "age_bin": equal_width_bin(
            F.col("age_days"), column_stats["age_days"], age_bins
        ),
    }
    return write_csv(inliers.withColumns(column_exprs), output)


def clean_csv(
    spark: SparkSession,
    source: str,
    output: str,
    steps: Sequence[Step],
    multi_line: bool | None = None,
) -> DataFrame | None:
    """Apply cleaning ``steps`` to CSV files with any header, after inferring column types from all rows.

    Returns a report with one row per column. If the source is missing, logs an error, writes nothing and returns None.
    """
    if not exists(spark, source):
        log.error("There is nothing to clean at %s", source)
        return None
    require_disjoint_paths(spark, source, output)
    state = CleaningState(
        read_csv(spark, source, multi_line=multi_line, infer_types=False)
    )
    for step in steps:
        state.apply(step)
    write_csv(state.cleaned(), output)
    return state.report()


def normalize_features(
    frame: DataFrame, method: str, strategy: str, columns: Sequence[str]
) -> DataFrame:
    """Handle missing values in ``columns`` using ``strategy``, then normalize the columns using ``method``."""
    method = resolve_scaling_method(method)
    columns = get_existing_columns(frame, columns)
    return normalize(handle_missing(frame, strategy, columns), method, columns)


def separate_outliers(frame: DataFrame, column: str, output: str) -> DataFrame:
    """Write all rows partitioned by IQR and z-score outlier flags, so either rule's inliers can be read separately.

    Returns the rows flagged as outliers by at least one rule.
    """
    flagged = write_parquet(
        flag_outliers(frame, column), output, ["iqr_outlier", "z_outlier"]
    )
    return flagged.where(F.col("z_outlier") | F.col("iqr_outlier"))


def split_dataset(
    spark: SparkSession,
    source: str,
    schema: str,
    train_output: str,
    validation_output: str,
    test_output: str,
    train_ratio: float = 0.7,
    validation_ratio: float = 0.2,
    seed: int = DEFAULT_SEED,
    delimiter: str = ",",
    output_format: str = "parquet",
    multi_line: bool | None = None,
) -> DataFrame:
    """Randomly split a CSV into new train, validation and test directories. Returns all rows with ``split_name``."""
    outputs = {
        "train": train_output,
        "validation": validation_output,
        "test": test_output,
    }
    require_disjoint_paths(spark, source, *outputs.values())
    if existing_paths := [path for path in outputs.values() if exists(spark, path)]:
        raise FileExistsError(f"Outputs exist already: {existing_paths}")
    df = read_csv(spark, source, schema, delimiter=delimiter, multi_line=multi_line)
    df = materialize(
        split_rows(
            df, {"train": train_ratio, "validation": validation_ratio}, "test", seed
        )
    )

    def write_split(name: str) -> DataFrame:
        part(df, name).drop("split_name").write.save(
            outputs[name], output_format, header=True, **CSV_WRITE_OPTIONS
        )
        csv_options = (
            {"header": True, "multiLine": True, **CSV_READ_OPTIONS}
            if output_format == "csv"
            else {}
        )
        saved_split = spark.read.load(
            outputs[name], output_format, schema, **csv_options
        )
        return saved_split.withColumn("split_name", F.lit(name))

    return union_all(gather(spark, *(partial(write_split, name) for name in outputs)))
