"""Features for daily time series.

Series are sparse, with one ``key, day, value`` row for each day that has a value. A series spans its first to
its last observed day, and missing days count as 0. Since rows are already aggregated by day, the size of a
window partition is bounded by the date range, regardless of event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.scalars import safe_divide, snap_to_zero


def compute_daily_revenue(purchases: DataFrame) -> DataFrame:
    """Sum completed purchase amounts per item and day."""
    by_item_day = purchases.where(F.col("status") == "completed").groupBy(
        "item_id", F.col("transaction_date").cast("date").alias("day")
    )
    return by_item_day.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("value"))


def fill_missing_days(series: DataFrame, key: str) -> DataFrame:
    """Fill missing days in each series with 0 and add a zero-based day index ``t``."""
    day_window = Window.partitionBy(key).orderBy("day")
    date_ranges = series.withColumns(
        {
            "start": F.first("day").over(day_window),
            "until": F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
        }
    )
    exploded_df = date_ranges.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
    )
    return exploded_df.select(
        key,
        F.date_add("day", "gap").alias("day"),
        (F.datediff("day", "start") + F.col("gap")).alias("t"),
        F.when(F.col("gap") == 0, F.col("value")).otherwise(0).alias("value"),
    )


def _trailing_mean(key: str, days: int):
    trailing_window = Window.partitionBy(key).orderBy("t").rowsBetween(-days, -1)
    return F.when(
        F.col("t") >= days,
        safe_divide(F.sum("value").over(trailing_window), F.lit(days)),
    )


def build_lag_features(
    series: DataFrame, key: str, lag: int, window: int, threshold: float
) -> DataFrame:
    """Fill gaps, then add the value ``lag`` days ago, the mean of the previous ``window`` days, and an anomaly flag."""
    return fill_missing_days(series, key).withColumns(
        {
            f"lag_{lag}": F.lag("value", lag).over(
                Window.partitionBy(key).orderBy("t")
            ),
            f"rolling_mean_{window}": _trailing_mean(key, window),
            "is_anomaly": F.col("value") > threshold,
        }
    )


def compute_seasonal_means(series: DataFrame, key: str, period: int) -> DataFrame:
    """Compute the mean of each complete ``period``-day interval, reported on the first day of the next one."""
    period_offset = F.col("t") % period
    by_period = fill_missing_days(series, key).groupBy(
        key, (F.col("t") - period_offset).alias("t")
    )
    means = by_period.agg(
        F.min("day").alias("day"),
        safe_divide(F.sum("value"), F.lit(period)).alias("period_mean"),
    )
    prev_mean = F.lag("period_mean").over(Window.partitionBy(key).orderBy("t"))
    return means.withColumn("period_mean", prev_mean).where(F.col("t") > 0)


def compute_trend(series: DataFrame, key: str) -> DataFrame:
    """Compute the day count, mean and least-squares slope of each series.

    Missing days contribute 0 to the sums, so no gap filling is needed.
    """
    day = F.unix_date("day")
    day_count = F.max(day) - F.min(day) + 1
    # The slope is sum(value * (day - midpoint)) divided by the days' sum of squared deviations, (n^3 - n) / 12.
    twice_moment = 2 * F.sum(F.col("value") * day) - F.sum("value") * (
        F.min(day) + F.max(day)
    )
    return series.groupBy(key).agg(
        day_count.alias("day_count"),
        safe_divide(F.sum("value"), day_count).alias("mean"),
        snap_to_zero(
            safe_divide(6 * twice_moment, F.pow(day_count, 3) - day_count)
        ).alias("slope"),
    )
