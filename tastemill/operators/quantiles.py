"""Exact quantiles for columns of any size, without a global sort or collecting all values in one task.

A sketch estimates lower and upper bounds for each quantile. A second pass counts the values below, between and
above those bounds and collects the few in between. If there are too many to collect, the search recurses on that
interval, which is over a thousand times smaller. The sketch only narrows the search; the counts make it exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
MAX_LISTED_VALUES = 20_000


class _Bucket(NamedTuple):
    """The bounds and row count of a contiguous range of sorted values."""

    low: float
    high: float
    length: int


@dataclass(frozen=True)
class Distribution:
    """A histogram of a column's non-null values, with finer buckets around the requested quantiles."""

    values: DataFrame
    runs: list[_Bucket]

    @property
    def count(self) -> int:
        return sum(bucket.length for bucket in self.runs)

    def value_at(self, position: int) -> float:
        """Return the value at a one-based position in ascending order."""
        for bucket in self.runs:
            if position > bucket.length:
                position -= bucket.length
            elif position == 1 or bucket.low == bucket.high:
                return bucket.low
            elif position == bucket.length:
                return bucket.high
            else:
                bucket_df = self.values.where(
                    F.col("value").between(bucket.low, bucket.high)
                )
                return compute_distributions(
                    bucket_df, ["value"], [position / bucket.length]
                )["value"].value_at(position)
        raise IndexError("The position lies beyond the last value")

    def element(self, probability: float) -> float | None:
        """Return the nearest-rank quantile, at position ``ceil(count * probability)``, or None if empty."""
        return (
            self.value_at(max(1, math.ceil(self.count * probability)))
            if self.runs
            else None
        )

    def interpolated(self, probability: float) -> float | None:
        """Return the quantile interpolated linearly between the two nearest values, or None if empty."""
        if not self.runs:
            return None
        lower_index, weight = divmod((self.count - 1) * probability, 1)
        low = self.value_at(int(lower_index) + 1)
        return (
            low + weight * (self.value_at(int(lower_index) + 2) - low)
            if weight
            else low
        )


def compute_distributions(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Build histograms of ``columns`` in two passes for exact quantiles at ``probabilities``, ignoring null and NaN."""
    values = [F.nanvl(F.col(column).cast("double"), F.lit(None)) for column in columns]
    margin = 2 / SKETCH_ACCURACY
    probability_bounds = [
        min(1.0, max(0.0, p + offset))
        for p in probabilities
        for offset in (-margin, margin)
    ]
    sketches = df.agg(
        *(
            F.struct(
                F.count(value),
                F.percentile_approx(value, probability_bounds, SKETCH_ACCURACY),
            )
            for value in values
        )
    ).first()

    # Allowing for sketch error, at most 3 * margin of all values lie between a quantile's estimated bounds.
    bucket_exprs = [
        _assign_bucket(
            value, boundaries or [], listed=3 * margin * count <= MAX_LISTED_VALUES
        )
        for value, (count, boundaries) in zip(values, sketches)
    ]
    bucket_rows = (
        df.select(F.posexplode(F.array(*bucket_exprs)))
        .where(F.col("col.value").isNotNull())
        .groupBy("pos", "col.stretch", "col.listed")
        .agg(
            F.struct(F.min("col.value"), F.max("col.value"), F.count("*")).alias("run")
        )
        .collect()
    )
    return {
        column: Distribution(
            df.select(value.alias("value")),
            sorted(_Bucket(*row.run) for row in bucket_rows if row.pos == i),
        )
        for i, (column, value) in enumerate(zip(columns, values))
    }


def _assign_bucket(value: Column, boundaries: list[float], listed: bool) -> Column:
    """Assign ``value`` to a bucket, with one bucket per boundary and one per interval between boundaries.

    If ``listed`` is true, each distinct value within a quantile's bounds also gets its own bucket.
    """
    bucket_id = F.lit(0)
    is_near_quantile = F.lit(False)
    for boundary in set(boundaries):
        bucket_id += F.when(value > boundary, 2).when(value == boundary, 1).otherwise(0)
    if listed:
        for low, high in zip(boundaries[::2], boundaries[1::2]):
            is_near_quantile |= value.between(low, high)
    return F.struct(
        value.alias("value"),
        bucket_id.alias("stretch"),
        F.when(is_near_quantile, value).alias("listed"),
    )
