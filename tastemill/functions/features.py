"""Row-level feature engineering expressions."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.scalars import safe_divide


def min_max_scale(value: Column, lower: float, upper: float) -> Column:
    """Scale ``value`` so that ``lower`` maps to 0 and ``upper`` to 1, without clipping.

    Positive infinity maps to 1 and negative infinity to 0. NaN and null are preserved. Equal bounds yield 0.
    """
    if not lower <= upper:
        raise ValueError(
            f"Invalid range: the lower bound {lower} is above the upper bound {upper}"
        )
    x = value.cast("double")
    when_missing = F.when(x.isNull() | F.isnan(x), x)
    if lower == upper:
        return when_missing.otherwise(0.0)
    # Halving is exact and prevents the differences from overflowing for bounds near the largest double.
    scaled = (x / 2 - lower / 2) / (upper / 2 - lower / 2)
    return (
        when_missing.when(x == math.inf, 1.0)
        .when(x == -math.inf, 0.0)
        .otherwise(scaled)
    )


def one_hot(name: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column as ``<name>_<category>`` columns. Null and unknown values encode as all zeros."""
    return {
        f"{name}_{category}": F.col(name).eqNullSafe(category).cast("int")
        for category in categories
    }


def above(value: Column, threshold: float) -> Column:
    """Binarize ``value``: 1 if strictly above ``threshold``, otherwise 0. Nulls are preserved."""
    return (value > threshold).cast("int")


def polynomial_features(
    features: Mapping[str, Column], degree: int
) -> dict[str, Column]:
    """Return a ``<name>_poly_<d>`` column for each feature and each power from 1 to ``degree``."""
    return {
        f"{name}_poly_{power}": F.pow(value, power)
        for name, value in features.items()
        for power in range(1, degree + 1)
    }


def pairwise_interactions(features: Mapping[str, Column]) -> dict[str, Column]:
    """Return an interaction term ``<a>_x_<b>`` for each pair of features, in input order."""
    return {
        f"{a}_x_{b}": features[a] * features[b] for a, b in combinations(features, 2)
    }


def product_power(left: Column, right: Column, degree: int) -> Column:
    """Return the product of two features raised to the power ``degree``."""
    return F.pow(left * right, degree)


def multiply_non_null(*features: Column) -> Column:
    """Return the product of the non-null features, or 1 if all are null."""
    return reduce(
        operator.mul, (F.coalesce(feature, F.lit(1.0)) for feature in features)
    )


def cross_categories(left: Column, right: Column) -> Column:
    """Build a feature cross by joining two categories with an underscore. Returns null if either is null."""
    return F.concat(left, F.lit("_"), right)


def multiply_by_category_length(value: Column, category: Column) -> Column:
    """Multiply ``value`` by the string length of ``category``."""
    return value * F.length(category)


def discount_percentage(original_price: Column, paid_price: Column) -> Column:
    """Return the discount as a percentage of the original price, or null if that price is 0."""
    return safe_divide(100 * (original_price - paid_price), original_price) + 0.0


def extract_time_parts(ts: Column) -> dict[str, Column]:
    """Extract the hour of day, day of week (Sunday is 1) and day of month from a timestamp."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "day_of_month": F.dayofmonth(ts),
    }


def get_last_value_for_key(
    entries: Column, key_field: str, key: Column | str, value_field: str
) -> Column:
    """Return the value of the last entry matching ``key`` in an array of key-value structs."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry[key_field] == key), F.lit(-1)
    )[value_field]
