"""Numeric, date and boolean column helpers shared across operators."""

import math
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat scores equal to nine decimal places as ties, so floating-point summation order cannot change a ranking.
TIE_SCALE = 1e9
# Upper bound on the difference between two tied scores.
TIE_TOLERANCE = 2 / TIE_SCALE

_RFC_3339 = r"\A\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|(?<=59:)60)(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def tie_key(score: Column) -> Column:
    """Quantize ``score`` to units of 1e-9 for sorting. Much cheaper than ``round``, which converts to decimal."""
    return F.rint(score * TIE_SCALE) + 0.0


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def snap_to_zero(value: Column) -> Column:
    """Replace magnitudes below 1e-9 with 0 to remove floating-point cancellation error."""
    return F.when(F.abs(value) < 1 / TIE_SCALE, 0.0).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean from the exact sum, since ``avg`` rounds the mean of decimals to a few places."""
    return safe_divide(F.sum(value), F.count(value))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def moment(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, regardless of the session or system time zone."""
    utc = dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or with ``pattern`` if given. Returns null if invalid."""
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer. Returns null if invalid."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def is_date_time(text: Column) -> Column:
    """Check that ``text`` is a valid RFC 3339 timestamp with a time zone."""
    return is_true(
        text.rlike(_RFC_3339)
        & parse_date(F.substring(text, 1, len("yyyy-MM-dd"))).isNotNull()
    )
