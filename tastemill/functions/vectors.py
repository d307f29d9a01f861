"""Vector arithmetic on fixed-length ``array<double>`` columns, and conversion to and from NumPy.

Sums are unrolled so that they stay within whole-stage code generation; higher-order array functions would be
interpreted. Vectors are therefore passed by column name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.scalars import is_finite


def sum_over_elements(template: str, size: int) -> Column:
    """Sum the SQL expression ``template`` over all element indices ``{i}``."""
    terms = [template.format(i=i) for i in range(size)]
    # Parenthesize terms in groups to keep the expression tree shallow for long vectors.
    return F.expr(
        " + ".join(
            f"({' + '.join(terms[start : start + 10])})" for start in range(0, size, 10)
        )
    )


def elementwise(template: str, size: int) -> Column:
    """Build a vector whose element ``i`` is the SQL expression ``template``, e.g. ``"avg(features[{i}])"``."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vector columns."""
    return sum_over_elements(f"{left}[{{i}}] * {right}[{{i}}]", size)


def squared_distance(left: str, right: str, size: int) -> Column:
    """Return the squared Euclidean distance between two vector columns."""
    diff = f"({left}[{{i}}] - {right}[{{i}}])"
    return sum_over_elements(f"{diff} * {diff}", size)


def cosine(left: str, right: str, size: int) -> Column:
    """Return the cosine similarity of two vector columns, or null if either is a zero vector."""
    return F.try_divide(
        dot(left, right, size),
        F.sqrt(dot(left, left, size)) * F.sqrt(dot(right, right, size)),
    )


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check that ``vector`` has exactly ``size`` elements, all finite. Never returns null."""
    return vector.isNotNull() & (F.size(vector) == size) & F.forall(vector, is_finite)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom value, uniform on the open interval (0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def hash_normal_vector(*keys: Column | str, size: int, deviation: float) -> Column:
    """Generate ``size`` zero-mean normal samples deterministically from ``keys`` (Box-Muller transform)."""

    def sample_normal(index: Column) -> Column:
        radius = F.sqrt(-2 * F.log(hash_uniform(*keys, index)))
        return deviation * radius * F.cos(2 * F.pi() * hash_uniform(*keys, -index))

    return F.transform(F.sequence(F.lit(1), F.lit(size)), sample_normal)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray, dtype: type = np.float64) -> pa.Array:
    """Convert matrix rows to an Arrow list column with elements of ``dtype`` (double by default)."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype=dtype).ravel()
    )
