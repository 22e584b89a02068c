"""Column expressions for vector validation, norms and distances."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    lit,
    sqrt,
)

from shelfrank.blocks import to_list_array, squared_norms, to_matrix, normalize_rows
from shelfrank.defaults import DIMENSION
from shelfrank.tasks import map_column


def has_dimension(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check whether a vector is non-null and has ``dimension`` elements."""
    return array_size(vector).eqNullSafe(dimension)


def is_valid_vector(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check whether a vector has exactly ``dimension`` finite values. Never returns null.

    Unlike ``forall``, the functions used here support codegen. Spark orders NaN above infinity, and
    ``array_contains`` returns null instead of false when the array contains a null.
    """
    infinity = lit(float("inf")).cast("float")
    no_null_or_minus_infinity = array_contains(vector, -infinity).eqNullSafe(False)
    return (
        has_dimension(vector, dimension)
        & no_null_or_minus_infinity
        & (array_max(vector) < infinity)
    )


def l2_norm(vector: Column) -> Column:
    """Compute a vector's L2 norm, accumulating in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def squared_distance(left: Column, right: Column, dimension: int = DIMENSION) -> Column:
    """Compute the squared Euclidean distance between two array or packed vectors. Returns null if either is invalid."""

    @arrow_udf("double")
    def distance(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        left_valid, left_matrix = to_matrix(left_vectors, dimension)
        right_valid, right_matrix = to_matrix(right_vectors, dimension)
        both_valid = left_valid & right_valid
        diffs = np.subtract(
            left_matrix[both_valid[left_valid]],
            right_matrix[both_valid[right_valid]],
            dtype=np.float64,
        )
        return _scatter_with_nulls(squared_norms(diffs), both_valid)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on the result.
    return distance.asNondeterministic()(left, right)


def normalized(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return a struct of a vector's L2 norm (``norm``) and its float32 unit vector (``embedding``).

    A zero vector stays zero. Both fields are null for an invalid vector.
    """

    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            valid_mask, matrix = to_matrix(vectors, dimension)
            fields = [
                _scatter_with_nulls(np.sqrt(squared_norms(matrix)), valid_mask),
                to_list_array(normalize_rows(matrix), valid_mask),
            ]
            yield pa.StructArray.from_arrays(fields, ["norm", "embedding"])

    return map_column(vector, normalize, "norm double, embedding array<float>")


def _scatter_with_nulls(values: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    column = np.zeros(len(valid_mask))
    column[valid_mask] = values
    return pa.array(column, mask=~valid_mask)
