"""Linear transforms of vectors, fitted in a single scan: PCA and ridge regression.

Both need only the mean and the scatter matrix of their input, whose size does not depend on the row
count. Tasks aggregate these statistics, and the resulting small system is solved in closed form.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfrank.blocks import Block, to_list_array, read_blocks, to_matrix
from shelfrank.defaults import DIMENSION
from shelfrank.operators.packing import filter_by_dimension
from shelfrank.operators.pooling import sum_matrices
from shelfrank.sources import filesystem


@dataclass(frozen=True)
class LinearMap:
    """The affine transform ``(vector - centre) @ weights + offset``."""

    centre: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @property
    def inputs(self) -> int:
        return self.weights.shape[0]

    @property
    def outputs(self) -> int:
        return self.weights.shape[1]

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Transform each row with a separate matrix product, so that equal rows give bit-identical results."""
        return (
            np.matmul((matrix - self.centre)[:, None, :], self.weights)[:, 0, :]
            + self.offset
        )

    def of(self, vector: Column) -> Column:
        """Transform a vector column into an array of doubles, or null for an invalid vector."""

        @arrow_udf("array<double>")
        def linear_map(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = to_matrix(vectors, self.inputs)
            return to_list_array(self.apply(matrix), is_valid)

        return linear_map(vector)

    def save(self, spark: SparkSession, path: str) -> None:
        params = {name: values.tolist() for name, values in vars(self).items()}
        filesystem.write_json(spark, f"{path}/linear_map.json", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearMap":
        params = filesystem.read_json(spark, f"{path}/linear_map.json")
        if params is None:
            raise FileNotFoundError(f"No linear map at {path}")
        return cls(**{name: np.array(values) for name, values in params.items()})


def fit_principal_directions(
    vectors: DataFrame, num_components: int, dimension: int = DIMENSION
) -> LinearMap:
    """Fit an orthonormal projection onto the top ``num_components`` principal components of the valid vectors."""
    if not 0 < num_components <= dimension:
        raise ValueError(f"Cannot keep {num_components} of {dimension} directions")
    mean, scatter = _compute_mean_and_scatter(
        vectors.select("embedding"), dimension, lambda block: [], 0
    )
    components = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_components]
    return LinearMap(mean, np.ascontiguousarray(components), np.zeros(num_components))


def fit_whitening(
    vectors: DataFrame, penalty: float, dimension: int = DIMENSION
) -> LinearMap:
    """Fit a transform that centres vectors and multiplies them by the inverse of the regularized scatter matrix.

    This step is common to all ridge regressions on these vectors.
    """
    mean, scatter = _compute_mean_and_scatter(
        vectors.select("embedding"), dimension, lambda block: [], 0
    )
    return LinearMap(
        mean, np.linalg.inv(scatter + penalty * np.eye(dimension)), np.zeros(dimension)
    )


def fit_ridge(
    train_df: DataFrame,
    get_targets: Callable[[Block], np.ndarray],
    num_outputs: int,
    penalty: float,
    dimension: int = DIMENSION,
) -> LinearMap:
    """Fit a ridge regression of ``get_targets(block)`` on ``embedding``, with an L2 ``penalty`` on the weights."""
    mean, scatter = _compute_mean_and_scatter(
        train_df, dimension, lambda block: [get_targets(block)], num_outputs
    )
    regularized_scatter = scatter[:dimension, :dimension] + penalty * np.eye(dimension)
    weights = np.linalg.solve(regularized_scatter, scatter[:dimension, dimension:])
    return LinearMap(mean[:dimension], weights, mean[dimension:])


def _compute_mean_and_scatter(
    df: DataFrame,
    dimension: int,
    get_extra_columns: Callable[[Block], list[np.ndarray]],
    num_extra: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and centred scatter matrix of the valid vectors, with ``num_extra`` values appended to each."""

    def compute_partial_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for block in read_blocks(batches, dimension):
            augmented = np.column_stack(
                [block.matrix, *get_extra_columns(block), np.ones(len(block))]
            )
            yield augmented.T @ augmented

    width = dimension + num_extra + 1
    gram = sum_matrices(
        filter_by_dimension(df, dimension), compute_partial_grams, (width, width)
    )
    count, sums = gram[-1, -1], gram[-1, :-1]
    mean = sums / max(count, 1)
    return mean, gram[:-1, :-1] - np.outer(sums, mean)
