"""k-means over a vector table (Lloyd's algorithm), with deterministic initialization and tie-breaking.

Each iteration is one scan: tasks assign their vectors and sum them per cell. The vectors are never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType

from shelfrank.blocks import (
    Block,
    concat_blocks,
    to_list_array,
    to_binary_array,
    paired_squared_distances,
    indices_by_group,
    read_blocks,
    squared_norms,
    to_block,
)
from shelfrank.defaults import DIMENSION
from shelfrank.operators.pooling import sum_matrices
from shelfrank.schemas import concat_schemas, struct_of
from shelfrank.tasks import map_batches

_PAIRS_PER_MATMUL = 2**20
_ROWS_PER_MATMUL = 512


def first_distinct_vectors(
    vectors: DataFrame, sort_key: Column, count: int, dimension: int = DIMENSION
) -> np.ndarray:
    """Return the first ``count`` distinct valid vectors by the integer ``sort_key``, or all if there are fewer."""

    def take_first_distinct(block: Block) -> Block:
        seen: dict[bytes, int] = {}
        for position in np.argsort(block.column("place")):
            seen.setdefault(block.matrix[position].tobytes(), position)
            if len(seen) == count:
                break
        return block.take(np.array(list(seen.values())))

    def select_partition_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates: list[Block] = []
        for block in read_blocks(batches, dimension):
            # Adding zero normalizes -0.0 to 0.0, so that equal vectors have equal bytes.
            candidates = [
                take_first_distinct(
                    concat_blocks([*candidates, Block(block.rows, block.matrix + 0)])
                )
            ]
        for block in candidates:
            yield from block.with_columns(embedding=to_binary_array(block.matrix))

    keyed_vectors = vectors.select(sort_key.cast("long").alias("place"), "embedding")
    per_partition = map_batches(
        keyed_vectors, select_partition_candidates, "place long, embedding binary"
    )
    selected = (
        per_partition.groupBy("embedding")
        .agg(F.min("place").alias("place"))
        .orderBy("place")
        .limit(count)
    )
    return to_block(selected.toArrow(), dimension).matrix.astype(np.float64)


def refine_centres(
    vectors: DataFrame, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Update each centroid to the mean of its assigned vectors, up to ``iterations`` times.

    Centroids of empty cells are unchanged. Every iteration scans ``vectors``, so it should be materialized.
    """
    for _ in range(iterations if len(centroids) else 0):
        updated = _cell_means(vectors, centroids)
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the valid vectors, packed, with the ``cell`` of their nearest centroid and their ``distance`` to it."""
    dimension = centroids.shape[1]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimension):
            cells = nearest_centres(block.matrix, centroids)
            distances = paired_squared_distances(
                block.matrix, np.arange(len(block)), centroids, cells
            )
            yield from block.with_columns(
                embedding=to_binary_array(block.matrix), cell=cells, distance=distances
            )

    added_fields = struct_of(
        embedding=BinaryType(), cell=IntegerType(), distance=DoubleType()
    )
    return map_batches(
        vectors, assign, concat_schemas(vectors.drop("embedding").schema, added_fields)
    )


def centres_table(
    spark: SparkSession, centroids: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame with each ``cell`` id, any extra ``columns``, and the cell's centroid as ``embedding``."""
    cells = np.arange(len(centroids), dtype=np.int32)
    table = pa.table({"cell": cells, **columns, "embedding": to_list_array(centroids)})
    return spark.createDataFrame(table).coalesce(1)


def nearest_centres(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    sq_norms = squared_norms(centroids)
    scaled_centroids = -2 * centroids.T
    step = min(_ROWS_PER_MATMUL, max(1, _PAIRS_PER_MATMUL // len(centroids)))
    chunks = (
        matrix[start : start + step] @ scaled_centroids + sq_norms
        for start in range(0, len(matrix), step)
    )
    return np.concatenate([scores.argmin(axis=1) for scores in chunks]).astype(np.int32)


def _cell_means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    num_cells, dimension = centroids.shape

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        totals = np.zeros((num_cells, dimension + 1))
        for block in read_blocks(batches, dimension):
            for cell, row_indices in indices_by_group(
                nearest_centres(block.matrix, centroids)
            ).items():
                totals[cell, :-1] += block.matrix[row_indices].sum(
                    axis=0, dtype=np.float64
                )
                totals[cell, -1] += len(row_indices)
        yield totals

    totals = sum_matrices(
        vectors.select("embedding"), aggregate_partition, (num_cells, dimension + 1)
    )
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums / np.maximum(counts, 1), centroids).astype(
        centroids.dtype
    )
