"""Exact search for large query sets that prunes cells which cannot contain a hit.

The first pass probes each query's nearest cells to get an upper bound on the distance of its k-th hit. The
second pass probes only the remaining cells within that distance. The lower bound on a cell's distance is the
gap along the line from the query's nearest centroid to that cell's centroid (Ramaswamy and Rose, 2011).

The speedup depends on how clustered the vectors are. The result is always exact.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.blocks import (
    iter_cache_slices,
    indices_by_group,
    read_blocks,
    squared_norms,
    to_matrix,
)
from shelfrank.defaults import DIMENSION, NEIGHBORS
from shelfrank.execution import materialize, materialize_with_count, spread
from shelfrank.operators.joins import join_on_id
from shelfrank.search.layout import CellLayout, choose_num_cells
from shelfrank.search.neighbors import merge_hits, nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.tasks import map_batches

# Building the cell layout and searching twice cost about as much as a brute-force scan for this many queries.
MIN_QUERIES = 12_000
MIN_VECTORS = 200_000
_MAX_CELLS = (
    512  # caps the size of the margin matrix, which has one entry per pair of cells
)
_FIRST_PROBES = 4
_ROUNDING_ALLOWANCE = 1e-9


class ExactSearch:
    """Exact search over ``vectors``. The cell layout is built once, on the first search large enough to need it."""

    def __init__(self, vectors: DataFrame, dimension: int = DIMENSION):
        self.vectors, self.dimension = vectors, dimension

    def nearest(
        self, queries: DataFrame, k: int = NEIGHBORS, query_count: int = 0
    ) -> DataFrame:
        """Search about ``query_count`` queries, using :meth:`pruned` for large inputs and a full scan otherwise."""
        if query_count >= MIN_QUERIES and self._count >= MIN_VECTORS:
            return self.pruned(queries, k)
        return nearest_neighbors(
            queries,
            self.vectors,
            SearchSpec(k=k, dimension=self.dimension),
            query_count=query_count,
        )

    def pruned(self, queries: DataFrame, k: int = NEIGHBORS) -> DataFrame:
        """Return the same hits as :func:`nearest_neighbors`, using two passes that each probe a subset of cells."""
        search, (layout, members, margins) = (
            SearchSpec(k=k, dimension=self.dimension),
            self._cells,
        )
        routed, count = materialize_with_count(
            layout.route(spread(materialize(queries)), _FIRST_PROBES)
        )
        initial_hits = materialize(
            nearest_neighbors(routed, members, search, query_count=count)
        )

        radii = initial_hits.filter(col("rank") == k).select(
            "query_id", col("distance").alias("_radius")
        )
        bounded = join_on_id(routed.drop("zones"), radii, "query_id", "left").fillna(
            {"_radius": float("inf")}
        )
        rerouted = layout.with_zones(_route_within_radius(bounded, layout, margins))
        return merge_hits(
            initial_hits,
            nearest_neighbors(rerouted, members, search, query_count=count),
            k,
        )

    @cached_property
    def _count(self) -> int:
        return self.vectors.count()

    @cached_property
    def _cells(self) -> tuple[CellLayout, DataFrame, np.ndarray]:
        num_cells = min(_MAX_CELLS, choose_num_cells(self._count))
        layout = CellLayout.train(
            self.vectors, self._count, "review_id", self.dimension, num_cells
        )
        members = materialize(
            layout.place(self.vectors)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell")
        )
        return layout, members, _compute_cell_margins(members, layout)


def _centroid_scores(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to every centroid, minus the row's squared norm."""
    return squared_norms(centroids) - 2 * matrix.astype(np.float64) @ centroids.T


def _compute_cell_margins(members: DataFrame, layout: CellLayout) -> np.ndarray:
    """Return a matrix where ``[other, cell]`` is the minimum ``score[other] - score[cell]`` of the cell's members."""
    centroids = layout.centres.astype(np.float64)
    num_cells, dimension = centroids.shape

    def compute_block_margins(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimension, rows=1):
            scores = _centroid_scores(block.matrix, centroids)
            for cell, rows in indices_by_group(block.column("cell")).items():
                min_margins = (scores[rows] - scores[rows, cell][:, None]).min(axis=0)
                yield pa.record_batch(
                    {
                        "entry": np.arange(num_cells) * num_cells + cell,
                        "margin": min_margins,
                    }
                )

    partials = map_batches(
        members.select("cell", "embedding"),
        compute_block_margins,
        "entry bigint, margin double",
    )
    table = partials.groupBy("entry").agg(F.min("margin").alias("margin")).toArrow()
    margins = np.full(num_cells * num_cells, np.inf)
    margins[table["entry"].to_numpy()] = table["margin"].to_numpy()
    return margins.reshape(num_cells, num_cells)


def _route_within_radius(
    queries: DataFrame, layout: CellLayout, margins: np.ndarray
) -> DataFrame:
    """Replace each query's probed ``cells`` with the unprobed cells that may have a member within its ``_radius``.

    The score difference between two centroids is Lipschitz continuous, with a constant of twice the distance
    between them. A member whose score difference is far from the query's must therefore be far from the query.
    """
    centroids = layout.centres.astype(np.float64)
    sq_norms = squared_norms(centroids)
    slopes = 2 * np.sqrt(
        _centroid_scores(centroids, centroids)
        + sq_norms[:, None]
        + _ROUNDING_ALLOWANCE * sq_norms.max()
    )

    def reroute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_cache_slices(len(batch))
        ):
            matrix = to_matrix(chunk["embedding"], centroids.shape[1])[1]
            radius = chunk["_radius"].to_numpy()
            scores = _centroid_scores(matrix, centroids)
            nearest_cell = scores.argmin(axis=1)
            gap = margins[nearest_cell] + scores - scores.min(axis=1, keepdims=True)
            tolerance = _ROUNDING_ALLOWANCE * (
                squared_norms(matrix) + radius + sq_norms.max()
            )
            skip_mask = (
                gap
                > slopes[nearest_cell] * np.sqrt(radius)[:, None] + tolerance[:, None]
            )
            np.put_along_axis(
                skip_mask,
                chunk["cells"].flatten().to_numpy().reshape(len(chunk), -1),
                True,
                axis=1,
            )
            cells = pa.array(
                [np.flatnonzero(~row).astype(np.int32) for row in skip_mask],
                chunk["cells"].type,
            )
            yield chunk.set_column(
                chunk.schema.get_field_index("cells"), "cells", cells
            )

    return map_batches(queries, reroute, queries.schema)
