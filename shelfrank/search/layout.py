"""Inverted file (IVF) layouts that partition vectors into *cells*, so searches probe only a few (Jégou et al., 2011).

Cells are k-means clusters, and neighboring cells are grouped into *zones*. Zones are the unit of storage and
shuffling: a query probes many cells, but they span only a few zones.

Cell size is bounded, while the number of cells is not. A small set of centroids is broadcast to every task. A larger
set is kept in a DataFrame that is itself partitioned into cells and searched to find each vector's nearest
centroids. The layout therefore grows in depth, like a B-tree.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from shelfrank.blocks import to_binary_array, read_blocks, squared_norms
from shelfrank.execution import materialize, materialize_with_count
from shelfrank.functions.ranges import integer_array_literal, range_bucket
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.packing import pack_vectors, unpack_vectors
from shelfrank.operators.pooling import mean_vectors
from shelfrank.schemas import concat_schemas, struct_of
from shelfrank.search.clustering import (
    assign_cells,
    centres_table,
    first_distinct_vectors,
    refine_centres,
)
from shelfrank.search.neighbors import backfill_missing_hits, nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.tasks import map_batches

CELL_ROWS = 1024  # upper bound on the average number of vectors per cell
BROADCAST_CELLS = 16_384  # maximum number of centroids to broadcast to every task

_SEED_ROWS_PER_CELL = (
    8  # oversample so that every cell gets a distinct initial centroid
)
_TRAINING_ITERATIONS = 3
_ZONE_ROWS = 32_768
_MAX_ZONE_ROWS = 196_608
_JOIN_ZONES = 8
_MIN_PROBES = 10
_MIN_ROWS_PER_HIT = 7
_PAIRS_PER_PRODUCT = 2**21


def choose_num_cells(vectors: int) -> int:
    """Return the square root of the vector count, or more cells if needed to limit their average size."""
    return max(1, math.isqrt(vectors), vectors // CELL_ROWS)


def choose_num_probes(cells: int, k: int) -> int:
    """Return how many cells to probe for ``k`` hits. This grows with the fourth root of the vector count."""
    rows = target_rows_per_cell(cells)
    return math.ceil(
        max(
            _MIN_PROBES,
            _MIN_ROWS_PER_HIT * k / rows,
            (cells * rows) ** 0.25 * math.log10(max(k, 5)),
        )
    )


def choose_join_zone_rows(vectors: int) -> int:
    """Return the rows per zone for a nearest-neighbor join, which shuffles each query once per probed zone.

    As the store grows, zones increase in size rather than number, up to what a single task can hold.
    """
    return min(max(vectors // _JOIN_ZONES, _ZONE_ROWS), _MAX_ZONE_ROWS)


def target_rows_per_cell(cells: int) -> int:
    return min(cells, CELL_ROWS)


@dataclass(frozen=True)
class CellLayout:
    """A flat, in-memory layout holding each cell's centroid and zone, indexed by cell id."""

    centres: np.ndarray
    zones: np.ndarray
    depth = 0

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        count: int,
        id_column: str,
        dimension: int,
        cells: int,
        zone_rows: int = _ZONE_ROWS,
    ) -> "CellLayout":
        """Fit up to ``cells`` centroids with k-means over all ``vectors``. ``count`` is the approximate row count."""
        seeds = vectors.filter(
            _hash_sample_predicate(id_column, cells * _SEED_ROWS_PER_CELL, count)
        )
        initial_centroids = first_distinct_vectors(
            seeds, xxhash64(id_column), cells, dimension
        ).astype(np.float32)
        if not len(initial_centroids):
            return cls(np.zeros((1, dimension), np.float32), np.zeros(1, np.int32))
        centroids = refine_centres(vectors, initial_centroids, _TRAINING_ITERATIONS)
        groups = _bisect_centroids(centroids, zone_rows * cells // count)
        zones = np.repeat(
            np.arange(len(groups), dtype=np.int32), [len(group) for group in groups]
        )
        return cls(np.concatenate(groups), zones)

    @property
    def cells(self) -> int:
        return len(self.centres)

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return centres_table(spark, self.centres, zone=self.zones)

    def place(self, items: DataFrame) -> DataFrame:
        """Return the valid items, packed, with their assigned ``cell`` and ``zone``."""
        assigned = assign_cells(items, self.centres).drop("distance")
        return assigned.withColumn(
            "zone", get(integer_array_literal(self.zones), col("cell")).cast("int")
        )

    def route(self, queries: DataFrame, probes: Column | int) -> DataFrame:
        """Return the valid queries, packed, with the ``cells`` to probe and the ``zones`` that contain them."""
        centroids = self.centres
        step = max(1, _PAIRS_PER_PRODUCT // self.cells)

        def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sq_norms = squared_norms(centroids).astype(centroids.dtype)
            for block in read_blocks(batches, centroids.shape[1]):
                for start in range(0, len(block), step):
                    chunk = block.slice(start, start + step)
                    cells = _smallest_k_indices(
                        sq_norms - 2 * chunk.matrix @ centroids.T,
                        chunk.column("_probes"),
                    )
                    yield from chunk.with_columns(
                        embedding=to_binary_array(chunk.matrix), cells=cells
                    )

        queries = queries.withColumn("_probes", least(lit(probes), lit(self.cells)))
        added_fields = struct_of(embedding=BinaryType(), cells=ArrayType(IntegerType()))
        schema = concat_schemas(queries.drop("embedding").schema, added_fields)
        return self.with_zones(map_batches(queries, add_cells, schema).drop("_probes"))

    def with_zones(self, queries: DataFrame) -> DataFrame:
        """Add the distinct ``zones`` that contain each query's ``cells``."""
        cell_to_zone = integer_array_literal(self.zones).cast("array<int>")
        return queries.withColumn(
            "zones", array_distinct(transform("cells", lambda cell: cell_to_zone[cell]))
        )


@dataclass(frozen=True)
class NestedLayout:
    """A hierarchical layout whose ``centres`` are a DataFrame of ``centre`` ids and vectors, indexed by ``outer``.

    Centroid ids are assigned in outer-cell order, so consecutive ids are neighbors and each zone is a range of ids.
    """

    centres: DataFrame
    cells: int
    outer: "Layout"
    zone_rows: int = _ZONE_ROWS

    @classmethod
    def train(
        cls, vectors: DataFrame, count: int, id_column: str, dimension: int, cells: int
    ) -> "NestedLayout":
        """Fit about ``cells`` centroids with k-means, initialized from a hash-based sample of the vectors."""
        seeds = pack_vectors(
            vectors.filter(_hash_sample_predicate(id_column, cells, count)), dimension
        )
        layout = cls._around(seeds.select("embedding").distinct(), dimension)
        for _ in range(_TRAINING_ITERATIONS):
            means = mean_vectors(
                layout.place(vectors.select("embedding")), "cell", dimension
            )
            layout = cls._around(means.select("embedding"), dimension)
        return layout

    @classmethod
    def _around(cls, centroids: DataFrame, dimension: int) -> "NestedLayout":
        keyed_centroids = unpack_vectors(centroids, dimension).withColumn(
            "lot", xxhash64("embedding")
        )
        keyed_centroids, cells = materialize_with_count(keyed_centroids)
        outer = train_layout(keyed_centroids, cells, "lot", dimension)
        assigned = number_rows(
            materialize(outer.place(keyed_centroids)), ["cell", "lot"], "centre"
        )
        return cls(
            materialize(
                assigned.select(col("centre").cast("int"), "embedding", "cell", "zone")
            ),
            cells,
            outer,
        )

    @property
    def dimension(self) -> int:
        return self.outer.dimension

    @property
    def depth(self) -> int:
        return self.outer.depth + 1

    def to_table(self, spark: SparkSession) -> DataFrame:
        current_level = unpack_vectors(self.centres, self.dimension).withColumn(
            "depth", lit(self.depth)
        )
        return current_level.unionByName(
            self.outer.to_table(spark), allowMissingColumns=True
        )

    def place(self, items: DataFrame) -> DataFrame:
        routed = self.route(items, 1)
        return routed.withColumns(
            {"cell": col("cells")[0], "zone": col("zones")[0]}
        ).drop("cells", "zones")

    def route(self, queries: DataFrame, probes: Column | int) -> DataFrame:
        temp_columns = {"_asker": monotonically_increasing_id(), "_probes": lit(probes)}
        queries, count = materialize_with_count(
            pack_vectors(queries, self.dimension).withColumns(temp_columns)
        )
        probe_queries = queries.select(
            col("_asker").alias("query_id"),
            (col("_probes") - 1).alias("_spare"),
            "embedding",
        )
        spec = SearchSpec(k=1, item_id="centre", dimension=self.dimension)
        routed = self.outer.route(
            probe_queries, expanded_probe_count(self.outer, spec.k)
        )
        nearest = backfill_missing_hits(
            nearest_neighbors(routed, self.centres, spec, query_count=count),
            probe_queries,
            self.centres,
            spec,
        )
        probed_cells = nearest.groupBy(col("query_id").alias("_asker")).agg(
            collect_list("centre").alias("cells")
        )
        cells_per_zone = max(1, self.zone_rows // CELL_ROWS)
        zones = array_distinct(
            transform(
                "cells", lambda cell: range_bucket(cell, cells_per_zone).cast("int")
            )
        )
        return (
            join_on_id(queries, probed_cells, "_asker")
            .withColumn("zones", zones)
            .drop(*temp_columns)
        )


Layout = CellLayout | NestedLayout


def train_layout(
    vectors: DataFrame,
    count: int,
    id_column: str,
    dimension: int,
    zone_rows: int = _ZONE_ROWS,
) -> Layout:
    """Train a layout for a table of about ``count`` vectors. The table is scanned several times."""
    cells = choose_num_cells(count)
    if cells > BROADCAST_CELLS:
        nested = NestedLayout.train(vectors, count, id_column, dimension, cells)
        # The nested layout can have no cells if almost all vectors are invalid.
        if nested.cells:
            return replace(nested, zone_rows=zone_rows)
    return CellLayout.train(
        vectors, count, id_column, dimension, min(cells, BROADCAST_CELLS), zone_rows
    )


def layout_from_table(table: DataFrame) -> Layout:
    """Reconstruct a layout from the output of its ``to_table`` method."""
    is_nested = "depth" in table.columns
    root_level = (
        (table.filter(col("depth").isNull()) if is_nested else table)
        .toArrow()
        .sort_by("cell")
    )
    layout = CellLayout(
        np.stack(root_level["embedding"].to_numpy()), root_level["zone"].to_numpy()
    )
    for depth, cells in (
        sorted(table.groupBy("depth").count().dropna().collect()) if is_nested else ()
    ):
        layout = NestedLayout(
            table.filter(col("depth") == depth).drop("depth"), cells, layout
        )
    return layout


def expanded_probe_count(layout: Layout, k: int) -> Column:
    """Return the probe count for ``k`` hits, plus extra cells to cover twice the overfetch count (``_spare``)."""
    return choose_num_probes(layout.cells, k) + floor(
        2 * col("_spare") / target_rows_per_cell(layout.cells)
    )


def _hash_sample_predicate(id_column: str, sample_size: int, count: int) -> Column:
    return F.abs(xxhash64(id_column).cast("double")) <= 2**63 * sample_size / max(
        count, 1
    )


def _smallest_k_indices(scores: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Return the column indices of the ``counts[i]`` lowest scores in each row ``i``."""
    max_count = counts.max()
    columns = np.argpartition(scores, max_count - 1, axis=1)[:, :max_count]
    ordered = np.take_along_axis(
        columns, np.take_along_axis(scores, columns, 1).argsort(axis=1), 1
    )
    offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, ordered[np.arange(max_count) < counts[:, None]].astype(np.int32)
    )


def _bisect_centroids(centroids: np.ndarray, size: int) -> list[np.ndarray]:
    """Recursively bisect ``centroids`` into groups of at most ``max(size, 1)`` nearby centroids."""
    if len(centroids) <= max(size, 1):
        return [centroids]
    direction = np.linalg.svd(
        centroids - centroids.mean(axis=0, dtype=np.float64), full_matrices=False
    ).Vh[0]
    # Keep at least 10% of the centroids on each side to bound the recursion depth.
    split, min_size = len(centroids) // 2, math.ceil(len(centroids) / 10)
    for _ in range(_TRAINING_ITERATIONS):
        centroids = centroids[np.argsort(centroids @ direction)]
        left_mean, right_mean = (
            half.mean(axis=0, dtype=np.float64)
            for half in (centroids[:split], centroids[split:])
        )
        direction = right_mean - left_mean
        left_count = np.count_nonzero(
            (centroids - (left_mean + right_mean) / 2) @ direction < 0
        )
        split = np.clip(left_count, min_size, len(centroids) - min_size)
    centroids = centroids[np.argsort(centroids @ direction)]
    return _bisect_centroids(centroids[:split], size) + _bisect_centroids(
        centroids[split:], size
    )
