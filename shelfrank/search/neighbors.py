"""Nearest-neighbour join between a queries DataFrame and an items DataFrame.

Queries have a unique ``query_id`` and an ``embedding``. Items have an ``embedding`` and any other
columns, which are passed through to the hits. The strategy depends on the measured size of the queries:

* A small query set is broadcast. Each task scans its own partition of items and keeps the top ``k`` hits
  per query, so the items are never shuffled.
* A large query set is joined with the items in bounded-size tiles (see :mod:`shelfrank.search.tiles`).

In both cases, only each task's top hits reach the global ranking. Queries that list ``cells`` to
probe (see :mod:`shelfrank.search.layout`) are compared only with the items in those cells.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, pmod
from pyspark.sql.types import BinaryType, DoubleType, StructType

from shelfrank.blocks import BLOCK_ROWS, Block, read_blocks, to_block
from shelfrank.defaults import DIMENSION, NEIGHBORS
from shelfrank.execution import (
    collect_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from shelfrank.functions.ranges import isin_integers
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.ordering import first_per_group, top_n_per_group
from shelfrank.operators.packing import filter_by_dimension, pack_vectors
from shelfrank.schemas import concat_schemas, struct_of
from shelfrank.search.rules import SearchSpec
from shelfrank.search.shortlist import find_hits
from shelfrank.search.tiles import map_tiles
from shelfrank.tasks import map_batches, use_small_batches

_TASK_QUERIES = 32_768  # maximum queries per task
_TASK_HIT_BYTES = 256 * 2**20  # memory budget for one task's hits
_HIT_BYTES = 64
_MAX_SCAN_TASKS = 20_000  # caps the hits ranked per query, regardless of store size
_MAX_RANKED_HITS = (
    4_000_000  # a query that could exceed this is pre-ranked in salted buckets
)
_HEATS = 64

_ROUTING_COLUMNS = ("zone", "cell")


def nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    search: SearchSpec = SearchSpec(),
    exclusions: DataFrame | None = None,
    query_count: int = 0,
) -> DataFrame:
    """Return each query's nearest items as ``query_id``, 1-based ``rank``, the item columns and ``distance``.

    ``exclusions`` holds distinct (``query_id``, item id) pairs to leave out of the results. If it is omitted, a
    query with a ``_spare`` overfetch count gets that many hits in addition to ``k``. Pass an approximate
    ``query_count``, if known, to avoid trying to collect a query set that is too large.
    """
    if exclusions is None:
        hits = _find_candidate_hits(queries, items, search, query_count)
    else:
        candidates = _find_candidate_hits(
            with_overfetch_count(queries, exclusions), items, search, query_count
        )
        hits = candidates.join(
            exclusions, ["query_id", search.item_id], "left_anti"
        ).select(candidates.columns)
    order_by = ["distance", search.item_id]
    columns = hits.columns[1:]
    limit = search.k
    if search.one_per:
        hits = first_per_group(
            hits.repartition("query_id"), ["query_id", search.one_per], order_by
        )
    if exclusions is None and "_spare" in queries.columns:
        hits = hits.join(queries.select("query_id", "_spare"), "query_id")
        limit = search.k + col("_spare")
    elif search.k * _MAX_SCAN_TASKS > _MAX_RANKED_HITS:
        salted = hits.withColumn("_heat", pmod(F.hash(search.item_id), lit(_HEATS)))
        hits = first_per_group(salted, ["query_id", "_heat"], order_by, search.k)
    return top_n_per_group(hits, ["query_id"], order_by, limit).select(
        "query_id", "rank", *columns
    )


def with_overfetch_count(queries: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add a ``_spare`` column that overfetches one hit per excluded pair, so ``k`` remain after filtering.

    Tasks then need only a count per query instead of its full exclusion list, which may be long.
    Queries that already have the column are returned unchanged.
    """
    if "_spare" in queries.columns:
        return queries
    counts = exclusions.groupBy("query_id").agg(F.count("*").alias("_spare"))
    return join_on_id(queries, counts, "query_id", "left").fillna({"_spare": 0})


def backfill_missing_hits(
    hits: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    search: SearchSpec,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Fall back to exact search for ``queries`` whose probed cells returned fewer than ``k`` hits."""
    with use_small_batches(hits.sparkSession):
        hits = materialize(hits)
    complete = hits.filter(col("rank") == search.k).select("query_id")
    pending, count = materialize_with_count(
        queries.select("query_id").join(complete, "query_id", "left_anti")
    )
    if not count:
        return hits
    exact = nearest_neighbors(
        join_on_id(queries, pending, "query_id", "left_semi"),
        items,
        search,
        exclusions,
        count,
    )
    return hits.join(pending, "query_id", "left_anti").unionByName(exact)


def merge_hits(hits: DataFrame, other_hits: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Merge and deduplicate the hits from two sets of reviews, keeping the top ``k`` per query."""
    merged = (
        hits.unionByName(other_hits).drop("rank").repartition("query_id").distinct()
    )
    return top_n_per_group(merged, ["query_id"], ["distance", "review_id"], k).select(
        hits.columns
    )


def neighbors_within_radius(
    queries: DataFrame, items: DataFrame, radius: float, dimension: int = DIMENSION
) -> DataFrame:
    """Return all reviews within ``radius`` of each query. The hits are not limited, shuffled or ranked."""
    return _find_candidate_hits(
        queries, items, SearchSpec(k=None, radius=radius, dimension=dimension)
    )


def _find_candidate_hits(
    queries: DataFrame, items: DataFrame, search: SearchSpec, query_count: int = 0
) -> DataFrame:
    queries = filter_by_dimension(queries, search.dimension)
    schema = concat_schemas(
        queries.select("query_id").schema,
        items.drop("embedding", *_ROUTING_COLUMNS).schema,
        struct_of(embedding=BinaryType()) if search.keep_vectors else StructType(),
        struct_of(distance=DoubleType()),
    ).toNullable()
    max_queries = _queries_per_task(search)
    collected = (
        collect_if_small(queries, 4 * search.dimension, max_queries)
        if query_count <= max_queries
        else None
    )
    if collected is None or collected.num_rows > _queries_per_task(
        search, _mean_overfetch_count(collected)
    ):
        return _search_tiles(queries, items, search, schema)
    # Sort the queries so that each task emits its hits in the order the ranking needs.
    return _search_by_broadcast(
        to_block(collected.sort_by("query_id"), search.dimension), items, search, schema
    )


def _queries_per_task(search: SearchSpec, mean_overfetch: float | None = None) -> int:
    hit_bytes = _HIT_BYTES + (4 * search.dimension if search.keep_vectors else 0)
    return max(
        1,
        min(
            _TASK_QUERIES,
            int(
                _TASK_HIT_BYTES
                / (((search.k or 1) + (mean_overfetch or 0)) * hit_bytes)
            ),
        ),
    )


def _mean_overfetch_count(queries: pa.Table) -> float | None:
    return (
        pc.mean(queries["_spare"]).as_py() if "_spare" in queries.column_names else None
    )


def _find_hits_with_query_ids(
    queries: Block, items: Iterable[Block], search: SearchSpec, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    query_ids = queries.rows["query_id"].combine_chunks()
    for hits in find_hits(queries, items, search):
        for batch in hits.to_batches(max_chunksize=BLOCK_ROWS):
            yield pa.record_batch(
                [query_ids.take(batch["_query"]), *batch.select(columns[1:]).columns],
                columns,
            )


def _search_by_broadcast(
    queries: Block, items: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    if "cells" in queries.rows.column_names:
        for item_col, probe_col in (("zone", "zones"), ("cell", "cells")):
            items = items.filter(
                isin_integers(
                    item_col,
                    pc.list_flatten(queries.rows[probe_col]).unique().to_pylist(),
                )
            )
    queries_bc = items.sparkSession.sparkContext.broadcast(
        (queries.rows, queries.matrix)
    )
    columns = schema.names

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = read_blocks(batches, search.dimension)
        return _find_hits_with_query_ids(
            Block(*queries_bc.value), blocks, search, columns
        )

    return map_batches(
        filter_by_dimension(items, search.dimension).coalesce(_MAX_SCAN_TASKS),
        search_partition,
        schema,
    )


def _search_tiles(
    queries: DataFrame, items: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    overfetch = col("_spare") if "_spare" in queries.columns else lit(0)
    queries, mean_overfetch = materialize_with_metric(
        pack_vectors(queries, search.dimension), avg(overfetch)
    )
    if "cells" in queries.columns:
        queries = queries.withColumn("zone", explode("zones")).drop("zones")
    else:
        queries = queries.withColumn("zone", lit(0))
        items = items.withColumn("zone", lit(0))
    columns = schema.names

    def search_tile(
        tile_queries: Block, tile_items: Iterable[Block]
    ) -> Iterator[pa.RecordBatch]:
        return _find_hits_with_query_ids(tile_queries, tile_items, search, columns)

    return map_tiles(
        queries,
        items,
        search_tile,
        schema,
        _queries_per_task(search, mean_overfetch),
        search.dimension,
    )
