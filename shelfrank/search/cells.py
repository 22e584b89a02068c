"""Approximate nearest-neighbor join of two large tables, where each query probes only its nearest cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.execution import materialize, materialize_with_count, spread
from shelfrank.functions.text import digest
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.ordering import first_per_group
from shelfrank.operators.packing import pack_vectors
from shelfrank.search.layout import (
    choose_join_zone_rows,
    choose_num_probes,
    train_layout,
    expanded_probe_count,
)
from shelfrank.search.neighbors import (
    backfill_missing_hits,
    nearest_neighbors,
    with_overfetch_count,
)
from shelfrank.search.rules import SearchSpec


def approximate_neighbors(
    queries: DataFrame | None,
    items: DataFrame,
    spec: SearchSpec,
    excluded: DataFrame | None = None,
    exact: bool = False,
) -> DataFrame:
    """Approximate :func:`nearest_neighbors` for two tables that may both be too large for brute-force search.

    Distances are exact and every query gets all ``k`` hits, but some true neighbors may be missed at any table size.
    Set ``exact`` to compare all pairs instead. Queries with many exclusions probe more cells. Item ids must be
    unique. If ``queries`` is None, run a self-join that uses each item's id as its query id.
    """
    items, item_count = materialize_with_count(pack_vectors(items, spec.dimension))
    if queries is None:
        queries = items.withColumn("query_id", col(spec.item_id))
        query_count = item_count
    else:
        queries, query_count = materialize_with_count(
            pack_vectors(queries, spec.dimension)
        )
    if exact:
        return nearest_neighbors(queries, spread(items), spec, excluded, query_count)

    layout = train_layout(
        items,
        item_count,
        spec.item_id,
        spec.dimension,
        choose_join_zone_rows(item_count),
    )
    probe_queries = spread(queries)
    probes = choose_num_probes(layout.cells, spec.k)
    max_overfetch = 0
    if excluded is not None:
        probe_queries = with_overfetch_count(probe_queries, excluded)
        probes = expanded_probe_count(layout, spec.k)
        max_overfetch = probe_queries.agg(F.max("_spare")).first()[0] or 0
    assigned_items = materialize(
        layout.place(_drop_excess_duplicates(items, spec, spec.k + max_overfetch))
    )
    hits = nearest_neighbors(
        layout.route(probe_queries, probes), assigned_items, spec, excluded, query_count
    )
    return backfill_missing_hits(hits, queries, items, spec, excluded)


def _drop_excess_duplicates(items: DataFrame, spec: SearchSpec, k: int) -> DataFrame:
    """Drop duplicate vectors that can never be returned because ``k`` others always rank ahead of them.

    This limits skew: boilerplate text would otherwise put a large share of the items in one cell, and
    route an equally large share of the queries to it.
    """
    if spec.allowed or spec.one_per:
        return items
    hashed_items = items.withColumn("embedding", digest(col("embedding")))
    if spec.differ_in:
        # Each query excludes one differ_in value, so cap every value at half of the 2k retained duplicates.
        hashed_items = first_per_group(
            hashed_items, ["embedding", spec.differ_in], [spec.item_id], k
        )
        k *= 2
    retained = first_per_group(hashed_items, ["embedding"], [spec.item_id], k)
    excess_ids = items.select(spec.item_id).join(retained, spec.item_id, "left_anti")
    return join_on_id(items, excess_ids, spec.item_id, "left_anti").select(
        items.columns
    )
