"""Overlap and recall metrics for comparing search results."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from shelfrank.defaults import NEIGHBORS
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.search.clustering import centres_table
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec


def hit_overlap(
    query_ids: DataFrame, hits: DataFrame, other_hits: DataFrame
) -> DataFrame:
    """Count each query's reviews and distinct products in ``hits``, and how many also appear in ``other_hits``.

    Every query in ``query_ids`` gets a row, with zero counts if it has no hits.
    """

    def collect_hit_sets(results: DataFrame, prefix: str) -> DataFrame:
        return results.groupBy("query_id").agg(
            collect_set("review_id").alias(f"{prefix}reviews"),
            collect_set("parent_asin").alias(f"{prefix}products"),
        )

    joined = query_ids.join(collect_hit_sets(hits, ""), "query_id", "left")
    joined = joined.join(collect_hit_sets(other_hits, "other_"), "query_id", "left")
    sets = {
        "hit_count": col("reviews"),
        "shared_hits": array_intersect("reviews", "other_reviews"),
        "product_count": col("products"),
        "shared_products": array_intersect("products", "other_products"),
    }
    sizes = [
        coalesce(array_size(s), lit(0)).cast("long").alias(name)
        for name, s in sets.items()
    ]
    return joined.select("query_id", *sizes)


def probe_recall(
    queries: DataFrame,
    assigned_vectors: DataFrame,
    centroids: np.ndarray,
    probes: Sequence[int],
    k: int = NEIGHBORS,
) -> DataFrame:
    """Measure the scan cost and recall of searching only the nearest cells, for each probe count in ``probes``.

    ``assigned_vectors`` holds the vectors with their ``cell``. Per query and probe count, ``scanned`` counts
    the vectors in the probed cells, and ``found`` counts how many of the ``hit_count`` exact hits are among them.
    """
    dimension = centroids.shape[1]
    cells = centres_table(queries.sparkSession, centroids).withColumnRenamed(
        "cell", "home"
    )
    probed_cells = nearest_neighbors(
        queries, cells, SearchSpec(k=max(probes), item_id="home", dimension=dimension)
    )
    items = assigned_vectors.select("review_id", col("cell").alias("home"), "embedding")
    exact_hits = nearest_neighbors(queries, items, SearchSpec(k=k, dimension=dimension))

    cell_sizes = items.groupBy("home").agg(count("*").alias("size"))
    hits_by_cell = exact_hits.groupBy("query_id", "home").agg(count("*").alias("hits"))
    cell_stats = probed_cells.join(cell_sizes, "home", "left").join(
        hits_by_cell, ["query_id", "home"], "full"
    )
    valid_queries = queries.filter(is_valid_vector(col("embedding"), dimension))
    query_probes = valid_queries.select(
        "query_id", explode(lit(list(probes))).alias("probes")
    )
    is_probed = col("rank") <= col("probes")
    metrics = {
        "scanned": when(is_probed, col("size")),
        "found": when(is_probed, col("hits")),
    }
    metrics["hit_count"] = col("hits")
    sums = [coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()]
    return (
        query_probes.join(cell_stats, "query_id", "left")
        .groupBy("query_id", "probes")
        .agg(*sums)
    )
