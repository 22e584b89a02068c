"""Search refinement: relevance feedback and result diversification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from shelfrank.blocks import (
    factorize_values,
    to_binary_array,
    squared_norms,
    to_block,
    to_matrix,
)
from shelfrank.defaults import DIMENSION, NEIGHBORS, TOP_PRODUCTS
from shelfrank.execution import materialize
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec

FEEDBACK_ITERATIONS = 3
FEEDBACK_HITS = 16
FEEDBACK_WEIGHT = 0.5


def refine_by_feedback(
    queries: DataFrame,
    vectors: DataFrame,
    iterations: int = FEEDBACK_ITERATIONS,
    k: int = FEEDBACK_HITS,
    weight: float = FEEDBACK_WEIGHT,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the queries with their embeddings refined by pseudo-relevance feedback (Rocchio, 1971).

    Each iteration searches with the current vector, then replaces it with ``weight`` times the mean of
    its ``k`` hits plus ``1 - weight`` times the original query.
    """

    @arrow_udf("binary")
    def apply_feedback(originals: pa.Array, neighbors: pa.Array) -> pa.Array:
        counts = neighbors.value_lengths().to_numpy()
        neighbor_matrix = to_matrix(neighbors.flatten(), dimension)[1].astype(
            np.float64
        )
        means = (
            np.add.reduceat(neighbor_matrix, np.cumsum(counts) - counts)
            / counts[:, None]
        )
        return to_binary_array(
            (1 - weight) * to_matrix(originals, dimension)[1].astype(float)
            + weight * means
        )

    current = queries = queries.select("query_id", "embedding")
    search = SearchSpec(k=k, keep_vectors=True, dimension=dimension)
    for _ in range(iterations):
        hits = nearest_neighbors(
            current, vectors.select("review_id", "embedding"), search
        )
        ranked_embeddings = sort_array(collect_list(struct("rank", "embedding")))[
            "embedding"
        ]
        joined = (
            hits.groupBy("query_id")
            .agg(ranked_embeddings.alias("neighbors"))
            .join(queries, "query_id")
        )
        current = materialize(
            joined.select(
                "query_id", apply_feedback("embedding", "neighbors").alias("embedding")
            )
        )
    return current


def select_diverse_products(
    queries: DataFrame,
    vectors: DataFrame,
    n: int = TOP_PRODUCTS,
    k: int = NEIGHBORS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Select ``n`` hits of distinct products per query by maximal marginal relevance (Carbonell and Goldstein, 1998).

    The nearest hit is selected first. Each subsequent hit maximizes its distance to the closest selected hit
    minus its distance to the query. Each ``applyInArrow`` group holds one query's ``k`` hits.
    """

    def select_by_mmr(group: pa.Table) -> pa.Table:
        hits = to_block(group.sort_by("review_id"), dimension)
        matrix = hits.matrix.astype(np.float64)
        distance = hits.column("distance")
        product_codes = factorize_values(hits.rows["parent_asin"])
        selected = []
        distance_to_selected = np.full(len(hits), np.inf)
        scores = -distance
        while len(selected) < n and np.isfinite(scores).any():
            selected.append(int(scores.argmax()))
            distance_to_selected = np.minimum(
                distance_to_selected, squared_norms(matrix - matrix[selected[-1]])
            )
            scores = np.where(
                np.isin(product_codes, product_codes[selected]),
                -np.inf,
                distance_to_selected - distance,
            )
        return hits.rows.take(selected).append_column(
            "rank", pa.array(range(1, len(selected) + 1), pa.int32())
        )

    hits = nearest_neighbors(
        queries, vectors, SearchSpec(k=k, keep_vectors=True, dimension=dimension)
    )
    schema = hits.select(
        "query_id", "rank", "parent_asin", "review_id", "distance"
    ).schema.toNullable()
    product_hits = hits.filter(col("parent_asin").isNotNull())
    grouped = product_hits.select(
        "query_id", "parent_asin", "review_id", "distance", "embedding"
    ).groupBy("query_id")
    return grouped.applyInArrow(select_by_mmr, schema)
