"""Vector search filtered by each query's ``main_category`` and ``max_price``.

Filters are applied before top-k selection, so a selective filter still returns ``k`` hits. A null filter
matches everything, a null value never matches a non-null filter, and NaN is treated as null.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, lit, nanvl, struct

from shelfrank.blocks import null_safe_equality_matrix
from shelfrank.defaults import DIMENSION, NEIGHBORS, TOP_PRODUCTS
from shelfrank.operators.candidates import RECOMMENDATION_COLUMNS, Candidates
from shelfrank.operators.joins import join_lookup
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec


def filtered_hits(
    queries: DataFrame,
    vectors: DataFrame,
    products: DataFrame,
    k: int = NEIGHBORS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each query's ``k`` nearest reviews of products with a catalog row that matches its filters.

    All queries share one scan. Each vector is joined to its product's ``offers``: the minimum price in each
    queried category, with the overall minimum stored under a null category.
    """
    category = explode(array("main_category", lit(None))).alias("main_category")
    listings = products.select(
        "parent_asin", category, _nan_to_null("price").alias("price")
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("main_category").alias("scope")
    offers = (
        join_lookup(
            listings.select("*", join_key),
            queries.select(join_key).distinct(),
            "scope",
            "left_semi",
        )
        .groupBy("parent_asin", "main_category")
        .agg(F.min("price").alias("price"))
        .groupBy("parent_asin")
        .agg(collect_list(struct("main_category", "price")).alias("offers"))
    )
    items = join_lookup(vectors.select(REVIEW_VECTORS.names), offers, "parent_asin")
    clean_queries = queries.select(
        "query_id",
        "main_category",
        _nan_to_null("max_price").alias("max_price"),
        "embedding",
    )
    hits = nearest_neighbors(
        clean_queries,
        items,
        SearchSpec(k=k, allowed=_passes_filters, dimension=dimension),
    )
    return hits.select("query_id", "rank", "review_id", "parent_asin", "distance")


def recommend_filtered(
    queries: DataFrame,
    vectors: DataFrame,
    products: DataFrame,
    k: int = NEIGHBORS,
    n: int = TOP_PRODUCTS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the top ``n`` products among each query's hits, using only catalog rows that match its filters."""
    filters = queries.select(
        "query_id",
        col("main_category").alias("wanted_category"),
        _nan_to_null("max_price").alias("max_price"),
    )
    hits = filtered_hits(queries, vectors, products, k, dimension)
    candidates = Candidates.of(
        hits, products, n, filtered_by=["main_category", "price"]
    )
    in_category = col("wanted_category").isNull() | (
        col("main_category") == col("wanted_category")
    )
    in_budget = col("max_price").isNull() | (_nan_to_null("price") <= col("max_price"))
    eligible = candidates.changed(
        lambda df: join_lookup(df, filters, "query_id").filter(in_category & in_budget)
    )
    return eligible.ranked().select(*RECOMMENDATION_COLUMNS)


def _nan_to_null(column: str) -> Column:
    return nanvl(col(column).cast("double"), lit(None))


def _passes_filters(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Return a query-by-item mask, true where an offer matches the query's category (null-safe) and price limit."""
    offer_lists = items["offers"].combine_chunks()
    offers = pa.Table.from_struct_array(offer_lists.flatten())
    counts = offer_lists.value_lengths().to_numpy()
    max_price = queries["max_price"].to_numpy()[:, None]
    in_budget = np.isnan(max_price) | (offers["price"].to_numpy() <= max_price)
    matches = (
        null_safe_equality_matrix(queries["main_category"], offers["main_category"])
        & in_budget
    )
    return np.logical_or.reduceat(matches, np.cumsum(counts) - counts, axis=1)
