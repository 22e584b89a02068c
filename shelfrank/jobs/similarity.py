"""Precompute nearest-neighbor lists for every product, review and user.

Both sides of these searches grow with the data, so each query probes only its nearest cells unless the
caller requests ``exact`` results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.defaults import DIMENSION, TOP_PRODUCTS
from shelfrank.functions.ratings import is_favourable
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.pooling import unit_mean_vectors
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.search.cells import approximate_neighbors
from shelfrank.search.rules import SearchSpec

NUM_SIMILAR_PRODUCTS = 10
NUM_RELATED_REVIEWS = 5


def similar_products(
    vectors: DataFrame,
    n: int = NUM_SIMILAR_PRODUCTS,
    dimension: int = DIMENSION,
    exact: bool = False,
) -> DataFrame:
    """Return the ``n`` nearest other products for each product, comparing mean-pooled review vectors."""
    product_vectors = unit_mean_vectors(vectors, "parent_asin", dimension).drop(
        "vector_count"
    )
    spec = SearchSpec(
        k=n, item_id="parent_asin", differ_in="parent_asin", dimension=dimension
    )
    hits = approximate_neighbors(None, product_vectors, spec, exact=exact)
    return hits.select(
        col("query_id").alias("parent_asin"),
        "rank",
        col("parent_asin").alias("similar_asin"),
        "distance",
    )


def related_reviews(
    vectors: DataFrame,
    n: int = NUM_RELATED_REVIEWS,
    dimension: int = DIMENSION,
    exact: bool = False,
) -> DataFrame:
    """Return the ``n`` nearest reviews of other products for each review that has a product key."""
    review_vectors = vectors.select(REVIEW_VECTORS.names).filter(
        col("parent_asin").isNotNull()
    )
    spec = SearchSpec(k=n, differ_in="parent_asin", dimension=dimension)
    return approximate_neighbors(None, review_vectors, spec, exact=exact).select(
        col("query_id").alias("review_id"),
        "rank",
        col("review_id").alias("related_review_id"),
        col("parent_asin").alias("related_asin"),
        "distance",
    )


def recommend_for_users(
    reviews: DataFrame,
    vectors: DataFrame,
    n: int = TOP_PRODUCTS,
    dimension: int = DIMENSION,
    exact: bool = False,
) -> DataFrame:
    """Return the ``n`` products nearest to each user's positive reviews, excluding products they have reviewed."""
    user_reviews = reviews.filter(col("user_id").isNotNull()).withColumnRenamed(
        "user_id", "query_id"
    )
    positive_reviews = user_reviews.filter(is_favourable(col("rating"))).select(
        "review_id", "query_id"
    )
    user_vectors = unit_mean_vectors(
        join_on_id(vectors, positive_reviews, "review_id"), "query_id", dimension
    )
    reviewed_pairs = user_reviews.select("query_id", "parent_asin").distinct()
    product_vectors = unit_mean_vectors(vectors, "parent_asin", dimension).drop(
        "vector_count"
    )
    spec = SearchSpec(k=n, item_id="parent_asin", dimension=dimension)
    hits = approximate_neighbors(
        user_vectors.drop("vector_count"), product_vectors, spec, reviewed_pairs, exact
    )
    return hits.withColumnRenamed("query_id", "user_id")
