"""Exact nearest-neighbor search queries over reviews and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.defaults import BATCH_ROWS, TOP_PRODUCTS
from shelfrank.execution import materialize, spread
from shelfrank.functions.ranges import in_range
from shelfrank.functions.text import has_text
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.catalog import build_product_texts
from shelfrank.operators.joins import fetch_columns, join_lookup, join_on_id
from shelfrank.plans._inputs import (
    LOADED_BATCHES,
    exact_recommender,
    query_vector_hits,
    token_encoder,
    usable_query_ids,
)
from shelfrank.search.evaluation import hit_overlap
from shelfrank.search.keywords import fuse_hits, keyword_hits
from shelfrank.search.neighbors import (
    merge_hits,
    nearest_neighbors,
    neighbors_within_radius,
)
from shelfrank.search.refinement import select_diverse_products, refine_by_feedback
from shelfrank.search.rules import SearchSpec
from shelfrank.sources.dataset import Dataset

TOPIC_RADIUS = 0.6


def nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 reviews nearest to each query vector."""
    return query_vector_hits(Dataset(spark, data_dir))


def search_reviews_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 reviews nearest to each text query, with their rating, title and text."""
    data = Dataset(spark, data_dir)
    hits = exact_recommender(data).search(data["search_queries"])
    return fetch_columns(
        hits,
        data["reviews"].select("review_id", "rating", "title", "text"),
        "review_id",
    )


def hybrid_search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 reviews per text query by fusing keyword and vector search rankings."""
    data = Dataset(spark, data_dir)
    queries = data["search_queries"]
    return fuse_hits(
        keyword_hits(queries, data["reviews"]), exact_recommender(data).search(queries)
    )


def reviews_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all reviews within a squared distance of 0.6 of each query vector."""
    data = Dataset(spark, data_dir)
    return neighbors_within_radius(
        data["query_vectors"], data["review_vectors"], TOPIC_RADIUS
    )


def nearest_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 distinct products nearest to each query vector, using each product's nearest review."""
    data = Dataset(spark, data_dir)
    vectors_with_asin = data["review_vectors"].filter(col("parent_asin").isNotNull())
    hits = nearest_neighbors(
        data["query_vectors"], vectors_with_asin, SearchSpec(one_per="parent_asin")
    )
    return hits.select("query_id", "rank", "parent_asin", "review_id", "distance")


def search_unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five unreviewed products nearest to each text query, using embeddings of their catalog text."""
    data = Dataset(spark, data_dir)
    encoder = token_encoder(data)
    reviewed_asins = data["reviews"].select("parent_asin").distinct()
    product_texts = build_product_texts(
        join_lookup(data["products"], reviewed_asins, "parent_asin", "left_anti")
    )
    queries = encoder.encode(data["search_queries"].select("query_id", "text"))
    spec = SearchSpec(k=TOP_PRODUCTS, item_id="parent_asin", one_per="parent_asin")
    return nearest_neighbors(queries, encoder.encode(product_texts), spec)


def refine_queries_by_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's 100 nearest reviews after three rounds of pseudo-relevance feedback on its top 16."""
    data = Dataset(spark, data_dir)
    vectors = data["review_vectors"]
    return nearest_neighbors(
        refine_by_feedback(data["query_vectors"], vectors), vectors
    )


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five products per query vector whose reviews are similar to the query but dissimilar to each other."""
    data = Dataset(spark, data_dir)
    return select_diverse_products(data["query_vectors"], data["review_vectors"])


def partial_store_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and products in each query's full results that are recalled from batches 0 to 9 alone."""
    data = Dataset(spark, data_dir)
    is_loaded = in_range(
        col("review_id"),
        LOADED_BATCHES.start * BATCH_ROWS,
        LOADED_BATCHES.stop * BATCH_ROWS,
    )
    queries = data["query_vectors"]
    vectors = data["review_vectors"]
    partial_hits = materialize(nearest_neighbors(queries, vectors.filter(is_loaded)))
    full_hits = merge_hits(
        partial_hits, nearest_neighbors(queries, vectors.filter(~is_loaded))
    )
    overlap = hit_overlap(usable_query_ids(data), full_hits, partial_hits)
    return overlap.withColumnsRenamed(
        {"hit_count": "full_hits", "product_count": "full_products"}
    )


def encoder_change_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each text query's hits would remain if all reviews were re-encoded."""
    data = Dataset(spark, data_dir)
    encoder = token_encoder(data)
    texts = (
        data["reviews"]
        .select("review_id", "parent_asin", "text")
        .filter(has_text(col("text")))
    )
    vectors = (
        data["review_vectors"]
        .drop("parent_asin")
        .filter(is_valid_vector(col("embedding")))
    )
    stored_vectors = join_on_id(vectors, texts.drop("text"), "review_id")
    texts_to_encode = join_on_id(
        spread(texts), vectors.select("review_id"), "review_id", "left_semi"
    )

    queries = materialize(
        encoder.encode(data["search_queries"].select("query_id", "text"))
    )
    hits_before = nearest_neighbors(queries, stored_vectors)
    hits_after = nearest_neighbors(queries, encoder.encode(texts_to_encode))
    return hit_overlap(
        queries.dropna().select("query_id"), hits_before, hits_after
    ).drop("product_count")
