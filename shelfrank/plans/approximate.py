"""Approximate nearest neighbor queries over a subset of the vector store or over compressed vectors."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.defaults import BATCH_ROWS
from shelfrank.execution import materialize
from shelfrank.jobs import similarity
from shelfrank.jobs.recommend import Recommender
from shelfrank.operators.packing import pack_vectors
from shelfrank.plans._inputs import (
    LOADED_BATCHES,
    query_vector_hits,
    stored,
    token_encoder,
    usable_query_ids,
)
from shelfrank.search.clustering import (
    assign_cells,
    centres_table,
    first_distinct_vectors,
    refine_centres,
)
from shelfrank.search.compression import CompressedStore
from shelfrank.search.evaluation import hit_overlap, probe_recall
from shelfrank.search.index import VectorIndex
from shelfrank.session import new_scratch_path
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.parquet import write_partitioned

TOPIC_CELLS = 32
TOPIC_ITERATIONS = 10
COMPARED_PROBES = (1, 2, 4, 8)


def cluster_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster review vectors into 32 k-means cells, and write the centroids and the vectors partitioned by cell."""
    centroids, assignments = _cluster_vectors(Dataset(spark, data_dir))
    output_dir = new_scratch_path(spark, "topic_cells")
    centres_table(spark, centroids).write.parquet(f"{output_dir}/centres")
    return write_partitioned(assignments, "cell", f"{output_dir}/members").select(
        "review_id", "cell", "distance"
    )


def cell_probe_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scan size and recall per query vector when probing the nearest 1, 2, 4 and 8 of the 32 cells."""
    data = Dataset(spark, data_dir)
    centroids, assignments = _cluster_vectors(data)
    return probe_recall(data["query_vectors"], assignments, centroids, COMPARED_PROBES)


def approx_nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the review vectors and return the 100 approximate nearest neighbors of each query vector."""
    data = Dataset(spark, data_dir)
    return _build_index(data["review_vectors"]).search(data["query_vectors"])


def index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each query vector's exact-search hits and products the index retrieves."""
    data = Dataset(spark, data_dir)
    approx_hits = approx_nearest_reviews(spark, data_dir)
    return hit_overlap(usable_query_ids(data), query_vector_hits(data), approx_hits)


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for every search request from a shared index and write them to a table."""
    data = Dataset(spark, data_dir)
    recommender = Recommender(token_encoder(data), _build_index(data["review_vectors"]))
    return stored(
        recommender.answer(data["search_requests"], data["products"]), "answers"
    )


def extend_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the first ten batches, add the rest incrementally, remove deleted reviews, and search the index."""
    data = Dataset(spark, data_dir)
    vectors = data["review_vectors"]
    in_initial_load = col("review_id") < LOADED_BATCHES.stop * BATCH_ROWS
    index = _build_index(vectors.filter(in_initial_load))
    index.add(vectors.filter(~in_initial_load))
    index.remove(
        vectors.select("review_id").join(data["reviews"], "review_id", "left_anti")
    )
    return index.search(data["query_vectors"])


def search_compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress review vectors to 96-byte codes and find each query's 100 nearest neighbors from the codes alone."""
    data = Dataset(spark, data_dir)
    store = CompressedStore.build(
        data["review_vectors"], new_scratch_path(spark, "compressed")
    )
    return store.search(data["query_vectors"]).drop("parent_asin")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten most similar other products for each product, based on review vectors."""
    return stored(
        similarity.similar_products(Dataset(spark, data_dir)["review_vectors"]),
        "similar_products",
    )


def related_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each review's five nearest neighbors among reviews of other products."""
    return stored(
        similarity.related_reviews(Dataset(spark, data_dir)["review_vectors"]),
        "related_reviews",
    )


def recommend_for_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five recommendations per user: products they have not reviewed that are similar to those they liked."""
    data = Dataset(spark, data_dir)
    return stored(
        similarity.recommend_for_users(data["reviews"], data["review_vectors"]),
        "suggestions",
    )


def _cluster_vectors(data: Dataset) -> tuple[np.ndarray, DataFrame]:
    vectors = materialize(pack_vectors(data["review_vectors"]))
    initial_centroids = first_distinct_vectors(vectors, col("review_id"), TOPIC_CELLS)
    centroids = refine_centres(vectors, initial_centroids, TOPIC_ITERATIONS)
    return centroids, assign_cells(vectors, centroids)


def _build_index(vectors: DataFrame) -> VectorIndex:
    return VectorIndex.build(vectors, new_scratch_path(vectors.sparkSession, "index"))
