"""Streaming queries. Each replays an input table through a job, with a mid-stream restart."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans._inputs import empty_store, exact_recommender, token_encoder
from shelfrank.session import new_scratch_path
from shelfrank.sources.dataset import Dataset
from shelfrank.streaming.intake import (
    CatalogIngestJob,
    ReviewIngestJob,
    VectorIngestJob,
)
from shelfrank.streaming.leaderboards import (
    MonthlyLeaderboardJob,
    PopularSearchesJob,
    ProductScoresJob,
)
from shelfrank.streaming.runner import replay
from shelfrank.streaming.searches import SearchRequestJob, SavedSearchJob


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage review lines as they arrive, and return the accepted records."""
    job = ReviewIngestJob(spark, new_scratch_path(spark, "review_intake"))
    return replay(Dataset(spark, data_dir)["review_lines"], job)


def stream_embed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode reviews into an empty vector store as they arrive, and return its contents."""
    data = Dataset(spark, data_dir)
    return replay(
        data["reviews"], VectorIngestJob(token_encoder(data), empty_store(data))
    )


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order product lines into the catalog as they arrive, and return the final table."""
    data = Dataset(spark, data_dir)
    job = CatalogIngestJob(
        spark, new_scratch_path(spark, "catalog_intake"), data["products"]
    )
    return replay(data["product_lines"], job)


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top five products per query vector as review vectors arrive."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "standing_searches")
    return replay(
        data["review_vectors"],
        SavedSearchJob(data["query_vectors"], data["products"], output_path),
    )


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each search request once as it arrives, and return all recommendations."""
    data = Dataset(spark, data_dir)
    job = SearchRequestJob(
        exact_recommender(data),
        data["products"],
        new_scratch_path(spark, "request_answers"),
    )
    return replay(data["search_requests"], job)


def stream_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's rating count and average as reviews arrive, then compute the final Bayesian scores."""
    job = ProductScoresJob(spark, new_scratch_path(spark, "product_scores"))
    return replay(Dataset(spark, data_dir)["reviews"], job)


def stream_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five top-rated products per month as reviews arrive, including late data."""
    job = MonthlyLeaderboardJob(spark, new_scratch_path(spark, "monthly_leaders"))
    return replay(Dataset(spark, data_dir)["reviews"], job)


def stream_popular_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ten most frequent search phrases per day as requests arrive."""
    job = PopularSearchesJob(spark, new_scratch_path(spark, "popular_searches"))
    return replay(Dataset(spark, data_dir)["search_requests"], job)
