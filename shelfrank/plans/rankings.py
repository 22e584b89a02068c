"""Search-independent Bayesian rankings: catalog-wide, by category, by seller and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfrank.operators import review_ratings
from shelfrank.operators.catalog import explode_categories, aggregate_store_ratings
from shelfrank.operators.ranking import (
    SCORE,
    approximate_priors,
    top_products_per_group,
    rank_table,
    score_with_population_priors,
)
from shelfrank.plans._inputs import stored
from shelfrank.sources.dataset import Dataset

_FIGURES = ("rating_number", "average_rating")


def rank_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every catalog row using catalog-wide priors."""
    ranked = rank_table(
        Dataset(spark, data_dir)["products"].select("parent_asin", *_FIGURES)
    )
    return ranked.select("rank", "parent_asin", SCORE, "prior_rating", "prior_weight")


def rank_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category using per-category priors."""
    product_categories = explode_categories(Dataset(spark, data_dir)["products"])
    category_counts = product_categories.groupBy("category").agg(
        count("*").alias("candidates")
    )
    top_products = top_products_per_group(product_categories, "category").join(
        category_counts, "category"
    )
    return top_products.select("category", "rank", "parent_asin", SCORE, "candidates")


def rank_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by the aggregated ratings of their products."""
    ranked = rank_table(
        aggregate_store_ratings(Dataset(spark, data_dir)["products"]), key="store"
    )
    return ranked.select("store", "rank", *_FIGURES, SCORE)


def rank_from_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by review ratings, keeping only the latest rating per user and product."""
    ratings = review_ratings.deduplicate_user_ratings(
        Dataset(spark, data_dir)["reviews"]
    )
    return rank_table(review_ratings.product_ratings(ratings)).select(
        "parent_asin", "rank", *_FIGURES, SCORE
    )


def monthly_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative score for every month it was reviewed, using catalog-wide priors."""
    data = Dataset(spark, data_dir)
    history = score_with_population_priors(
        review_ratings.cumulative_monthly_ratings(data["reviews"]), data["products"]
    )
    return history.select("parent_asin", "review_month", *_FIGURES, SCORE)


def approx_category_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the priors of each main category in a single pass with bounded memory."""
    return approximate_priors(Dataset(spark, data_dir)["products"], ["main_category"])


def approx_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per product by merging stored per-batch sketches."""
    sketches = review_ratings.user_sketches(Dataset(spark, data_dir)["reviews"])
    return review_ratings.merge_user_sketches(stored(sketches, "user_sketches"))
