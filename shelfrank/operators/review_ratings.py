"""Product statistics aggregated from review ratings, using the catalog's column names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    when,
    xxhash64,
)

from shelfrank.defaults import BATCH_ROWS
from shelfrank.functions.ranges import range_bucket
from shelfrank.functions.ratings import is_rated
from shelfrank.functions.times import utc_month

# A sketch has at most 2**14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def rated_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the reviews that have a product ID and a rating from 1 to 5."""
    return reviews_df.filter(col("parent_asin").isNotNull() & is_rated(col("rating")))


def product_ratings(reviews_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each product's ``rating_number`` and ``average_rating``. Also supports streaming DataFrames."""
    grouped = rated_reviews(reviews_df).groupBy("parent_asin", *extra_group_cols)
    return grouped.agg(
        count("*").alias("rating_number"), avg("rating").alias("average_rating")
    )


def monthly_ratings(reviews_df: DataFrame) -> DataFrame:
    """Compute :func:`product_ratings` per UTC ``review_month``, excluding reviews without a timestamp."""
    dated_df = reviews_df.filter(col("posted_at").isNotNull())
    return product_ratings(
        dated_df.withColumn("review_month", utc_month(col("posted_at"))), "review_month"
    )


def cumulative_monthly_ratings(reviews_df: DataFrame) -> DataFrame:
    """Compute each product's cumulative rating count and average for every month in which it was reviewed.

    The window runs over one pre-aggregated row per month, regardless of how many reviews a product has.
    """
    window = Window.partitionBy("parent_asin").orderBy("review_month")
    running_count = F.sum("rating_number").over(window)
    running_sum = F.sum(col("rating_number") * col("average_rating")).over(window)
    return monthly_ratings(reviews_df).select(
        "parent_asin",
        "review_month",
        running_count.alias("rating_number"),
        (running_sum / running_count).alias("average_rating"),
    )


def deduplicate_user_ratings(reviews_df: DataFrame) -> DataFrame:
    """Keep the latest ``rating`` per user and product. All anonymous reviews are kept."""
    anonymous_review_id = when(col("user_id").isNull(), col("review_id"))
    latest_rating = F.max(struct("posted_at", "review_id", "rating"))["rating"].alias(
        "rating"
    )
    deduped_df = (
        rated_reviews(reviews_df)
        .groupBy("parent_asin", "user_id", anonymous_review_id)
        .agg(latest_rating)
    )
    return deduped_df.select("parent_asin", "rating")


def user_sketches(reviews_df: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Compute the exact ``review_count`` and a HyperLogLog sketch of user IDs per product and review batch."""
    # Hash the ID because sketches ignore empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return (
        reviews_df.filter(col("parent_asin").isNotNull())
        .groupBy(
            "parent_asin", range_bucket(col("review_id"), batch_rows).alias("batch")
        )
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg(user_hash, SKETCH_PRECISION).alias("users"),
        )
    )


def merge_user_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge each product's sketches into a total ``review_count`` and an approximate count of distinct ``reviewers``."""
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return sketches_df.groupBy("parent_asin").agg(
        F.sum("review_count").alias("review_count"), estimate.alias("reviewers")
    )
