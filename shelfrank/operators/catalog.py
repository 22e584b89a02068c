"""Product catalog transformations: flattening, text extraction and reconciliation with reviews."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    struct,
    trim,
)

from shelfrank.defaults import DIMENSION
from shelfrank.functions.ratings import finite
from shelfrank.functions.text import (
    comma_joined,
    compact_json,
    has_text,
    without_line_feeds,
)
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.review_ratings import product_ratings

_COLUMN_FLATTENERS = {
    "categories": comma_joined,
    "description": comma_joined,
    "details": without_line_feeds,
    "features": comma_joined,
    "images": compact_json,
    "videos": compact_json,
}


def flatten_products(products: DataFrame) -> DataFrame:
    """Flatten the catalog's array and nested columns to strings for SQL clients."""
    return products.withColumns(
        {name: flatten(col(name)) for name, flatten in _COLUMN_FLATTENERS.items()}
    )


def build_product_texts(products: DataFrame) -> DataFrame:
    """Return each key's distinct ``text`` values: its title, features and description joined by spaces."""
    text_arrays = [
        array("title"),
        coalesce("features", array()),
        coalesce("description", array()),
    ]
    text = array_join(F.filter(concat(*text_arrays), has_text), " ").alias("text")
    return (
        products.select("parent_asin", text)
        .filter(col("parent_asin").isNotNull())
        .distinct()
    )


def explode_categories(products: DataFrame) -> DataFrame:
    """Explode each product into one row of rating stats per distinct non-empty ``category``, dropping null keys."""
    category = explode(array_distinct("categories")).alias("category")
    exploded_df = products.select(
        category, "parent_asin", "average_rating", "rating_number"
    )
    return exploded_df.filter(
        col("parent_asin").isNotNull() & has_text(col("category"))
    )


def aggregate_store_ratings(products: DataFrame) -> DataFrame:
    """Compute the rating count and weighted mean rating per store, after trimming and lowercasing store names."""
    rating = finite(col("average_rating"))
    rating_count = col("rating_number")
    normalized_df = products.withColumn("store", trim(lower("store")))
    rated_df = normalized_df.filter(
        has_text(col("store")) & rating.isNotNull() & (rating_count > 0)
    )
    return rated_df.groupBy("store").agg(
        F.sum(rating_count).alias("rating_number"),
        (F.sum(rating * rating_count) / F.sum(rating_count)).alias("average_rating"),
    )


def key_coverage(
    products: DataFrame,
    reviews: DataFrame,
    vectors: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """For every key in any of the tables, count its rows in each and flag whether a search can return it."""
    one = lit(1)
    is_valid = is_valid_vector(col("embedding"), dimension).cast("int")
    indicator_dfs = [
        products.select("parent_asin", one.alias("catalog_rows")),
        reviews.select("parent_asin", one.alias("review_count")),
        vectors.select(
            "parent_asin", one.alias("stored_vectors"), is_valid.alias("usable_vectors")
        ),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        indicator_dfs,
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined_df.drop("parent_asin").columns
    ]
    is_reachable = (
        col("parent_asin").isNotNull()
        & (col("catalog_rows") > 0)
        & (col("usable_vectors") > 0)
    )
    return (
        combined_df.groupBy("parent_asin")
        .agg(*totals)
        .withColumn("reachable", is_reachable)
    )


def reconcile_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each key's catalog rating stats with those computed from its reviews.

    Keys are deduplicated by keeping the row with the most ratings, then the highest average rating.
    """
    rating_stats = struct(
        col("rating_number").alias("catalog_count"),
        finite(col("average_rating")).alias("catalog_rating"),
    )
    keyed_df = products.filter(col("parent_asin").isNotNull())
    catalog_stats = (
        keyed_df.groupBy("parent_asin")
        .agg(F.max(rating_stats).alias("best"))
        .select("parent_asin", "best.*")
    )
    review_count = coalesce("rating_number", lit(0))
    return catalog_stats.join(product_ratings(reviews), "parent_asin", "left").select(
        *catalog_stats.columns,
        review_count.alias("review_count"),
        col("average_rating").alias("review_rating"),
        (col("catalog_rating") - col("average_rating")).alias("rating_gap"),
        (review_count > coalesce("catalog_count", lit(0))).alias("undercounted"),
    )
