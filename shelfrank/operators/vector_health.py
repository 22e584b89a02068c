"""Data quality checks for stored vectors, and reconciliation against the reviews table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from shelfrank.defaults import BATCH_ROWS, DIMENSION
from shelfrank.functions.ranges import range_bucket
from shelfrank.functions.text import has_text
from shelfrank.functions.vectors import l2_norm, has_dimension, is_valid_vector

UNIT_LENGTH_TOLERANCE = 0.01


def validity_by_batch(
    vectors: DataFrame, batch_rows: int = BATCH_ROWS, dimension: int = DIMENSION
) -> DataFrame:
    """Count each batch's rows by the first validation check they fail. Valid rows count as ``sound``."""
    vector = col("embedding")
    checks = {
        "null_vectors": vector.isNull(),
        "wrong_length": ~has_dimension(vector, dimension),
        "not_finite": ~is_valid_vector(vector, dimension),
        "not_unit": F.abs(l2_norm(vector) - 1) > UNIT_LENGTH_TOLERANCE,
        "sound": lit(True),
    }
    status = coalesce(
        *[when(predicate, name) for name, predicate in checks.items()]
    ).alias("condition")
    status_counts = vectors.groupBy(
        range_bucket(col("review_id"), batch_rows).alias("batch"), status
    ).count()
    count_exprs = [
        F.sum(col("count") * (col("condition") == name).cast("int")).alias(name)
        for name in checks
    ]
    return status_counts.groupBy("batch").agg(
        F.sum("count").alias("stored_rows"), *count_exprs
    )


def join_reviews_with_store(
    reviews: DataFrame, vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Full outer join reviews and vectors on ``review_id``, returning the review columns and status flags.

    The non-null flags are ``reviewed``, ``stored``, ``same_product``, ``has_vector`` and ``usable``.
    Vectors are reduced to flags during the scan to avoid shuffling them.
    """
    vector_flags = vectors.select(
        "review_id",
        col("parent_asin").alias("stored_asin"),
        lit(True).alias("stored"),
        col("embedding").isNotNull().alias("has_vector"),
        is_valid_vector(col("embedding"), dimension).alias("usable"),
    )
    return (
        reviews.withColumn("reviewed", lit(True))
        .join(vector_flags, "review_id", "full")
        .fillna(False, ["reviewed", "stored", "has_vector", "usable"])
        .withColumn("same_product", col("parent_asin").eqNullSafe(col("stored_asin")))
        .drop("stored_asin")
    )


def audit_store(
    reviews: DataFrame,
    vectors: DataFrame,
    batch_rows: int = BATCH_ROWS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Reconcile stored vectors with reviews, returning one row per review id and ``problem``."""
    review_flags = reviews.select(
        "review_id", "parent_asin", has_text(col("text")).alias("has_text")
    )
    in_both = col("reviewed") & col("stored")
    checks = {
        "missing": ~col("stored"),
        "orphan": ~col("reviewed"),
        "wrong_product": in_both & ~col("same_product"),
        "unusable": in_both & col("has_text") & ~col("usable"),
        "unexpected": in_both & ~col("has_text") & col("has_vector"),
    }
    problem = explode(
        array(*[when(predicate, name) for name, predicate in checks.items()])
    )
    batch = range_bucket(col("review_id"), batch_rows).alias("batch")
    joined = join_reviews_with_store(review_flags, vectors, dimension)
    return joined.select("review_id", problem.alias("problem"), batch).dropna(
        subset="problem"
    )
