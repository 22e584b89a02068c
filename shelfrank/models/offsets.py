"""Baseline rating predictor: the global mean plus a product offset and a user offset (Koren, 2009).

The offsets (bias terms) are fitted by alternating least squares, each on the other's residuals. Reviews are first
aggregated to one row per user and product. Every later step is a join and an aggregation on that table.
"""

from dataclasses import dataclass
from functools import cache
from itertools import count as count_from

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfrank.execution import materialize, materialize_with_metric
from shelfrank.functions.ratings import clip_rating
from shelfrank.operators.joins import Lookup, find_hot_keys, join_lookup
from shelfrank.sources import filesystem

ITERATIONS = 10
SHRINKAGE = 5  # pseudo-count of neutral reviews that shrinks the offsets of rare keys towards zero


@dataclass(frozen=True)
class OffsetModel:
    """The global ``mean``, plus ``review_count``, ``mean_rating`` and ``offset`` per product and per user."""

    mean: float | None
    products: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        iterations: int | None = ITERATIONS,
        shrinkage: float = SHRINKAGE,
        tolerance: float | None = None,
    ) -> "OffsetModel":
        """Fit the model on reviews, which must have non-null ``user_id``, ``parent_asin`` and ``rating``.

        Fitting stops after ``iterations``, or once the relative gain in the explained sum of squares is at most
        ``tolerance``. Either may be ``None``, but not both.
        """
        if (iterations or 0) < 1 and not tolerance:
            raise ValueError("Offsets need at least one iteration, or a tolerance")
        totals_df = reviews.groupBy("user_id", "parent_asin").agg(
            F.count("*").alias("reviews"), F.sum("rating").alias("stars")
        )
        review_count = F.sum("reviews")
        rating_sum = F.sum("stars")
        pairs_df, mean = materialize_with_metric(totals_df, rating_sum / review_count)
        residual_sum = rating_sum - F.sum(col("reviews") * (lit(mean) + col("offset")))
        offset = (residual_sum / (review_count + shrinkage)).alias("offset")
        agg_exprs = [
            review_count.alias("review_count"),
            (rating_sum / review_count).alias("mean_rating"),
            offset,
        ]

        @cache
        def get_hot_keys(key: str) -> DataFrame:
            return materialize(find_hot_keys(pairs_df, key))

        def join_offsets(offsets: Lookup, key: str) -> DataFrame:
            return offsets.joined_to(
                pairs_df, key, hot=None if offsets.is_small else get_hot_keys(key)
            )

        def sum_squared_offsets(offsets: Lookup, weight: Column | float) -> float:
            return (
                offsets.rows.agg(F.sum(weight * col("offset") ** 2)).first()[0] or 0.0
            )

        with_user_offset = pairs_df.withColumn("offset", lit(0.0))
        explained_ss = 0.0
        for iteration in count_from(1):
            products = Lookup(with_user_offset.groupBy("parent_asin").agg(*agg_exprs))
            users = Lookup(
                join_offsets(products, "parent_asin").groupBy("user_id").agg(*agg_exprs)
            )
            previous_ss = explained_ss
            if tolerance:
                # Reduction in regularized squared error compared with predicting the global mean.
                explained_ss = sum_squared_offsets(
                    users, col("review_count") + shrinkage
                ) - sum_squared_offsets(products, shrinkage)
                explained_ss += (
                    products.rows.agg(F.sum(_squared_error_reduction(mean))).first()[0]
                    or 0.0
                )
            if iteration == iterations or (
                tolerance and explained_ss - previous_ss <= tolerance * explained_ss
            ):
                return cls(mean, products.rows, users.rows)
            with_user_offset = join_offsets(users, "user_id")

    def adjusted_ratings(self) -> DataFrame:
        """Return each product's rating adjusted for user bias."""
        adjusted_rating = (lit(self.mean) + col("offset")).alias("adjusted_rating")
        return self.products.select(
            "parent_asin", "review_count", "mean_rating", adjusted_rating
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` for each row's user and product. Unseen users and products get a zero offset."""
        prediction = lit(self.mean).cast("double")
        joined_df = df
        for key, offsets in (("parent_asin", self.products), ("user_id", self.users)):
            joined_df = join_lookup(
                joined_df,
                offsets.select(key, col("offset").alias(f"_{key}")),
                key,
                "left",
            )
            prediction += coalesce(f"_{key}", lit(0.0))
        return joined_df.select(
            *df.columns, clip_rating(prediction).alias("predicted_rating")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.products.write.parquet(f"{path}/products")
        self.users.write.parquet(f"{path}/users")
        filesystem.write_json(spark, f"{path}/mean.json", self.mean)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        products = spark.read.parquet(f"{path}/products")
        users = spark.read.parquet(f"{path}/users")
        return cls(filesystem.read_json(spark, f"{path}/mean.json"), products, users)


def _squared_error_reduction(mean: float | None) -> Column:
    """Return the reduction in squared error from a key's offset, compared with predicting ``mean``."""
    return (
        col("review_count")
        * col("offset")
        * (2 * (col("mean_rating") - lit(mean)) - col("offset"))
    )
