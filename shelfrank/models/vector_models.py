"""Embedding-based models: dimensionality reduction, review rating regression and product category classification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, lit, sqrt
from pyspark.sql.types import DoubleType

from shelfrank.blocks import to_list_array, read_blocks, squared_norms
from shelfrank.defaults import DIMENSION
from shelfrank.execution import materialize_with_metric
from shelfrank.functions.ratings import clip_rating
from shelfrank.functions.vectors import l2_norm
from shelfrank.models.linear import LinearMap, fit_ridge, fit_whitening
from shelfrank.operators.pooling import mean_vectors
from shelfrank.schemas import VECTOR, concat_schemas, struct_of
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.tasks import map_batches

RIDGE_PENALTY = 0.5


def reduce_vectors(vectors: DataFrame, projection: LinearMap) -> DataFrame:
    """Return each valid vector's ``reduced`` coordinates and its squared distance to the projection's centre."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, projection.inputs, rows=1):
            yield from block.with_columns(
                centered_square=squared_norms(block.matrix - projection.centre),
                reduced=to_list_array(
                    projection.apply(block.matrix).astype(np.float32)
                ),
            )

    added_schema = struct_of(centered_square=DoubleType(), reduced=VECTOR)
    return map_batches(
        vectors, project, concat_schemas(vectors.drop("embedding").schema, added_schema)
    )


@dataclass(frozen=True)
class StarsModel:
    """Ridge regression that predicts a review's star rating from its embedding."""

    linear: LinearMap

    @classmethod
    def fit(cls, train_df: DataFrame, dimension: int = DIMENSION) -> "StarsModel":
        """Fit the model on rows with an ``embedding`` and a ``rating``."""
        df = train_df.select("rating", "embedding")
        return cls(
            fit_ridge(
                df, lambda block: block.column("rating"), 1, RIDGE_PENALTY, dimension
            )
        )

    @property
    def mean(self) -> float:
        """The mean rating of the training data."""
        return float(self.linear.offset[0])

    def predict(self, vector: Column) -> Column:
        """Return the predicted rating clipped to [1, 5], or null for an invalid vector."""
        return clip_rating(self.linear.of(vector)[0])

    def save(self, spark: SparkSession, path: str) -> None:
        self.linear.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StarsModel":
        return cls(LinearMap.load(spark, path))


@dataclass(frozen=True)
class CategoryModel:
    """One-vs-rest ridge classifier that predicts the highest-scoring category for a product's embedding.

    ``regressions`` holds the ``weights`` and ``intercept`` per ``category``, as a DataFrame so that it scales to any
    number of categories.
    """

    regressions: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, dimension: int = DIMENSION) -> "CategoryModel":
        """Fit one regression per category on rows with a ``main_category`` and an ``embedding``.

        Given the global scatter matrix, each regression needs only its category's row count and mean vector.
        """
        whitening = fit_whitening(train_df, RIDGE_PENALTY, dimension)
        centroids, total_count = materialize_with_metric(
            mean_vectors(train_df, "main_category", dimension), F.sum("vector_count")
        )

        def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches, dimension):
                counts = block.column("vector_count")
                weights = counts[:, None] * whitening.apply(block.matrix)
                intercepts = counts / total_count - weights @ whitening.centre
                yield from block.with_columns(
                    weights=to_list_array(weights), intercept=intercepts
                )

        schema = "category string, vector_count bigint, weights array<double>, intercept double"
        return cls(
            map_batches(
                centroids.withColumnRenamed("main_category", "category"), solve, schema
            )
        )

    def predict(self, df: DataFrame, key: str, dimension: int = DIMENSION) -> DataFrame:
        """Return the ``predicted_category`` for each unique ``key`` with a valid ``embedding``.

        The result is empty if the model has no categories.

        Appending one coordinate turns the highest score into the smallest distance (Bachrach et al., 2014), so the
        exact nearest-neighbour join finds it for any number of categories.
        """
        norm_term = l2_norm(col("weights")) ** 2 + 2 * col("intercept")
        max_norm_term = self.regressions.agg(F.max(norm_term)).first()[0]
        augmented_weights = array_append(
            "weights", sqrt(lit(max_norm_term) - norm_term)
        ).alias("embedding")
        categories = self.regressions.select(
            col("category").alias("predicted_category"), augmented_weights
        )
        queries = df.select(key, array_append("embedding", lit(0).cast("float"))).toDF(
            "query_id", "embedding"
        )
        nearest_df = nearest_neighbors(
            queries,
            categories,
            SearchSpec(1, item_id="predicted_category", dimension=dimension + 1),
        )
        return nearest_df.select(col("query_id").alias(key), "predicted_category")

    def save(self, path: str) -> None:
        self.regressions.write.parquet(f"{path}/regressions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        return cls(spark.read.parquet(f"{path}/regressions"))
