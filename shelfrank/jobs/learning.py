"""Train and save a model, score with the reloaded model and log holdout metrics."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, when

from shelfrank.defaults import DIMENSION
from shelfrank.execution import (
    estimate_size_bytes,
    materialize,
    materialize_with_metric,
)
from shelfrank.functions.ratings import is_rated
from shelfrank.models.offsets import OffsetModel
from shelfrank.models.prior_search import compare_priors
from shelfrank.models.vector_models import CategoryModel, StarsModel
from shelfrank.operators.joins import Lookup, join_on_id
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.pooling import unit_mean_vectors
from shelfrank.operators.review_ratings import rated_reviews
from shelfrank.session import max_broadcast_bytes

_log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2023, 1, 1, tzinfo=UTC)
HOLDOUT_INTERVAL = 5
CONVERGENCE_TOLERANCE = (
    1e-3  # stop refitting offsets once the relative improvement in fit falls below this
)


def predict_stars(
    reviews: DataFrame,
    vectors: DataFrame,
    model_path: str,
    holdout_start: datetime = HOLDOUT_START,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return a ``predicted_rating`` for each review with a valid vector, using only that vector as input.

    A rated review's ``role`` is ``train`` before ``holdout_start`` and ``test`` on or after it. Reviews
    without a rating or date get ``other``.
    """
    spark = reviews.sparkSession
    rating = col("rating")
    is_holdout = when(is_rated(rating), _is_held_out(holdout_start))
    role = when(is_holdout, "test").when(~is_holdout, "train").otherwise("other")
    labels = reviews.select("review_id", role.alias("role"), "rating")
    # Don't materialize the labels to measure them if their file size already exceeds the broadcast limit.
    if estimate_size_bytes(labels) <= max_broadcast_bytes(spark):
        labels = Lookup(labels).hinted()
    examples = vectors.select("review_id", "embedding").join(labels, "review_id")
    StarsModel.fit(examples.filter(col("role") == "train"), dimension).save(
        spark, model_path
    )

    model = StarsModel.load(spark, model_path)
    predictions = vectors.select(
        "review_id", model.predict(col("embedding")).alias("predicted_rating")
    )
    scored = materialize(predictions).dropna().join(labels, "review_id")
    _log_holdout_rmse(scored.filter(col("role") == "test"), baseline=model.mean)
    return scored.select("review_id", "role", "rating", "predicted_rating")


def predict_categories(
    products: DataFrame,
    vectors: DataFrame,
    model_path: str,
    holdout_interval: int = HOLDOUT_INTERVAL,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return a ``predicted_category`` for each catalog key with valid review vectors, using only those vectors.

    In key order, every ``holdout_interval``-th labelled key gets the ``role`` ``test`` and the rest get
    ``train``. Keys without a category get ``unlabelled``.
    """
    spark = products.sparkSession
    labels = products.groupBy("parent_asin").agg(
        F.min("main_category").alias("main_category")
    )
    features = materialize(
        unit_mean_vectors(vectors, "parent_asin", dimension).join(labels, "parent_asin")
    )
    labelled_keys = features.filter(col("main_category").isNotNull()).select(
        "parent_asin"
    )
    row_numbers = number_rows(labelled_keys, ["parent_asin"], "place", start=1)
    role = when(col("place").isNull(), "unlabelled").when(
        col("place") % holdout_interval == 0, "test"
    )
    examples = join_on_id(features, row_numbers, "parent_asin", "left").withColumn(
        "role", role.otherwise("train")
    )
    CategoryModel.fit(examples.filter(col("role") == "train"), dimension).save(
        model_path
    )

    predictions = CategoryModel.load(spark, model_path).predict(
        features, "parent_asin", dimension
    )
    scored = examples.select("parent_asin", "role", "main_category").join(
        predictions, "parent_asin", "left"
    )
    is_correct = (col("predicted_category") == col("main_category")).cast("double")
    scored, accuracy = materialize_with_metric(
        scored, avg(when(col("role") == "test", is_correct))
    )
    _log.info("Accuracy on held-out products: %s", accuracy)
    return scored


def predict_personal_ratings(
    reviews: DataFrame, model_path: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return a ``predicted_rating`` for reviews on or after ``holdout_start``, training only on earlier ratings."""
    spark = reviews.sparkSession
    is_holdout = _is_held_out(holdout_start)
    ratings = rated_reviews(reviews).filter(col("user_id").isNotNull())
    OffsetModel.fit(
        ratings.filter(~is_holdout), iterations=None, tolerance=CONVERGENCE_TOLERANCE
    ).save(spark, model_path)

    model = OffsetModel.load(spark, model_path)
    holdout = ratings.filter(is_holdout).select(
        "review_id", "user_id", "parent_asin", "rating"
    )
    scored = model.predict(holdout)
    _log_holdout_rmse(scored, baseline=model.mean)
    return scored


def evaluate_priors(
    reviews: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Evaluate each choice of priors on ratings on or after ``holdout_start``, training on earlier ratings."""
    dated_reviews = rated_reviews(reviews).filter(col("posted_at").isNotNull())
    return compare_priors(
        dated_reviews.withColumn("later", _is_held_out(holdout_start))
    )


def _is_held_out(holdout_start: datetime) -> Column:
    return col("posted_at") >= lit(holdout_start)


def _log_holdout_rmse(holdout: DataFrame, baseline: float | None) -> None:
    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("rating"), 2)))

    errors = holdout.agg(rmse(col("predicted_rating")), rmse(lit(baseline))).first()
    _log.info(
        "Root mean squared error on held-out reviews: %s, against %s for the training mean",
        *errors
    )
