"""Queries that train and apply models on review ratings, text and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.encoders.training import train_token_weights
from shelfrank.jobs import learning
from shelfrank.models.linear import fit_principal_directions
from shelfrank.models.offsets import OffsetModel
from shelfrank.models.vector_models import reduce_vectors
from shelfrank.operators.review_ratings import rated_reviews
from shelfrank.plans._inputs import stored
from shelfrank.session import new_scratch_path
from shelfrank.sources.dataset import Dataset

REDUCED_DIMENSION = 64


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating adjusted for reviewer bias."""
    user_ratings = rated_reviews(Dataset(spark, data_dir)["reviews"]).filter(
        col("user_id").isNotNull()
    )
    return OffsetModel.fit(user_ratings).adjusted_ratings()


def predict_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each review since 2023 from earlier ratings of its user and product."""
    reviews = Dataset(spark, data_dir)["reviews"]
    return learning.predict_personal_ratings(
        reviews, new_scratch_path(spark, "offset_model")
    )


def predict_rating_from_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's rating from its vector, using a model trained on reviews before 2023."""
    data = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "stars_model")
    return learning.predict_stars(data["reviews"], data["review_vectors"], model_dir)


def predict_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's main category from its review vectors, holding out every fifth product."""
    data = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "category_model")
    return learning.predict_categories(
        data["products"], data["review_vectors"], model_dir
    )


def fit_prior_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate Bayesian priors by their prediction error on ratings since 2023."""
    return learning.evaluate_priors(Dataset(spark, data_dir)["reviews"])


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project review vectors onto their top 64 principal components, and save the vectors and the projection."""
    vectors = Dataset(spark, data_dir)["review_vectors"].select(
        "review_id", "embedding"
    )
    projection = fit_principal_directions(vectors, REDUCED_DIMENSION)
    projection.save(spark, new_scratch_path(spark, "projection"))
    return stored(reduce_vectors(vectors, projection), "reduced_vectors")


def train_review_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train token weights on the review text and write them with the ``encoder_tokens`` schema."""
    return stored(
        train_token_weights(Dataset(spark, data_dir)["reviews"]), "encoder_tokens"
    )
