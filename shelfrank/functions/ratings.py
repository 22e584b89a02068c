"""Column expressions for ratings and Bayesian average scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when

MIN_RATING = 1.0
MIN_FAVOURABLE_RATING = 4.0
MAX_RATING = 5.0

# Scores are compared at this precision so that floating-point error does not affect the ranking.
SCORE_DECIMALS = 9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def is_rated(rating: Column) -> Column:
    """Check whether a rating is between one and five stars, inclusive."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_favourable(rating: Column) -> Column:
    """Check whether a rating is between four and five stars, inclusive."""
    return rating.between(MIN_FAVOURABLE_RATING, MAX_RATING)


def clip_rating(rating: Column) -> Column:
    """Clip a predicted rating to the valid range, preserving nulls."""
    clipped = when(rating < MIN_RATING, MIN_RATING).when(
        rating > MAX_RATING, MAX_RATING
    )
    return clipped.otherwise(rating)


def bayesian_average(
    rating: Column, rating_count: Column, prior_rating: Column, prior_weight: Column
) -> Column:
    """Average ``rating`` and ``prior_rating``, weighted by ``rating_count`` and ``prior_weight`` respectively.

    Products with few ratings shrink toward the prior, so a single five-star rating cannot dominate the
    ranking. Returns null if an input is missing or the weights sum to zero.
    """
    weighted_sum = finite(rating) * rating_count + prior_rating * prior_weight
    return nanvl(try_divide(weighted_sum, rating_count + prior_weight), lit(None))


def round_score(score: Column) -> Column:
    """Round a score to the precision used for comparisons."""
    return F.round(score, SCORE_DECIMALS)


def score_desc(score_col: str) -> Column:
    """Return a sort expression for the rounded score, descending with nulls last."""
    return round_score(col(score_col)).desc_nulls_last()
