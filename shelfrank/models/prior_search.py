"""Grid search over the Bayesian average's priors, scored by how well earlier ratings predict later ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from shelfrank.execution import materialize
from shelfrank.functions.ratings import round_score
from shelfrank.operators.quantiles import Quantile, exact_quantiles
from shelfrank.operators.ranking import score_column

PRIOR_QUANTILES = (0.25, 0.5)
PRIOR_WEIGHTS = (0, 1, 2, 5, 10, 20, 50, 100)


def compare_priors(
    reviews: DataFrame,
    quantiles: Sequence[float] = PRIOR_QUANTILES,
    weights: Sequence[int] = PRIOR_WEIGHTS,
) -> DataFrame:
    """Compute the holdout ``rmse`` for each combination of prior quantile and weight, and flag the ``best``.

    ``reviews`` has ``parent_asin``, ``rating`` and a boolean ``later`` that marks the holdout set. It is scanned once:
    a product's squared error is derived from the count, mean and variance of its holdout ratings.
    """
    train_rating = when(~col("later"), col("rating"))
    holdout_rating = when(col("later"), col("rating"))
    product_stats = materialize(
        reviews.groupBy("parent_asin").agg(
            count(train_rating).alias("rating_number"),
            avg(train_rating).alias("average_rating"),
            count(holdout_rating).alias("later_count"),
            avg(holdout_rating).alias("later_mean"),
            var_pop(holdout_rating).alias("later_variance"),
        )
    )
    quantile_specs = {
        f"prior_{i}": Quantile("average_rating", p) for i, p in enumerate(quantiles)
    }
    param_grid = [
        struct(
            lit(float(quantile)).alias("prior_quantile"),
            lit(weight).alias("prior_weight"),
            lit(prior_rating).cast("double").alias("prior_rating"),
        )
        for quantile, prior_rating in zip(
            quantiles, exact_quantiles(product_stats, quantile_specs).first()
        )
        for weight in weights
    ]

    mean_error = coalesce(score_column(), "prior_rating") - col("later_mean")
    squared_error = col("later_count") * (
        mean_error * mean_error + col("later_variance")
    )
    metrics_df = (
        product_stats.filter(col("later_count") > 0)
        .select("*", inline(array(*param_grid)))
        .filter(col("prior_rating").isNotNull())
        .groupBy("prior_quantile", "prior_weight", "prior_rating")
        .agg(sqrt(F.sum(squared_error) / F.sum("later_count")).alias("rmse"))
    )
    sort_key = struct(
        round_score(col("rmse")).alias("rmse"), "prior_weight", "prior_quantile"
    )
    return metrics_df.withColumn(
        "best", sort_key == metrics_df.agg(F.min(sort_key)).scalar()
    )
