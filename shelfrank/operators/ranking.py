"""Bayesian ranking across a whole table or within groups of any size.

Each input row has an ``average_rating`` and a ``rating_number``. Priors are estimated from the rows being
ranked: the prior rating is a low quantile of their ratings, and the prior weight is their median rating count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from shelfrank.defaults import PRIOR_QUANTILE, TOP_PRODUCTS
from shelfrank.execution import materialize
from shelfrank.functions.ratings import bayesian_average, score_desc, finite
from shelfrank.operators.columns import lowercase_column_names
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.ordering import number_rows, top_n_per_group
from shelfrank.operators.quantiles import Quantile, exact_quantiles

SCORE = "bayes_average_rating"


def compute_priors(
    df: DataFrame,
    by: Sequence[str] = (),
    quantile: float = PRIOR_QUANTILE,
    frequency: Column | int = 1,
) -> DataFrame:
    """Compute the exact ``prior_rating`` and ``prior_weight`` per group, counting each row ``frequency`` times."""
    prior_quantiles = {
        "prior_rating": Quantile("average_rating", quantile),
        "prior_weight": Quantile("rating_number", 0.5),
    }
    return exact_quantiles(df, prior_quantiles, by, frequency)


def approximate_priors(
    df: DataFrame,
    by: Sequence[str],
    quantile: float = PRIOR_QUANTILE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each group's priors from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.

    ``rated_rows`` and ``counted_rows`` give the exact number of values used for each prior.
    """
    rating = finite(col("average_rating"))
    rating_count = col("rating_number").cast("double")
    return df.groupBy(*by).agg(
        count(rating).alias("rated_rows"),
        count(rating_count).alias("counted_rows"),
        percentile_approx(rating, quantile, accuracy).alias("prior_rating"),
        percentile_approx(rating_count, 0.5, accuracy).alias("prior_weight"),
    )


def score_column() -> Column:
    """Build the Bayesian average expression for rows that already have the prior columns."""
    columns = ("average_rating", "rating_number", "prior_rating", "prior_weight")
    return bayesian_average(*map(col, columns))


def score_with_population_priors(
    df: DataFrame, population_df: DataFrame, quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Add the priors computed from ``population_df`` and the resulting score to every row of ``df``."""
    priors = compute_priors(population_df, quantile=quantile).first().asDict()
    with_priors_df = df.withColumns(
        {name: lit(value).cast("double") for name, value in priors.items()}
    )
    return with_priors_df.withColumn(SCORE, score_column())


def rank_table(
    df: DataFrame, key: str = "parent_asin", quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Add priors, a score and a 1-based ``rank``, ordering by descending score and then ``key``, nulls last.

    Input column names are case-insensitive and are returned in lowercase.
    """
    materialized_df = materialize(lowercase_column_names(df))
    # Use the checkpointed row position as a tiebreaker so the sort can split many duplicates across tasks.
    scored_df = score_with_population_priors(
        materialized_df, materialized_df, quantile
    ).withColumn("_place", monotonically_increasing_id())
    order = [score_desc(SCORE), asc_nulls_last(key), "_place"]
    return number_rows(scored_df, order, "rank", start=1).drop("_place")


def top_products_per_group(
    df: DataFrame,
    group_col: str,
    n: int = TOP_PRODUCTS,
    quantile: float = PRIOR_QUANTILE,
) -> DataFrame:
    """Return the top ``n`` products for each non-null ``group_col`` value, scored with per-group priors."""
    scored_df = join_lookup(
        df, compute_priors(df, [group_col], quantile), group_col
    ).withColumn(SCORE, score_column())
    return top_n_per_group(
        scored_df, [group_col], [score_desc(SCORE), asc_nulls_last("parent_asin")], n
    )
