"""Select and compact the catalog's rating stats for ranking.

A stats row has two roles: it contributes to the priors with weight ``copies``, and it can be recommended if
``listed`` is true. Catalog keys may have any number of duplicates, so for a hot key the roles are split: a few
weighted rows represent the key in the priors, and only rows that could rank in the top n are listed. Every query
that hits the key then processes only those rows. No step here collects all of a key's rows into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.functions.ratings import finite
from shelfrank.operators.joins import ROWS_PER_SALT, Lookup, join_lookup
from shelfrank.operators.ordering import first_per_group
from shelfrank.operators.quantiles import Quantile, exact_quantiles

FIGURES = ("parent_asin", "average_rating", "rating_number")


def tiebreak_order() -> list[Column]:
    """Return the sort order that breaks ties between rows with the same score and key."""
    return [desc_nulls_last("rating_number"), desc_nulls_last("average_rating")]


def select_rating_stats(
    products: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select each row's rating stats and any ``extra_cols``."""
    stats_df = products.select(*FIGURES, *extra_cols).withColumn(
        "average_rating", finite(col("average_rating"))
    )
    return stats_df.withColumns({"copies": lit(1).cast("long"), "listed": lit(True)})


def merge_duplicate_stats(stats_df: DataFrame, n: int) -> DataFrame:
    """Keep at most ``n`` duplicates of each row in uncompacted ``stats_df``, recording the full count in ``copies``."""
    merged_df = stats_df.groupBy(*stats_df.drop("copies").columns).agg(
        count("*").alias("copies")
    )
    exploded_df = merged_df.withColumn(
        "_copy", explode(sequence(lit(1), least("copies", lit(n))))
    )
    return exploded_df.withColumn(
        "copies", when(col("_copy") == 1, col("copies")).otherwise(0)
    ).drop("_copy")


def compact_rating_stats(
    stats_df: DataFrame, query_keys: DataFrame, n: int, quantile: float
) -> DataFrame:
    """Reduce uncompacted ``stats_df`` to fewer rows that give exactly the same priors and top ``n`` scores.

    This holds for each query's keys in ``query_keys`` (query_id, parent_asin), and for any subset of them.
    """
    rating_count = col("rating_number")
    count_exprs = {
        "rows": count("*"),
        "sound": count_if(rating_count >= 0),
        "negative": count_if(rating_count < 0),
    }
    key_counts = Lookup(
        stats_df.groupBy("parent_asin").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    query_totals = (
        key_counts.joined_to(query_keys, "parent_asin")
        .groupBy("query_id")
        .sum("rows", "negative")
    )
    max_rows, max_negative = (
        value or 0
        for value in query_totals.agg(
            F.max("sum(rows)"), F.max("sum(negative)")
        ).first()
    )
    with_counts = key_counts.joined_to(stats_df, "parent_asin")

    # The score is monotonic in the rating count unless that count, or the median count, is negative.
    is_monotonic = (rating_count >= 0) & (col("sound") > max_negative + 1)
    has_score = rating_count.isNotNull() & col("average_rating").isNotNull()
    scored_df = _prune_dominated_rows(
        with_counts.filter(has_score & is_monotonic), n
    ).unionByName(with_counts.filter(has_score & ~is_monotonic))
    unscored_df = first_per_group(
        with_counts.filter(~has_score),
        ["parent_asin"],
        [*tiebreak_order(), *stats_df.columns],
        n,
    )
    eligible_df = first_per_group(scored_df, FIGURES, stats_df.columns, n).unionByName(
        unscored_df
    )
    eligible_df = eligible_df.select(stats_df.columns).withColumn("copies", lit(0))
    weighted_df = _clamp_to_quantile_bounds(
        with_counts, max_rows - col("rows") + 1, quantile
    ).withColumn("listed", lit(False))
    return eligible_df.unionByName(weighted_df, allowMissingColumns=True)


def _clamp_to_quantile_bounds(
    stats_df: DataFrame, rank_margin: Column, quantile: float
) -> DataFrame:
    """Clamp each key's stats to the range a pooled quantile can take, and count identical rows as ``copies``.

    Pooling with other rows shifts a quantile's rank within the key by at most the number of those rows, which is less
    than ``rank_margin``. For values outside that range, it only matters whether they are above or below it.
    """
    probabilities = {"average_rating": quantile, "rating_number": 0.5}
    quantile_specs = {
        f"{bound}_{column}": Quantile(column, probability, shift)
        for column, probability in probabilities.items()
        for bound, shift in (("low", -rank_margin), ("high", rank_margin))
    }
    rating = least(
        greatest("average_rating", "low_average_rating"), "high_average_rating"
    )
    rating_count = least(
        greatest("rating_number", floor("low_rating_number")),
        ceil("high_rating_number"),
    )
    clamped_cols = [
        when(col(name).isNotNull(), value).alias(name)
        for name, value in zip(probabilities, (rating, rating_count))
    ]
    with_bounds = join_lookup(
        stats_df,
        exact_quantiles(stats_df, quantile_specs, ["parent_asin"]),
        "parent_asin",
    )
    return with_bounds.groupBy("parent_asin", *clamped_cols).agg(
        count("*").alias("copies")
    )


def _prune_dominated_rows(stats_df: DataFrame, n: int) -> DataFrame:
    """Return a superset of the rows that could rank in their key's top ``n`` under some priors.

    A higher rating count raises the score of a rating above the prior and lowers that of one below it. A row is
    therefore dominated if, among rows rated at least as highly, ``n`` have an equal or higher count and ``n`` have an
    equal or lower count. Any subset of the key's rows can prove this, so each salt bucket is pruned independently.
    """
    num_salts = ceil(col("rows") / ROWS_PER_SALT)
    salted_key = ["parent_asin", "_share"]
    salted_df = stats_df.withColumn(
        "_share", pmod(xxhash64(*FIGURES, spark_partition_id()), num_salts)
    )
    salted_df = salted_df.repartition(*salted_key).withColumn("_contender", lit(False))
    for signed_count in (col("rating_number"), -col("rating_number")):
        sort_order = [desc("average_rating"), signed_count.desc(), *stats_df.columns]
        has_n_rows = (
            row_number().over(
                Window.partitionBy(*salted_key, "average_rating").orderBy(*sort_order)
            )
            >= n
        )
        preceding_window = (
            Window.partitionBy(*salted_key)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_threshold = coalesce(
            signed_count > F.max("_reached_by_n").over(preceding_window), lit(True)
        )
        salted_df = salted_df.withColumn(
            "_reached_by_n", when(has_n_rows, signed_count)
        )
        salted_df = salted_df.withColumn(
            "_contender", col("_contender") | exceeds_threshold
        )
    return salted_df.filter("_contender").select(stats_df.columns)
