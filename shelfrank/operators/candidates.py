"""Rank products from review search hits.

A query's candidates are the catalog rows whose key appears in its hits. Priors are computed from those rows alone,
so a product's score depends on the query. Distance and hit count only affect candidate selection.

The catalog is first filtered to the hit keys and checked for skew. A query usually has a few hundred rows, which
are ranked with a single window. If there is a hot key, a query's rows are never collected into one task: its priors
are computed from bucketed counts, and its top rows are selected before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    percentile,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfrank.defaults import PRIOR_QUANTILE, TOP_PRODUCTS
from shelfrank.execution import materialize_with_count
from shelfrank.functions.ratings import score_desc
from shelfrank.operators.columns import lowercase_column_names
from shelfrank.operators.figures import (
    compact_rating_stats,
    merge_duplicate_stats,
    select_rating_stats,
    tiebreak_order,
)
from shelfrank.operators.joins import Lookup, join_lookup, filter_by_keys
from shelfrank.operators.ordering import number_within_groups, top_n_per_group
from shelfrank.operators.ranking import SCORE, compute_priors, score_column

# A key with more rows than this is a hot key.
FEW_ROWS_PER_KEY = 64
# Skew is negligible while the number of hit keys times catalog rows is at most this.
FEW_PAIRS = 2**24

PER_QUERY = ("query_id",)
RECOMMENDATION_COLUMNS = ("query_id", "rank", "parent_asin", SCORE)


def aggregate_hits_by_product(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per query and product, with its ``hit_count`` and nearest review."""
    return (
        hits.filter(col("parent_asin").isNotNull())
        .groupBy("query_id", "parent_asin")
        .agg(
            F.count("*").alias("hit_count"),
            F.min("distance").alias("best_distance"),
            F.min("rank").alias("first_rank"),
            min_by("review_id", "rank").alias("review_id"),
        )
    )


@dataclass(frozen=True)
class Candidates:
    """The candidate products for each query.

    ``rows`` is :func:`aggregate_hits_by_product` joined to the :mod:`rating stats <shelfrank.operators.figures>`.
    Keys missing from the catalog are dropped. The rows are sufficient to find each query's top ``n``, or to rank all
    candidates if ``n`` is ``None``.
    """

    rows: DataFrame
    is_crowded: bool
    n: int | None
    quantile: float
    ties: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        hits: DataFrame,
        products: DataFrame,
        n: int = TOP_PRODUCTS,
        quantile: float = PRIOR_QUANTILE,
        filtered_by: Sequence[str] = (),
    ) -> "Candidates":
        """Build candidates from search hits and the catalog.

        ``filtered_by`` lists extra catalog columns that the caller will use to filter out some of a key's rows.
        """
        keys = Lookup(aggregate_hits_by_product(hits))
        stats_df = select_rating_stats(
            filter_by_keys(products, keys, "parent_asin"), filtered_by
        )
        return cls.among(
            keys,
            *materialize_with_count(stats_df),
            n,
            quantile,
            whole_keys=not filtered_by
        )

    @classmethod
    def among(
        cls,
        keys: Lookup,
        stats_df: DataFrame,
        count: int,
        n: int | None,
        quantile: float,
        whole_keys: bool = True,
    ) -> "Candidates":
        """Build candidates from the hit ``keys`` and their materialized, uncompacted ``stats_df`` of ``count`` rows."""
        is_skewed = _has_hot_key(stats_df, count * keys.count)
        if is_skewed and n is not None:
            compacted_df = (
                compact_rating_stats(stats_df, keys.rows, n, quantile)
                if whole_keys
                else merge_duplicate_stats(stats_df, n)
            )
            stats_df, count = materialize_with_count(compacted_df)
            is_skewed = _has_hot_key(stats_df, count * keys.count)
        return cls(keys.joined_to(stats_df, "parent_asin"), is_skewed, n, quantile)

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Candidates":
        return replace(self, rows=transform(self.rows))

    def summary(self) -> DataFrame:
        """Return each query's number of ``candidates`` and the priors computed from them."""
        by_query = self.rows.groupBy("query_id")
        candidate_count = F.sum("copies").alias("candidates")
        if self.is_crowded:
            return by_query.agg(candidate_count).join(
                compute_priors(self.rows, PER_QUERY, self.quantile, col("copies")),
                "query_id",
            )
        return by_query.agg(
            candidate_count,
            *(prior.alias(name) for name, prior in self._gathered_priors().items())
        )

    def ranked(
        self, group_cols: Sequence[str] = PER_QUERY, first_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Return each query's top rows with priors, score and 1-based ``rank``, ranked by ``first_by``, then score."""
        sort_order = [
            *first_by,
            score_desc(SCORE),
            "parent_asin",
            *tiebreak_order(),
            *self.ties,
        ]
        df = self.rows.withColumn("_query", struct(*group_cols))
        if self.is_crowded:
            df = join_lookup(
                df,
                compute_priors(df, ["_query"], self.quantile, col("copies")),
                "_query",
            )
        else:
            query_window = Window.partitionBy(*group_cols)
            df = df.withColumns(
                {
                    name: prior.over(query_window)
                    for name, prior in self._gathered_priors().items()
                }
            )
        scored_df = df.filter("listed").withColumn(SCORE, score_column())
        if self.n is not None:
            ranked_df = top_n_per_group(scored_df, group_cols, sort_order, self.n)
        elif self.is_crowded:
            ranked_df = number_within_groups(
                scored_df, "_query", "rank", sort_order
            ).withColumn("rank", col("rank").cast("int"))
        else:
            ranked_df = scored_df.withColumn(
                "rank",
                row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_order)),
            )
        return ranked_df.drop("_query")

    def _gathered_priors(self) -> dict[str, Column]:
        return {
            "prior_rating": percentile("average_rating", self.quantile, col("copies")),
            "prior_weight": percentile("rating_number", 0.5, col("copies")),
        }


def recommend(
    hits: DataFrame,
    products: DataFrame,
    n: int = TOP_PRODUCTS,
    quantile: float = PRIOR_QUANTILE,
) -> DataFrame:
    """Return the key and score of the top ``n`` products among each query's hits."""
    return (
        Candidates.of(hits, products, n, quantile)
        .ranked()
        .select(*RECOMMENDATION_COLUMNS)
    )


def recommend_catalog_rows(
    hits: DataFrame,
    products: DataFrame,
    n: int | None = TOP_PRODUCTS,
    quantile: float = PRIOR_QUANTILE,
) -> DataFrame:
    """Like :func:`recommend`, but include all catalog columns with lowercase names. ``n=None`` ranks all candidates."""
    return rank_catalog_rows(
        Lookup(aggregate_hits_by_product(hits)), products, n, quantile
    )


def rank_catalog_rows(
    keys: Lookup, products: DataFrame, n: int | None, quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Like :func:`recommend_catalog_rows`, but start from the aggregated hit ``keys``.

    The catalog is scanned once. Ranking uses only three of its columns, and the wide ones are joined back afterwards.
    """
    products = lowercase_column_names(products)
    # Break ties between rows with identical rating stats by a hash of the row.
    row_id = struct(xxhash64(to_json(struct("*"))), monotonically_increasing_id())
    matched_products = Lookup(
        filter_by_keys(products, keys, "parent_asin").withColumn("_row", row_id)
    )
    candidates = Candidates.among(
        keys,
        select_rating_stats(matched_products.rows, ["_row"]),
        matched_products.count,
        n,
        quantile,
    )
    ranked_df = (
        replace(candidates, ties=("_row",))
        .ranked()
        .select("query_id", "rank", SCORE, "_row")
    )
    return matched_products.joined_to(ranked_df, "_row").drop("_row")


def compare_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each product's best rank per query between two sets of recommendations."""
    combined_df = before.select(
        "query_id", "parent_asin", col("rank").alias("rank_before")
    ).unionByName(
        after.select("query_id", "parent_asin", col("rank").alias("rank_after")),
        allowMissingColumns=True,
    )
    old_rank = F.min("rank_before")
    new_rank = F.min("rank_after")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank == new_rank, "same")
    )
    return combined_df.groupBy("query_id", "parent_asin").agg(
        old_rank.alias("rank_before"),
        new_rank.alias("rank_after"),
        movement.otherwise("moved").alias("movement"),
    )


def _has_hot_key(stats_df: DataFrame, num_pairs: int) -> bool:
    hot_keys = (
        stats_df.groupBy("parent_asin").count().filter(col("count") > FEW_ROWS_PER_KEY)
    )
    return num_pairs > FEW_PAIRS and not hot_keys.isEmpty()
