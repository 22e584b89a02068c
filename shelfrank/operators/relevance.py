"""Evaluation of recommendation rankings against graded relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, log2

from shelfrank.execution import materialize
from shelfrank.operators.candidates import PER_QUERY, Candidates
from shelfrank.operators.ordering import top_n_per_group

# 2 is relevant and 1 is partially relevant. Any other grade, or a missing one, counts as not relevant.
RELEVANT_GRADES = (1, 2)

_QUERY_PRODUCT_KEY = ["query_id", "parent_asin"]


def evaluate_rankings(
    query_ids_df: DataFrame, candidates: Candidates, judgments_df: DataFrame
) -> DataFrame:
    """Compute per-query relevance metrics for the ``bayesian`` ranking and the ``nearest`` (retrieval order) baseline.

    The counts of relevant products overall, among the candidates and in the results show whether recall is lost in
    retrieval or ranking. ``ndcg`` is null for a query with no relevant products. A query-product pair judged more
    than once uses its highest grade, and a duplicate result occupies a rank but adds no gain.
    """
    relevant_df = judgments_df.filter(col("grade").isin(*RELEVANT_GRADES)).dropna(
        subset=_QUERY_PRODUCT_KEY
    )
    grades_df = materialize(
        relevant_df.groupBy(*_QUERY_PRODUCT_KEY).agg(F.max("grade").alias("grade"))
    )
    ideal_df = top_n_per_group(grades_df, PER_QUERY, [desc("grade")], candidates.n)
    retrieved_df = candidates.rows.select(*_QUERY_PRODUCT_KEY, "first_rank").distinct()
    rankings = {
        "bayesian": candidates.ranked(),
        "nearest": top_n_per_group(
            retrieved_df, PER_QUERY, ["first_rank"], candidates.n
        ),
    }

    bayesian_df, nearest_df = (
        df.select(*_QUERY_PRODUCT_KEY, lit(name).alias("ranking"), "rank")
        for name, df in rankings.items()
    )
    hits_df = (
        bayesian_df.union(nearest_df)
        .groupBy(*_QUERY_PRODUCT_KEY, "ranking")
        .agg(F.min("rank").alias("rank"))
        .join(grades_df, _QUERY_PRODUCT_KEY)
    )
    metrics_df = hits_df.groupBy("query_id", "ranking").agg(
        count("*").alias("relevant_listed"), _dcg().alias("gain")
    )
    report_df = query_ids_df.select("query_id")
    for df, metric in (
        (grades_df, count("*").alias("relevant_products")),
        (
            retrieved_df.join(grades_df, _QUERY_PRODUCT_KEY),
            count("*").alias("relevant_candidates"),
        ),
        (ideal_df, _dcg().alias("ideal")),
    ):
        report_df = report_df.join(
            df.groupBy("query_id").agg(metric), "query_id", "left"
        )

    count_cols = ["relevant_products", "relevant_candidates", "relevant_listed"]
    report_df = report_df.withColumn("ranking", explode(lit(list(rankings)))).join(
        metrics_df, ["query_id", "ranking"], "left"
    )
    ndcg = (col("gain") / col("ideal")).alias("ndcg")
    return report_df.fillna(0, [*count_cols, "gain"]).select(
        "query_id", "ranking", *count_cols, ndcg
    )


def _dcg() -> Column:
    return F.sum(col("grade") / log2(col("rank") + 1))
