"""BM25 keyword search and reciprocal rank fusion with vector search.

Keyword search covers what the encoder misses: out-of-vocabulary names and reviews without an embedding.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    nullif,
    size,
)

from shelfrank.defaults import NEIGHBORS
from shelfrank.execution import materialize, spread
from shelfrank.functions.ratings import score_desc
from shelfrank.functions.text import words
from shelfrank.operators.joins import Lookup, join_lookup
from shelfrank.operators.ordering import top_n_per_group

BM25_K1 = 1.2
BM25_B = 0.75
RRF_RANK_CONSTANT = 60


def keyword_hits(
    queries: DataFrame, reviews: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Rank the top ``k`` reviews for each query's ``text`` by BM25 ``score`` (Robertson et al., 1995).

    Only terms that appear in a query are shuffled. Scores are aggregated by query and review, so a term that
    occurs in every review does not cause skew.
    """
    terms = Lookup(
        queries.select(
            "query_id", explode(array_distinct(words(col("text")))).alias("word")
        )
    )
    docs = spread(reviews.select("review_id", "text")).select(
        "review_id", words(col("text")).alias("words")
    )
    doc_length = nullif(size("words"), lit(0))
    doc_count, avg_doc_length = docs.agg(count(doc_length), avg(doc_length)).first()

    tokens = docs.select("review_id", doc_length.alias("length"), "words").withColumn(
        "word", explode("words")
    )
    postings = materialize(
        terms.joined_to(tokens, "word", "left_semi")
        .groupBy("review_id", "length", "word")
        .count()
    )
    idf = log1p((doc_count - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")
    weighted_terms = join_lookup(terms.rows, postings.groupBy("word").agg(idf), "word")

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(avg_doc_length))
    score = F.sum(
        col("rarity") * (BM25_K1 + 1) * col("count") / (col("count") + length_norm)
    ).alias("score")
    scored = (
        join_lookup(postings, weighted_terms, "word")
        .groupBy("query_id", "review_id")
        .agg(score)
    )
    return top_n_per_group(scored, ["query_id"], [score_desc("score"), "review_id"], k)


def fuse_hits(
    keyword_results: DataFrame, vector_results: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Return each query's top ``k`` reviews by reciprocal rank fusion of both rankings (Cormack et al., 2009)."""
    rankings = {"keyword_rank": keyword_results, "vector_rank": vector_results}
    left, right = (
        hits.select("query_id", "review_id", col("rank").alias(name))
        for name, hits in rankings.items()
    )
    combined = left.unionByName(right, allowMissingColumns=True).repartition("query_id")
    score = F.sum(1 / (RRF_RANK_CONSTANT + coalesce(*rankings))).alias("fused_score")
    fused = combined.groupBy("query_id", "review_id").agg(
        *(F.min(name).alias(name) for name in rankings), score
    )
    top_hits = top_n_per_group(
        fused, ["query_id"], [score_desc("fused_score"), "review_id"], k
    )
    return top_hits.select("query_id", "rank", "review_id", *rankings, "fused_score")
