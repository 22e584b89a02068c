"""Recommendation queries: rank the products of a query's nearest reviews by Bayesian average rating."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, greatest, lit

from shelfrank.encoders.base import EncoderMismatch
from shelfrank.encoders.tokens import TokenEncoder
from shelfrank.execution import materialize, spread
from shelfrank.functions.ratings import round_score, is_favourable
from shelfrank.functions.text import has_text
from shelfrank.functions.vectors import normalized
from shelfrank.jobs import recommend as jobs
from shelfrank.jobs.deliveries import upsert_product_records, open_review_table
from shelfrank.jobs.embedding import embed_all
from shelfrank.jobs.end_to_end import recommend_from_deliveries
from shelfrank.jobs.ingest import parse_delivery
from shelfrank.jobs.refresh import refresh
from shelfrank.operators.candidates import (
    RECOMMENDATION_COLUMNS,
    Candidates,
    aggregate_hits_by_product,
    compare_rankings,
    recommend,
)
from shelfrank.operators.joins import Lookup, fetch_columns, join_on_id, filter_by_keys
from shelfrank.operators.ranking import SCORE
from shelfrank.operators.records import accepted_records
from shelfrank.operators.relevance import evaluate_rankings
from shelfrank.plans._inputs import (
    empty_store,
    exact_recommender,
    published_products,
    query_vector_hits,
    stored,
    token_encoder,
    usable_query_ids,
    copy_vector_store,
)
from shelfrank.schemas import PRODUCTS
from shelfrank.search.filters import recommend_filtered
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.session import new_scratch_path, unique_name
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.vector_store import read_vectors_for_encoder

SWEPT_NEIGHBOR_COUNTS = (10, 50, 100, 500, 2000)


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per text query, with all columns of the staged catalog."""
    data = Dataset(spark, data_dir)
    paths = data.path("review_vectors"), data.path("products")
    top_products = jobs.recommend_from_files(
        data["search_queries"], token_encoder(data), *paths
    )
    return top_products.select("query_id", "rank", SCORE, *PRODUCTS.names)


def recommend_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates for each text query, with flattened columns from the SQL table."""
    data = Dataset(spark, data_dir)
    return exact_recommender(data).recommend_from_table(
        data["search_queries"], published_products(data)
    )


def raw_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, embed and publish the raw deliveries, then return the top five products per text query."""
    data = Dataset(spark, data_dir)
    inputs = (
        data["review_lines"],
        data["product_lines"],
        data["search_queries"],
        token_encoder(data),
    )
    top_products = recommend_from_deliveries(
        *inputs, new_scratch_path(spark, "deliveries"), unique_name("products")
    )
    return top_products.select(*RECOMMENDATION_COLUMNS, "title")


def recommend_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per query vector."""
    data = Dataset(spark, data_dir)
    return recommend(query_vector_hits(data), data["products"])


def candidate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products in each query vector's hits, with their catalog row counts."""
    data = Dataset(spark, data_dir)
    lookup = Lookup(
        aggregate_hits_by_product(query_vector_hits(data)).drop("review_id")
    )
    catalog_counts = (
        filter_by_keys(data["products"], lookup, "parent_asin")
        .groupBy("parent_asin")
        .count()
    )
    with_counts = lookup.rows.join(catalog_counts, "parent_asin", "left")
    return with_counts.select(
        *lookup.rows.columns, coalesce("count", lit(0)).alias("catalog_rows")
    )


def ranking_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's candidate count and the prior rating and weight derived from its candidates."""
    data = Dataset(spark, data_dir)
    return (
        usable_query_ids(data)
        .join(_candidates(data).summary(), "query_id", "left")
        .fillna({"candidates": 0})
    )


def recommend_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per logged search request and write the results to a table."""
    data = Dataset(spark, data_dir)
    return stored(
        exact_recommender(data).answer(data["search_requests"], data["products"]),
        "answers",
    )


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's impressions, first-place rankings and distinct users across the search log."""
    data = Dataset(spark, data_dir)
    requests = data["search_requests"]
    products = data["products"]
    return jobs.compute_product_exposure(
        exact_recommender(data).answer(requests, products), requests, products
    )


def recommend_with_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products that match each text query's category and maximum price filters."""
    data = Dataset(spark, data_dir)
    queries = token_encoder(data).encode(data["search_queries"])
    return recommend_filtered(queries, data["review_vectors"], data["products"])


def recommend_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per query vector, each with the text of its nearest review."""
    data = Dataset(spark, data_dir)
    top_products = (
        _candidates(data).ranked().withColumnRenamed("best_distance", "distance")
    )
    recommendations = top_products.select(
        *RECOMMENDATION_COLUMNS, "hit_count", "review_id", "distance"
    )
    return fetch_columns(
        recommendations, data["reviews"].select("review_id", "text"), "review_id"
    )


def recommend_from_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per query vector, using only verified reviews of four stars or more."""
    data = Dataset(spark, data_dir)
    positive_reviews = data["reviews"].filter(
        is_favourable(col("rating")) & col("verified_purchase")
    )
    vectors = join_on_id(
        data["review_vectors"],
        positive_reviews.select("review_id"),
        "review_id",
        "left_semi",
    )
    return recommend(
        nearest_neighbors(data["query_vectors"], vectors), data["products"]
    )


def recommend_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per query vector, weighting each score by the nearest review's similarity."""
    # For unit vectors, the weight is the cosine similarity with negative values clamped to zero.
    weighted_score = col(SCORE) * greatest(lit(0.0), 1 - col("best_distance") / 2)
    ranked = _candidates(Dataset(spark, data_dir)).ranked(
        first_by=[round_score(weighted_score).desc_nulls_last()]
    )
    return ranked.select(
        *RECOMMENDATION_COLUMNS, weighted_score.alias("weighted_score")
    )


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's priors and top five products for k from 10 to 2,000, reusing a single search."""
    data = Dataset(spark, data_dir)
    max_k_spec = SearchSpec(k=max(SWEPT_NEIGHBOR_COUNTS))
    hits = nearest_neighbors(data["query_vectors"], data["review_vectors"], max_k_spec)
    k = explode(lit(list(SWEPT_NEIGHBOR_COUNTS)))
    group_cols = ["query_id", "k"]
    candidates = Candidates.of(hits, data["products"])
    ranked = candidates.changed(
        lambda df: df.withColumn("k", k).filter(col("first_rank") <= col("k"))
    ).ranked(group_cols)
    return ranked.select(
        *group_cols, "rank", "parent_asin", SCORE, "prior_rating", "prior_weight"
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's top five products before and after upserting the catalog delivery."""
    data = Dataset(spark, data_dir)
    hits = materialize(query_vector_hits(data))
    products = data["products"]
    parsed, _ = parse_delivery(spread(data["product_lines"]), PRODUCTS)
    updated_products = upsert_product_records(products, accepted_records(parsed))
    return compare_rankings(
        recommend(hits, products), recommend(hits, updated_products)
    )


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each judged query's top five products, by rating and by distance, against relevance judgments."""
    data = Dataset(spark, data_dir)
    queries = data["judged_queries"].filter(has_text(col("text")))
    candidates = Candidates.of(
        exact_recommender(data).search(queries), data["products"]
    )
    return evaluate_rankings(queries, candidates, data["judgments"])


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both deliveries into the stored reviews, vectors and catalog, then recommend products per text query."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "refresh")
    reviews = open_review_table(spark, f"{scratch_dir}/review_table", data["reviews"])
    inputs = (
        data["review_lines"],
        data["product_lines"],
        data["search_queries"],
        token_encoder(data),
    )
    return refresh(
        reviews, copy_vector_store(data), published_products(data), *inputs, scratch_dir
    )


def switch_store_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a store to normalized token embeddings; report each encoder's results or rejection before and after."""
    data = Dataset(spark, data_dir)
    store = empty_store(data)
    queries = data["search_queries"].filter(has_text(col("text")))
    normalized_tokens = data["encoder_tokens"].withColumn(
        "embedding", normalized(col("embedding")).embedding
    )
    encoders = {"old": token_encoder(data), "new": TokenEncoder(normalized_tokens)}

    def try_recommend(stage: str, name: str) -> DataFrame:
        try:
            recommender = jobs.Recommender(
                encoders[name],
                read_vectors_for_encoder(encoders[name], spark, store.path),
            )
        except EncoderMismatch:
            result = queries.select("query_id", lit(0).alias("rank"))
        else:
            result = recommend(recommender.search(queries), data["products"])
        return result.withColumns(
            {"stage": lit(stage), "encoder": lit(name), "refused": col("rank") == 0}
        )

    results = []
    for stage, encoder in zip(("before", "after"), encoders.values()):
        embed_all(data["reviews"], encoder, store)
        results += [try_recommend(stage, name) for name in encoders]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    return combined.select(
        "stage", "encoder", "query_id", "rank", "refused", "parent_asin", SCORE
    )


def _candidates(data: Dataset) -> Candidates:
    return Candidates.of(query_vector_hits(data), data["products"])
