"""Incrementally refresh a live recommender from new deliveries, encoding only the reviews that need it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from shelfrank.defaults import NEIGHBORS, TOP_PRODUCTS
from shelfrank.encoders.base import Encoder
from shelfrank.execution import materialize
from shelfrank.jobs.deliveries import merge_products, compute_review_changes
from shelfrank.jobs.embedding import repair_store
from shelfrank.jobs.recommend import Recommender
from shelfrank.operators.candidates import RECOMMENDATION_COLUMNS, Candidates
from shelfrank.operators.joins import fetch_columns, join_on_id
from shelfrank.sources.parquet import build_staging_writer
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.vector_store import VectorStore
from shelfrank.sources.versioned import VersionedTable


def refresh(
    reviews: VersionedTable,
    store: VectorStore,
    catalog: ProductTable,
    review_lines: DataFrame,
    product_lines: DataFrame,
    queries: DataFrame,
    encoder: Encoder,
    report_path: str,
    k: int = NEIGHBORS,
    n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Merge the review and product deliveries, sync the vector store and return recommendations for ``queries``.

    Each recommendation includes the product's ``hit_count`` and ``new_hits``, the number of hits on reviews
    inserted by this delivery. Recommendations and rejected lines are written under ``report_path``.

    The review table is committed last. Until then, its previous texts identify the stale vectors and new
    reviews, so an interrupted run can be recovered by rerunning it.
    """
    changes = compute_review_changes(reviews, review_lines, f"{report_path}/reviews")
    repair_store(
        _merge_review_texts(reviews.read(), changes),
        encoder,
        store,
        outdated=col("outdated"),
    )
    merge_products(catalog, product_lines, f"{report_path}/products")

    hits = materialize(Recommender(encoder, store.read(), k).search(queries))
    hits_with_action = fetch_columns(
        hits, changes.select("review_id", "action"), "review_id"
    )
    new_hits = hits_with_action.groupBy("query_id", "parent_asin").agg(
        count_if(col("action") == "inserted").alias("new_hits")
    )
    top_products = (
        Candidates.of(hits, catalog.read(), n)
        .ranked()
        .join(new_hits, ["query_id", "parent_asin"])
    )
    recommendations = top_products.select(
        *RECOMMENDATION_COLUMNS, "hit_count", "new_hits"
    )
    build_staging_writer(recommendations).save(f"{report_path}/answers")

    reviews.upsert(changes.drop("action"))
    return queries.sparkSession.read.schema(recommendations.schema).parquet(
        f"{report_path}/answers"
    )


def _merge_review_texts(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each review's product key and text after applying ``changes``, flagging stale vectors as ``outdated``."""
    content = struct("parent_asin", "text")
    joined = join_on_id(
        reviews, changes.select("review_id", content.alias("new")), "review_id", "left"
    )
    latest = coalesce("new", content)
    existing = joined.select(
        "review_id", latest.alias("content"), ~latest.text.eqNullSafe(col("text"))
    )
    inserted = changes.filter(col("action") == "inserted").select(
        "review_id", content, lit(True)
    )
    return (
        existing.union(inserted)
        .toDF("review_id", "content", "outdated")
        .select("review_id", "content.*", "outdated")
    )
