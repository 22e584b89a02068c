"""End-to-end pipeline: stage both deliveries, embed the reviews, publish the catalog and recommend products."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.defaults import NEIGHBORS, TOP_PRODUCTS
from shelfrank.encoders.base import Encoder
from shelfrank.jobs import ingest
from shelfrank.jobs.embedding import embed_all
from shelfrank.jobs.recommend import Recommender
from shelfrank.operators.records import get_latest_records
from shelfrank.sources import filesystem
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.vector_store import VectorStore

_log = logging.getLogger(__name__)


def recommend_from_deliveries(
    review_lines: DataFrame,
    product_lines: DataFrame,
    queries: DataFrame,
    encoder: Encoder,
    work_dir: str,
    table_name: str,
    k: int = NEIGHBORS,
    n: int | None = TOP_PRODUCTS,
) -> DataFrame:
    """Run the pipeline on raw lines and return the top-ranked catalog rows for each query.

    Each stage reads the previous stage's output under ``work_dir`` and writes a completion marker.
    Rerunning with the same directory skips completed stages, so new deliveries need a new directory.
    The reviews and the catalog are processed concurrently.
    """
    spark = queries.sparkSession
    reviews_dir = f"{work_dir}/reviews"
    products_dir = f"{work_dir}/products"
    store = VectorStore(spark, f"{work_dir}/vectors")
    table = ProductTable(spark, table_name, f"{work_dir}/product_table")

    def embed_reviews() -> None:
        embed_all(
            ingest.as_review_table(ingest.read_staged_reviews(spark, reviews_dir)),
            encoder,
            store,
        )

    def publish_products() -> None:
        table.publish(
            get_latest_records(
                ingest.read_staged_products(spark, products_dir), "parent_asin"
            )
        )

    def run_stages(**stages: Callable[[], object]) -> None:
        for name, stage in stages.items():
            marker_path = f"{work_dir}/finished/{name}.json"
            if filesystem.exists(spark, marker_path):
                _log.info("Skipping %s, which is finished", name)
            else:
                stage()
                filesystem.write_json(spark, marker_path, {"stage": name})

    stage_reviews = partial(ingest.stage_reviews, review_lines, reviews_dir)
    stage_products = partial(ingest.stage_products, product_lines, products_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:
        catalog_future = pool.submit(
            run_stages, stage_products=stage_products, publish_products=publish_products
        )
        run_stages(stage_reviews=stage_reviews, embed_reviews=embed_reviews)
        catalog_future.result()
    return Recommender(encoder, store.read(), k).recommend(queries, table.read(), n)
