"""Generate ranked product recommendations from text queries."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    count_if,
)

from shelfrank.defaults import NEIGHBORS, PRIOR_QUANTILE, TOP_PRODUCTS
from shelfrank.encoders.base import Encoder
from shelfrank.execution import materialize_with_metric
from shelfrank.functions.text import digest, has_text
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.candidates import (
    aggregate_hits_by_product,
    rank_catalog_rows,
    recommend,
    recommend_catalog_rows,
)
from shelfrank.operators.catalog import flatten_products
from shelfrank.operators.joins import Lookup, join_lookup
from shelfrank.operators.packing import pack_vectors
from shelfrank.operators.ranking import SCORE
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.search.index import VectorIndex
from shelfrank.search.pruning import ExactSearch
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.vector_store import read_vectors_for_encoder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recommender:
    """Encodes queries, finds their ``k`` nearest reviews and ranks the reviewed products.

    ``vectors`` is either a DataFrame of review vectors for exact search or an approximate index. An index built
    with a different encoder is rejected; :func:`read_vectors_for_encoder` applies the same check to a store.
    """

    encoder: Encoder
    vectors: DataFrame | VectorIndex
    k: int = NEIGHBORS
    quantile: float = PRIOR_QUANTILE

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the nearest reviews for each ``query_id`` and ``text``. Null or empty text returns no hits."""
        return self._nearest(self.encoder.encode(queries.select("query_id", "text")))

    def recommend(
        self, queries: DataFrame, products: DataFrame, n: int | None = TOP_PRODUCTS
    ) -> DataFrame:
        """Return the top ``n`` ``products`` rows per query with rank and score, or all candidates if ``n`` is None."""
        return recommend_catalog_rows(self.search(queries), products, n, self.quantile)

    def recommend_from_table(
        self, queries: DataFrame, table: ProductTable, n: int | None = None
    ) -> DataFrame:
        """Like :meth:`recommend`, but fetch the product rows from a SQL table by key and flatten them."""
        return flatten_products(self.recommend(queries, table.read(), n))

    def answer(
        self, requests: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS
    ) -> DataFrame:
        """Return the top ``n`` product keys and scores for each distinct ``request_id`` in a search log.

        Popular queries repeat often and different spellings can map to the same vector, so texts are
        deduplicated before encoding and vectors are deduplicated before searching.
        """
        valid_requests = requests.filter(has_text(col("text"))).withColumn(
            "text_id", digest(col("text"))
        )
        encoded = pack_vectors(
            self.encoder.encode(valid_requests.select("text_id", "text").distinct()),
            self.encoder.dimension,
        )
        with_query_id = encoded.withColumn("query_id", digest(col("embedding")))
        text_vectors, query_count = materialize_with_metric(
            with_query_id, approx_count_distinct("query_id")
        )

        hits = self._nearest(
            text_vectors.select("query_id", "embedding").distinct(), query_count
        )
        recommendations = recommend(hits, products, n, self.quantile)
        by_text = join_lookup(
            text_vectors.drop("embedding"), recommendations, "query_id"
        ).drop("query_id")
        by_request = join_lookup(
            valid_requests.select("request_id", "text_id").distinct(),
            by_text,
            "text_id",
        )
        return by_request.select("request_id", "rank", "parent_asin", SCORE)

    def _nearest(self, query_vectors: DataFrame, query_count: int = 0) -> DataFrame:
        if isinstance(self.vectors, VectorIndex):
            self.vectors.check_encoder(self.encoder.fingerprint)
            return self.vectors.search(query_vectors, self.k)
        return self._exact.nearest(query_vectors, self.k, query_count)

    @cached_property
    def _exact(self) -> ExactSearch:
        return ExactSearch(
            self.vectors.select(REVIEW_VECTORS.names), self.encoder.dimension
        )


def recommend_from_files(
    queries: DataFrame,
    encoder: Encoder,
    vectors_path: str,
    products_path: str,
    k: int = NEIGHBORS,
    n: int | None = TOP_PRODUCTS,
    batches: range | None = None,
) -> DataFrame:
    """Recommend from a vector store, optionally limited to ``batches``, and log the number of valid vectors."""
    spark = queries.sparkSession
    observation = Observation()
    vectors = read_vectors_for_encoder(encoder, spark, vectors_path, batches).filter(
        is_valid_vector(col("embedding"), encoder.dimension)
    )
    observed_vectors = vectors.observe(observation, count("*").alias("vectors"))
    product_hits = Lookup(
        aggregate_hits_by_product(
            Recommender(encoder, observed_vectors, k).search(queries)
        )
    )
    # Adaptive query execution prunes empty stages from the plan, along with their observations.
    valid_count = observation.get["vectors"] if product_hits.count else vectors.count()
    _log.info(
        "Searched %d usable vectors of dimension %d", valid_count, encoder.dimension
    )
    return rank_catalog_rows(product_hits, spark.read.parquet(products_path), n)


def compute_product_exposure(
    recommendations: DataFrame, requests: DataFrame, products: DataFrame
) -> DataFrame:
    """Count impressions (``requests``), top rankings (``first_places``) and distinct ``users`` per catalog key."""
    impressions = recommendations.groupBy("request_id", "parent_asin").agg(
        F.min("rank").alias("rank")
    )
    counts = (
        impressions.join(
            requests.select("request_id", "user_id").distinct(), "request_id"
        )
        .groupBy("parent_asin")
        .agg(
            count("*").alias("requests"),
            count_if(col("rank") == 1).alias("first_places"),
            count_distinct("user_id").alias("users"),
        )
    )
    return (
        products.select("parent_asin")
        .dropna()
        .distinct()
        .join(counts, "parent_asin", "left")
        .fillna(0)
    )
