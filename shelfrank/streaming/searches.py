"""Streaming search jobs: incoming requests against stored vectors, and saved queries against incoming vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.defaults import DIMENSION, NEIGHBORS, TOP_PRODUCTS
from shelfrank.execution import materialize
from shelfrank.jobs.recommend import Recommender
from shelfrank.operators.candidates import recommend
from shelfrank.operators.ranking import SCORE
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.search.neighbors import merge_hits, nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.sources.versioned import VersionedTable
from shelfrank.streaming.outputs import AppendLog

_RANKED_SCHEMA = f"rank int, parent_asin string, {SCORE} double"


class SearchRequestJob:
    """Processes incoming search requests and appends the results to a table under ``target``.

    Requests are deduplicated by ID with no watermark, so the state store retains every ID and drops late duplicates.
    """

    def __init__(
        self,
        recommender: Recommender,
        products: DataFrame,
        target: str,
        n: int = TOP_PRODUCTS,
    ):
        self.recommender = recommender
        self.products = products
        self.n = n
        self.answers = AppendLog(
            products.sparkSession,
            f"{target}/answers",
            f"request_id bigint, {_RANKED_SCHEMA}",
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        deduplicated_requests = requests.select("request_id", "text").dropDuplicates(
            ["request_id"]
        )
        return deduplicated_requests.writeStream.foreachBatch(self.process)

    def process(self, requests: DataFrame, batch_id: int) -> None:
        recommendations = self.recommender.answer(
            materialize(requests), self.products, self.n
        )
        self.answers.append(recommendations, batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()


class SavedSearchJob:
    """Incrementally updates the top products for saved query vectors as review vectors arrive.

    The global ``k`` nearest neighbors are among the stored top ``k`` and the top ``k`` of the new micro-batch,
    so only the hits are stored and no vector is searched twice.
    """

    def __init__(
        self,
        queries: DataFrame,
        products: DataFrame,
        target: str,
        k: int = NEIGHBORS,
        n: int = TOP_PRODUCTS,
        dimension: int = DIMENSION,
    ):
        self.queries = queries
        self.products = products
        self.n = n
        self.search = SearchSpec(k=k, dimension=dimension)
        self.hits = VersionedTable(queries.sparkSession, f"{target}/hits")
        self.best = VersionedTable(queries.sparkSession, f"{target}/best")

    def writer(self, vectors: DataFrame) -> DataStreamWriter:
        return vectors.select(REVIEW_VECTORS.names).writeStream.foreachBatch(
            self.process
        )

    def process(self, vectors: DataFrame, batch_id: int) -> None:
        hits = nearest_neighbors(self.queries, vectors, self.search)
        self.hits.replace(
            merge_hits(hits, self.hits.read(), self.search.k)
            if self.hits.exists()
            else hits
        )

        hits = self.hits.read()
        cutoffs = hits.groupBy("query_id").agg(
            F.max("distance").alias("cutoff_distance")
        )
        self.best.replace(
            recommend(hits, self.products, self.n).join(cutoffs, "query_id")
        )

    def result(self) -> DataFrame:
        return self.best.read_or_empty(
            f"query_id bigint, {_RANKED_SCHEMA}, cutoff_distance double"
        )
