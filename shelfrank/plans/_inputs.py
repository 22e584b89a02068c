"""Shared query helpers that build working copies and encoders from the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.encoders.tokens import TokenEncoder
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.jobs.recommend import Recommender
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.session import new_scratch_path, unique_name
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.parquet import write_table
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.vector_store import VectorStore

# Vector batches read by a partial search. The following batch is the next to be encoded.
LOADED_BATCHES = range(10)


def token_encoder(data: Dataset) -> TokenEncoder:
    return TokenEncoder(data["encoder_tokens"])


def exact_recommender(data: Dataset) -> Recommender:
    return Recommender(token_encoder(data), data["review_vectors"])


def query_vector_hits(data: Dataset) -> DataFrame:
    """Return the nearest stored review vectors for each query vector."""
    return nearest_neighbors(data["query_vectors"], data["review_vectors"])


def usable_query_ids(data: Dataset) -> DataFrame:
    return (
        data["query_vectors"]
        .filter(is_valid_vector(col("embedding")))
        .select("query_id")
    )


def empty_store(data: Dataset) -> VectorStore:
    return VectorStore(data.spark, new_scratch_path(data.spark, "vectors"))


def copy_vector_store(data: Dataset) -> VectorStore:
    """Copy ``review_vectors`` to a scratch store, partitioned by batch, that a job can safely modify."""
    store = empty_store(data)
    store.append(data["review_vectors"])
    return store


def published_products(data: Dataset, upper_case: bool = False) -> ProductTable:
    """Publish ``products`` as a new SQL table, reading the files' own schema so publishing can validate it."""
    table = ProductTable(
        data.spark,
        unique_name("products"),
        new_scratch_path(data.spark, "product_table"),
    )
    table.publish(data.spark.read.parquet(data.path("products")), upper_case)
    return table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return write_table(df, new_scratch_path(df.sparkSession, name))
