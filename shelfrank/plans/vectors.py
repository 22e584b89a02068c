"""Text embedding and vector store maintenance queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfrank.encoders.pretrained import pretrained_encoder
from shelfrank.execution import get_scan_parallelism
from shelfrank.functions.vectors import normalized
from shelfrank.jobs import embedding
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.pooling import (
    find_representatives_and_outliers,
    unit_mean_vectors,
)
from shelfrank.operators.vector_health import audit_store, validity_by_batch
from shelfrank.plans._inputs import (
    LOADED_BATCHES,
    empty_store,
    stored,
    token_encoder,
    copy_vector_store,
)
from shelfrank.session import get_stage_parallelism
from shelfrank.sources.dataset import Dataset

_WRITERS_PER_BATCH = 4


def embed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all reviews into a new vector store, one file per batch, and return its contents."""
    data = Dataset(spark, data_dir)
    store = empty_store(data)
    embedding.embed_all(data["reviews"], token_encoder(data), store)
    return store.read()


def embed_reviews_pretrained(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Like ``embed_reviews``, using the ONNX model in ``model_folder`` (default: the dataset's ``sentence_model``)."""
    data = Dataset(spark, data_dir)
    store = empty_store(data)
    encoder = pretrained_encoder(spark, model_folder or f"{data.folder}/sentence_model")
    embedding.embed_all(data["reviews"], encoder, store)
    return store.read()


def embed_review_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode review batch 10, overwrite that batch in the store, and return all stored vectors."""
    data = Dataset(spark, data_dir)
    store = copy_vector_store(data)
    embedding.embed_batches(
        data["reviews"], token_encoder(data), store, [LOADED_BATCHES.stop]
    )
    return store.read()


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each logged search request and count its total and out-of-vocabulary words."""
    data = Dataset(spark, data_dir)
    encoder = token_encoder(data)
    request_log = data["search_requests"].select("request_id", "text")
    requests = request_log.distinct().repartition(
        get_scan_parallelism(request_log), "request_id"
    )
    with_word_counts = requests.join(
        encoder.count_words(requests, "request_id"), "request_id"
    )
    return encoder.encode(with_word_counts).select(
        "request_id", "embedding", "words", "unknown_words"
    )


def resume_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing, incomplete or stale vector batches, and report the status of every batch."""
    data = Dataset(spark, data_dir)
    return embedding.resume_embedding(
        data["reviews"], token_encoder(data), copy_vector_store(data)
    )


def repair_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the reviews row by row, and return its vectors with a ``reused`` flag."""
    data = Dataset(spark, data_dir)
    store = copy_vector_store(data)
    encoded_ids = embedding.repair_store(data["reviews"], token_encoder(data), store)
    flagged_vectors = join_on_id(
        store.read(), encoded_ids.withColumn("reused", lit(False)), "review_id", "left"
    )
    return flagged_vectors.drop("batch").fillna({"reused": True})


def compact_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vectors in parallel, compact each batch into one file, and return per-batch statistics."""
    data = Dataset(spark, data_dir)
    store = empty_store(data)
    salt = pmod(xxhash64("review_id"), lit(_WRITERS_PER_BATCH))
    store.append(
        data["review_vectors"].repartition(
            get_stage_parallelism(spark), store.batch_of(), salt
        )
    )
    return embedding.compact_store(store)


def load_vector_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batches 0 to 9 of the store, keeping only vectors with the expected dimension."""
    return embedding.load_batches(
        copy_vector_store(Dataset(spark, data_dir)), LOADED_BATCHES
    )


def vector_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List review IDs whose vector is missing, orphaned, invalid, unexpected or assigned to the wrong product."""
    data = Dataset(spark, data_dir)
    return audit_store(data["reviews"], data["review_vectors"])


def vector_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's vectors by validation status."""
    return validity_by_batch(Dataset(spark, data_dir)["review_vectors"])


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm and normalized embedding of each stored vector."""
    vectors = Dataset(spark, data_dir)["review_vectors"]
    return vectors.withColumn("unit", normalized(col("embedding"))).select(
        "review_id", "unit.*"
    )


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each product's review vectors into a unit vector and write the results to a table."""
    pooled = unit_mean_vectors(
        Dataset(spark, data_dir)["review_vectors"], "parent_asin"
    )
    return stored(pooled, "product_vectors")


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reviews nearest to and farthest from each product's centroid, and the mean distance to it."""
    return find_representatives_and_outliers(
        Dataset(spark, data_dir)["review_vectors"], "parent_asin"
    )
