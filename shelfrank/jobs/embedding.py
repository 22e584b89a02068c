"""Populate the vector store with review embeddings and keep it in sync with the reviews."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from shelfrank.defaults import DIMENSION
from shelfrank.encoders.base import Encoder
from shelfrank.execution import materialize
from shelfrank.operators.joins import Lookup, join_on_id
from shelfrank.operators.packing import filter_by_dimension
from shelfrank.operators.vector_health import join_reviews_with_store
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.session import get_total_cores
from shelfrank.sources.vector_store import VectorStore

_log = logging.getLogger(__name__)

_MAX_ENCODING_TASKS = 100_000


def embed_all(reviews: DataFrame, encoder: Encoder, store: VectorStore) -> int:
    """Overwrite the store with embeddings of ``reviews``, one file per batch, and return the row count.

    Also used to migrate a store to another encoder. An interrupted run leaves either the old vectors and encoder
    metadata or the new ones, never a mix.
    """
    with store.replacement() as staging_store:
        return add_batches(reviews, encoder, staging_store)


def add_batches(reviews: DataFrame, encoder: Encoder, store: VectorStore) -> int:
    """Encode the reviews, overwrite only the batches they belong to, and return the row count."""
    return _encode_and_write(
        store,
        _select_review_texts(reviews),
        encoder,
        reviews.count() // store.batch_rows,
    )


def embed_batches(
    reviews: DataFrame, encoder: Encoder, store: VectorStore, batches: Collection[int]
) -> int:
    """Rebuild the given batches from their reviews, encoding on all cores, and return the row count."""
    if not batches:
        return 0
    return _encode_and_write(
        store,
        store.rows_for(_select_review_texts(reviews), batches),
        encoder,
        len(batches),
        batches,
    )


def resume_embedding(
    reviews: DataFrame, encoder: Encoder, store: VectorStore
) -> DataFrame:
    """Rebuild batches whose stored ids differ from the review ids, and return a report covering every batch.

    Progress is derived from the store itself, so an interrupted run is recovered by rerunning it.
    """
    review_ids = reviews.select("review_id", lit(1).alias("reviewed"))
    joined_ids = review_ids.join(
        store.read().select("review_id", lit(1).alias("stored")), "review_id", "full"
    )
    batch_status = joined_ids.groupBy(store.batch_of().alias("batch")).agg(
        bool_or(col("reviewed").isNull() | col("stored").isNull()).alias("rebuilt"),
        count("stored").alias("rows_before"),
    )
    initial_status = materialize(batch_status)
    stale_batches = Lookup(initial_status.filter("rebuilt").select("batch"))
    if stale_batches.count:
        _encode_and_write(
            store,
            store.rows_for_listed(_select_review_texts(reviews), stale_batches),
            encoder,
            stale_batches.count,
        )
        _clear_orphaned_batches(store, stale_batches, reviews)

    first_id = col("batch") * store.batch_rows
    return initial_status.join(store.manifest(), "batch", "left").select(
        "batch",
        first_id.alias("first_id"),
        (first_id + (store.batch_rows - 1)).alias("last_id"),
        "rebuilt",
        "rows_before",
        coalesce("stored_rows", lit(0)).alias("rows_after"),
        coalesce("null_vectors", lit(0)).alias("null_vectors"),
    )


def repair_store(
    reviews: DataFrame,
    encoder: Encoder,
    store: VectorStore,
    outdated: Column | bool = False,
) -> DataFrame:
    """Ensure each review has one row with the correct product key, and return the ids whose vector was not reused.

    Valid stored vectors are reused without re-encoding, unless the review is ``outdated``.
    Vectors of deleted reviews are dropped. Only batches with changed rows are rewritten.
    """
    store.admit(encoder)
    texts = reviews.select(
        *_select_review_texts(reviews).columns, lit(outdated).alias("outdated")
    )
    is_reusable = col("usable") & ~col("outdated").eqNullSafe(True)
    is_healthy = col("reviewed") & col("usable") & col("same_product")
    to_repair = (
        join_reviews_with_store(texts, store.read(), encoder.dimension)
        .withColumn("usable", is_reusable)
        .filter(~is_healthy)
    )
    to_encode = to_repair.withColumn("text", when(~col("usable"), col("text")))
    keys_match = col("reviewed") & col("stored") & col("same_product")
    is_still_null = keys_match & ~col("has_vector") & col("embedding").isNull()
    repairs = materialize(encoder.encode(to_encode))
    changed_batches = Lookup(
        repairs.filter(~is_still_null)
        .select(store.batch_of().alias("batch"))
        .distinct()
    )
    reencoded = repairs.filter(col("reviewed") & ~col("usable"))

    if changed_batches.count:
        should_keep = (col("reviewed") & col("usable")).alias("keep")
        repair_actions = repairs.select(
            "review_id", should_keep, col("parent_asin").alias("right_asin")
        )
        flagged = join_on_id(
            store.read_listed(changed_batches), repair_actions, "review_id", "left"
        )
        product_key = when(col("keep"), col("right_asin")).otherwise(col("parent_asin"))
        reused = flagged.filter(coalesce("keep", lit(True))).withColumn(
            "parent_asin", product_key
        )
        columns = REVIEW_VECTORS.names
        store.replace(
            reused.select(columns).union(
                store.rows_for_listed(reencoded, changed_batches).select(columns)
            )
        )
        _clear_orphaned_batches(store, changed_batches, reviews)
    return reencoded.select("review_id")


def compact_store(store: VectorStore) -> DataFrame:
    """Compact each multi-file batch into a single file and return the store's manifest.

    The compacted files are written once and replace the originals only if the row counts match for every batch.
    """
    expected_counts = Lookup(
        store.manifest().filter(col("files") > 1).select("batch", "stored_rows")
    )
    if expected_counts.count:
        with store.batch_replacements() as staging_store:
            staging_store.replace(store.read_listed(expected_counts))
            if not expected_counts.rows.subtract(
                staging_store.read().groupBy("batch").count()
            ).isEmpty():
                raise RuntimeError(
                    f"The copy at {staging_store.path} has other row counts; {store.path} is unchanged"
                )
        _log.info("Compacted %d batches of %s", expected_counts.count, store.path)
    return store.manifest()


def load_batches(
    store: VectorStore,
    batches: Collection[int],
    dimension: int = DIMENSION,
    observation: Observation | str = "loaded",
) -> DataFrame:
    """Load the given batches into one DataFrame, keeping only vectors with the expected dimension.

    The same scan reports the row count and dimension, either to an ``Observation`` or as named metrics.
    """
    metrics = count("*").alias("valid_rows"), lit(dimension).alias("dimension")
    return filter_by_dimension(store.read(batches), dimension).observe(
        observation, *metrics
    )


def _encode_and_write(
    store: VectorStore,
    texts: DataFrame,
    encoder: Encoder,
    batch_count: int,
    batches: Collection[int] = (),
) -> int:
    store.admit(encoder)
    num_cores = get_total_cores(store.spark)
    if batch_count < num_cores:
        return store.replace(
            encoder.encode(texts.repartition(num_cores, "review_id")), batches
        )
    # With at least one batch per core, encode each batch in the task that writes it. This shuffles
    # the texts, which are a tenth the size of their vectors.
    partitioned_texts = store.gather(texts, min(batch_count, _MAX_ENCODING_TASKS))
    return store.replace(encoder.encode(partitioned_texts), batches, gathered=True)


def _clear_orphaned_batches(
    store: VectorStore, batches: Lookup, reviews: DataFrame
) -> None:
    orphaned_batches = batches.rows.subtract(
        reviews.select(store.batch_of()).distinct()
    )
    store.clear(row.batch for row in orphaned_batches.toLocalIterator())


def _select_review_texts(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "parent_asin", "text")
