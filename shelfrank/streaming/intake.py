"""Streaming ingestion jobs for review lines, review vectors and catalog lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from shelfrank.encoders.base import Encoder
from shelfrank.execution import spread
from shelfrank.jobs.ingest import parse_delivery
from shelfrank.operators.joins import Lookup
from shelfrank.operators.records import (
    accepted_records,
    accepted_reviews,
    get_latest_records,
    rejected_lines,
)
from shelfrank.schemas import (
    PRODUCTS,
    REJECTED_LINES,
    REVIEW_FIELDS,
    REVIEW_RECORD,
    concat_schemas,
    struct_of,
)
from shelfrank.session import get_total_cores
from shelfrank.sources import filesystem
from shelfrank.sources.partitioned import PartitionedTable
from shelfrank.sources.vector_store import VectorStore
from shelfrank.streaming.outputs import AppendLog

_ROWS_PER_BUCKET = 100_000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 8192


class ReviewIngestJob:
    """Parses incoming review lines and stages ``accepted`` records and ``rejected`` lines under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        schema = concat_schemas(
            struct_of(line_id=LongType(), source_file=StringType()), REVIEW_FIELDS
        )
        self.accepted = AppendLog(spark, f"{target}/accepted", schema)
        self.rejected = AppendLog(spark, f"{target}/rejected", REJECTED_LINES)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self.process)

    def process(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        parsed_df, _ = parse_delivery(spread(lines_df), REVIEW_RECORD)
        self.accepted.append(accepted_reviews(parsed_df), micro_batch_id)
        self.rejected.append(rejected_lines(parsed_df), micro_batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().drop("source_file")


class VectorIngestJob:
    """Encodes incoming reviews and appends them to a vector store.

    Reviews whose ids are already stored are skipped. This requires no sink metadata log, so batch jobs can
    still use the store. Compact it periodically while the stream is stopped.
    """

    def __init__(self, encoder: Encoder, store: VectorStore):
        self.encoder, self.store = encoder, store

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        return reviews_df.select(
            "review_id", "parent_asin", "text"
        ).writeStream.foreachBatch(self.process)

    def process(self, reviews_df: DataFrame, micro_batch_id: int) -> None:
        self.store.admit(self.encoder)
        affected_batches = Lookup(
            reviews_df.select(self.store.batch_of().alias("batch")).distinct()
        )
        new_reviews_df = reviews_df.join(
            self.store.read_listed(affected_batches), "review_id", "left_anti"
        )
        # Range partitioning by id uses all cores while keeping the file count per batch low.
        partitioned_df = new_reviews_df.repartitionByRange(
            get_total_cores(self.store.spark), "review_id"
        )
        self.store.append(self.encoder.encode(partitioned_df))

    def result(self) -> DataFrame:
        return self.store.read()


class CatalogIngestJob:
    """Upserts catalog lines, which may arrive out of order, into a table initialized from ``initial``.

    Each row stores its source ``line_id``, so an older line never overwrites a newer one. The table is
    hash-partitioned by key, with the bucket count based on the size of ``initial``. Each micro-batch reads
    only the buckets for its keys.
    """

    def __init__(self, spark: SparkSession, target: str, initial: DataFrame):
        num_buckets = filesystem.read_json(spark, f"{target}/buckets.json")
        if num_buckets is None:
            num_buckets = min(
                _MIN_BUCKETS + initial.count() // _ROWS_PER_BUCKET, _MAX_BUCKETS
            )
            filesystem.write_json(spark, f"{target}/buckets.json", num_buckets)
        bucket = pmod(xxhash64("parent_asin"), lit(num_buckets))
        self.table = PartitionedTable(
            spark, f"{target}/products", ["parent_asin"], bucket
        )
        self.rejected = AppendLog(spark, f"{target}/rejected", REJECTED_LINES)
        if not self.table.exists():
            self.table.replace_parts(
                initial.select(lit(None).cast("long").alias("line_id"), *PRODUCTS.names)
            )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self.process)

    def process(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        parsed_df, _ = parse_delivery(spread(lines_df), PRODUCTS, key="parent_asin")
        self.rejected.append(rejected_lines(parsed_df), micro_batch_id)
        incoming_df, buckets = self.table.materialize_with_parts(
            get_latest_records(accepted_records(parsed_df), "parent_asin")
        )
        existing_df = (
            self.table.read(buckets)
            .select("parent_asin", col("line_id").alias("applied_line_id"))
            .dropna()
        )
        is_newer = col("applied_line_id").isNull() | (
            col("line_id") > col("applied_line_id")
        )
        changes_df = incoming_df.join(existing_df, "parent_asin", "left").filter(
            is_newer
        )
        self.table.upsert(changes_df.select("line_id", *PRODUCTS.names), buckets)

    def result(self) -> DataFrame:
        return self.table.read()
