"""Stage raw deliveries as compressed Parquet.

A staging directory has two tables: ``accepted`` records and ``rejected`` lines. Together they account for
every line of the delivery, and a rerun overwrites both.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    try_multiply,
)
from pyspark.sql.types import LongType, StringType, StructType

from shelfrank.defaults import EXPORT_SHARDS, SHARD_ROWS
from shelfrank.execution import materialize_with_count, materialize_with_metric, spread
from shelfrank.operators.ordering import number_rows, number_sorted_runs
from shelfrank.operators.records import (
    accepted_records,
    accepted_reviews,
    rejected_lines,
    parse_and_validate_lines,
)
from shelfrank.operators.schema_profile import infer_schema, profile_paths
from shelfrank.schemas import (
    PRODUCTS,
    REJECTED_LINES,
    REVIEW_RECORD,
    REVIEWS,
    STAGED_REVIEWS,
    struct_of,
)
from shelfrank.session import get_total_cores
from shelfrank.sources.lines import (
    NUMBERED_FORMAT,
    FileOrder,
    read_delivery,
    scan_lines,
)
from shelfrank.sources.parquet import build_staging_writer, write_shards

_log = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    accepted: int
    rejected: int


def stage_products(
    lines: DataFrame, target: str, schema: StructType = PRODUCTS
) -> LineCounts:
    """Stage a catalog delivery using ``schema``. Duplicate lines and keys are preserved."""
    parsed, counts = parse_delivery(spread(lines), schema)
    build_staging_writer(accepted_records(parsed)).save(f"{target}/accepted")
    build_staging_writer(rejected_lines(parsed)).save(f"{target}/rejected")
    return counts


def stage_inferred_products(
    lines: DataFrame, target: str, schema_records: int | None = None
) -> LineCounts:
    """Stage a catalog delivery with a schema inferred from all records, or from only the first ``schema_records``.

    If ``schema_records`` is set, JSON paths found only in later records are not staged and are listed in ``dropped``.
    """
    if schema_records is not None:
        dropped_paths = profile_paths(lines, None).join(
            profile_paths(lines, schema_records), "path", "left_anti"
        )
        dropped_paths, num_dropped = materialize_with_count(dropped_paths)
        build_staging_writer(dropped_paths).save(f"{target}/dropped")
        if num_dropped:
            _log.warning(
                "%d paths occur only in later records and are not staged; see %s/dropped",
                num_dropped,
                target,
            )
    return stage_products(lines, target, infer_schema(lines, schema_records))


def stage_reviews(
    lines: DataFrame, target: str, shard_rows: int = SHARD_ROWS
) -> LineCounts:
    """Stage a review delivery in shards of consecutive rows.

    Accepted lines get a consecutive, zero-based ``row_id`` in ``line_id`` order, so the ids and shards
    are deterministic for a given delivery.
    """
    return stage_review_range(
        lines, f"{target}/accepted", f"{target}/rejected", 0, shard_rows
    )


def stage_review_range(
    lines: DataFrame,
    accepted_path: str,
    rejected_path: str,
    first_row_id: int,
    shard_rows: int,
) -> LineCounts:
    """Stage consecutive lines of a review delivery, numbering the accepted ones from ``first_row_id``."""
    num_cores = get_total_cores(lines.sparkSession)
    if lines.rdd.getNumPartitions() < num_cores:
        lines = lines.repartitionByRange(num_cores, "line_id")
    parsed, counts = parse_delivery(
        lines.sortWithinPartitions("line_id"), REVIEW_RECORD
    )
    numbered = number_sorted_runs(
        accepted_reviews(parsed), "line_id", "source_file", "row_id", first_row_id
    )
    write_shards(numbered, "row_id", shard_rows, accepted_path)
    build_staging_writer(rejected_lines(parsed)).save(rejected_path)
    return counts


def stage_product_files(
    spark: SparkSession, source: str, target: str, file_format: str = "jsonl"
) -> LineCounts:
    """Stage the files at ``source`` like :func:`stage_products`, parsing before checkpointing where possible."""
    scan = _try_parallel_scan(spark, source, file_format)
    if scan is None:
        return stage_products(read_delivery(spark, source, file_format), target)
    parsed, counts = parse_delivery(scan, PRODUCTS)
    numbered = FileOrder(parsed, "place").number(parsed, "line_id")
    build_staging_writer(accepted_records(numbered)).save(f"{target}/accepted")
    build_staging_writer(rejected_lines(numbered)).save(f"{target}/rejected")
    return counts


def stage_review_files(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "jsonl",
    shard_rows: int = SHARD_ROWS,
) -> LineCounts:
    """Stage the files at ``source`` like :func:`stage_reviews`, parsing before checkpointing where possible."""
    scan = _try_parallel_scan(spark, source, file_format)
    if scan is None:
        return stage_reviews(
            read_delivery(spark, source, file_format), target, shard_rows
        )
    parsed, counts = parse_delivery(scan, REVIEW_RECORD)
    line_order = FileOrder(parsed, "place")
    accepted = parsed.filter(col("reason").isNull()).withColumn(
        "row_place", monotonically_increasing_id()
    )
    numbered = FileOrder(accepted, "row_place").number(
        line_order.number(accepted, "line_id"), "row_id"
    )
    write_shards(
        accepted_reviews(numbered, "row_id"), "row_id", shard_rows, f"{target}/accepted"
    )
    build_staging_writer(rejected_lines(line_order.number(parsed, "line_id"))).save(
        f"{target}/rejected"
    )
    return counts


def parse_delivery(
    lines: DataFrame, schema: StructType, key: str | None = None
) -> tuple[DataFrame, LineCounts]:
    """Parse each line once and return a checkpoint of both accepted and rejected lines, with their counts."""
    count_metrics = struct(count_if(col("reason").isNull()), count("reason"))
    parsed, counts = materialize_with_metric(
        parse_and_validate_lines(lines, schema, key), count_metrics
    )
    _log.info("Accepted %d lines and set %d aside", *counts)
    return parsed, LineCounts(*counts)


def read_staged_products(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/accepted")


def read_staged_reviews(spark: SparkSession, target: str) -> DataFrame:
    return (
        spark.read.schema(STAGED_REVIEWS)
        .parquet(f"{target}/accepted")
        .select(STAGED_REVIEWS.names)
    )


def read_rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    return (
        spark.read.schema(REJECTED_LINES)
        .parquet(f"{target}/rejected")
        .select(REJECTED_LINES.names)
    )


def as_review_table(df: DataFrame) -> DataFrame:
    """Convert staged or merged rows to the ``reviews`` schema, renaming ``row_id`` to ``review_id`` if present."""
    posted_at = timestamp_micros(try_multiply("posted_ms", lit(1000)))
    renamed = df.withColumnRenamed("row_id", "review_id")
    return renamed.withColumn("posted_at", posted_at).select(REVIEWS.names)


def export_shards(
    reviews: DataFrame, target: str, shards: int = EXPORT_SHARDS
) -> DataFrame:
    """Export the reviews in id order as at most ``shards`` equal row ranges, and return per-shard statistics."""
    shard_rows = max(1, math.ceil(reviews.count() / shards))
    write_shards(
        number_rows(reviews, ["review_id"], "position"),
        "position",
        shard_rows,
        f"{target}/shards",
    )

    read_schema = struct_of(
        review_id=LongType(), shard=LongType(), row_range=StringType()
    )
    exported = reviews.sparkSession.read.schema(read_schema).parquet(f"{target}/shards")
    start_row = col("shard") * shard_rows
    bounds = [start_row.alias("start_row"), (start_row + shard_rows).alias("end_row")]
    return exported.groupBy("shard", *bounds, col("row_range").alias("label")).agg(
        count("*").alias("stored_rows"),
        F.min("review_id").alias("min_review_id"),
        F.max("review_id").alias("max_review_id"),
    )


def _try_parallel_scan(
    spark: SparkSession, source: str, file_format: str
) -> DataFrame | None:
    """Scan the files, or return ``None`` if they are already numbered or yield fewer partitions than cores.

    Too few partitions, as with a single gzip file, would leave cores idle during parsing.
    """
    if file_format == NUMBERED_FORMAT:
        return None
    scan = scan_lines(spark, source, file_format)
    return scan if scan.rdd.getNumPartitions() >= get_total_cores(spark) else None
