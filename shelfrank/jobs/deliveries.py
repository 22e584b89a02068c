"""Upsert new deliveries into the review table and the published catalog.

Both jobs commit atomically and are idempotent, so an interrupted run is recovered by rerunning it.
Invalid lines are written to ``rejected`` under the job's ``report_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, unix_millis

from shelfrank.execution import materialize, spread
from shelfrank.jobs.ingest import as_review_table, parse_delivery
from shelfrank.jobs.resumable_ingest import ResumableIngest
from shelfrank.operators.joins import Lookup, join_lookup
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.records import (
    accepted_records,
    accepted_reviews,
    get_latest_records,
    rejected_lines,
)
from shelfrank.schemas import PRODUCTS, REVIEW_FIELDS, REVIEW_RECORD
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import build_staging_writer
from shelfrank.sources.product_table import ProductTable
from shelfrank.sources.versioned import VersionedTable

_REVIEW_COLUMNS = ["review_id", *REVIEW_FIELDS.names]


def open_review_table(
    spark: SparkSession, path: str, initial_reviews: DataFrame | None = None
) -> VersionedTable:
    """Open the review table at ``path``, initializing it from ``initial_reviews`` if it does not exist yet."""
    table = VersionedTable(spark, path, keys=["review_id"])
    if initial_reviews is not None and not table.exists():
        table.replace(
            initial_reviews.withColumn("posted_ms", unix_millis("posted_at")).select(
                _REVIEW_COLUMNS
            )
        )
    return table


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from plain Parquet, a versioned table, or the ``accepted`` directory of a completed ingest."""
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    table = open_review_table(spark, path)
    resumable_ingest = ResumableIngest(spark, parent)
    if name == "accepted" and resumable_ingest.is_started():
        if not resumable_ingest.is_finished():
            raise RuntimeError(
                f"The ingest at {parent} is unfinished; run it again first"
            )
        return as_review_table(resumable_ingest.accepted())
    df = table.read() if table.exists() else spark.read.parquet(path)
    return as_review_table(df) if "posted_ms" in df.columns else df


def merge_reviews(
    table: VersionedTable, lines: DataFrame, report_dir: str, compact: bool = True
) -> DataFrame:
    """Upsert a review delivery and return the ``review_id`` and ``action`` of each row written.

    Reviews are deduplicated by natural key (user, product and timestamp), keeping the last line. All matching
    rows are ``updated`` and keep their ids. New reviews are ``inserted`` with the next sequential ids, in line
    order. ``compact=False`` writes only these rows, which suits a small delivery to a large table.
    """
    changes = compute_review_changes(table, lines, report_dir)
    table.upsert(changes.drop("action"), compact)
    return changes.select("review_id", "action")


def compute_review_changes(
    table: VersionedTable, lines: DataFrame, report_dir: str
) -> DataFrame:
    """Return the rows that :func:`merge_reviews` would upsert, each with its ``action``."""
    parsed, _ = parse_delivery(spread(lines), REVIEW_RECORD)
    build_staging_writer(rejected_lines(parsed)).save(f"{report_dir}/rejected")

    # Wrapping the join key in a struct makes the comparison null-safe.
    natural_key = struct("user_id", "parent_asin", "posted_ms").alias("identity")
    latest_records = Lookup(
        get_latest_records(
            accepted_reviews(parsed).select("*", natural_key), "identity"
        )
    )
    existing_keys = table.read().select("review_id", natural_key)
    updated = materialize(
        latest_records.joined_to(existing_keys, "identity")
    ).withColumn("action", lit("updated"))
    unmatched = latest_records.rows.join(
        updated.select("line_id").distinct(), "line_id", "left_anti"
    )
    next_id = existing_keys.agg(coalesce(F.max("review_id") + 1, lit(0))).first()[0]
    inserted = number_rows(unmatched, ["line_id"], "review_id", next_id).withColumn(
        "action", lit("inserted")
    )
    return updated.unionByName(inserted).select(*_REVIEW_COLUMNS, "action")


def merge_products(table: ProductTable, lines: DataFrame, report_dir: str) -> DataFrame:
    """Upsert a catalog delivery and return the ``parent_asin`` and ``action`` of each key written."""
    parsed, _ = parse_delivery(spread(lines), PRODUCTS, key="parent_asin")
    build_staging_writer(rejected_lines(parsed)).save(f"{report_dir}/rejected")

    existing_products = table.read()
    records = accepted_records(parsed)
    table.publish(upsert_product_records(existing_products, records))
    existing_keys = existing_products.select(
        "parent_asin", lit("updated").alias("action")
    ).distinct()
    incoming_keys = records.select("parent_asin").distinct()
    return incoming_keys.join(existing_keys, "parent_asin", "left").fillna(
        {"action": "inserted"}
    )


def upsert_product_records(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the catalog with the latest record per key upserted, replacing all existing rows with that key."""
    latest_records = Lookup(
        get_latest_records(records, "parent_asin").select(PRODUCTS.names)
    )
    return latest_records.rows.unionByName(
        latest_records.joined_to(products, "parent_asin", "left_anti")
    )


def with_merge_actions(df: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    """Add the merge ``action`` to each row, defaulting to ``kept`` for rows the merge did not write."""
    return join_lookup(df, actions, key, "left").fillna({"action": "kept"})
