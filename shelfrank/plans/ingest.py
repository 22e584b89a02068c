"""Queries that stage, merge and profile raw data deliveries."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.execution import spread
from shelfrank.jobs import deliveries, ingest
from shelfrank.jobs.resumable_ingest import ResumableIngest
from shelfrank.operators.records import conformance_report
from shelfrank.operators.schema_profile import profile_paths, schema_drift
from shelfrank.schemas import PRODUCTS, REVIEW_FIELDS, REVIEW_RECORD
from shelfrank.session import new_scratch_path
from shelfrank.sources.dataset import Dataset


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the review delivery as numbered Parquet shards and return the staged rows."""
    staging_dir = new_scratch_path(spark, "staged_reviews")
    ingest.stage_reviews(Dataset(spark, data_dir)["review_lines"], staging_dir)
    return ingest.read_staged_reviews(spark, staging_dir).drop("source_file")


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog delivery with the product schema and return the staged rows."""
    staging_dir = new_scratch_path(spark, "staged_products")
    ingest.stage_products(Dataset(spark, data_dir)["product_lines"], staging_dir)
    return ingest.read_staged_products(spark, staging_dir).drop("source_file")


def resume_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the review delivery across two runs and report accepted and rejected line counts per source file."""
    lines = Dataset(spark, data_dir)["review_lines"]
    staging_dir = new_scratch_path(spark, "staged_reviews")
    ResumableIngest(spark, staging_dir).run(lines, parts=2, max_parts=1)
    resumed_job = ResumableIngest(spark, staging_dir)
    resumed_job.run(lines)
    return resumed_job.account_by_file()


def export_review_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as three contiguous shards of equal size and return a summary of each."""
    return ingest.export_shards(
        Dataset(spark, data_dir)["reviews"], new_scratch_path(spark, "export")
    )


def merge_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review delivery into the reviews table and return every row with its merge action."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "merged_reviews")
    table = deliveries.open_review_table(spark, f"{output_dir}/table", data["reviews"])
    actions = deliveries.merge_reviews(table, data["review_lines"], output_dir)
    merged = deliveries.with_merge_actions(table.read(), actions, "review_id")
    return merged.select("review_id", "action", *REVIEW_FIELDS.names)


def infer_product_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer nested field paths and types from the first 150,000 records of the catalog delivery."""
    return profile_paths(Dataset(spark, data_dir)["product_lines"])


def review_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field type drift in each file of the review delivery, using the first file as the baseline."""
    return schema_drift(Dataset(spark, data_dir)["review_lines"])


def product_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered values per field that the product schema would accept, fill in, drop or reject."""
    return conformance_report(
        spread(Dataset(spark, data_dir)["product_lines"]), PRODUCTS
    )


def review_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered values per field that the review schema would accept, fill in, drop or reject."""
    return conformance_report(
        spread(Dataset(spark, data_dir)["review_lines"]), REVIEW_RECORD
    )
