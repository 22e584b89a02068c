"""Queries that publish the catalog as a SQL table and reconcile it with the other tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.vectors import is_valid_vector
from shelfrank.jobs import deliveries
from shelfrank.operators import catalog
from shelfrank.operators.columns import profile_column_completeness
from shelfrank.plans._inputs import published_products
from shelfrank.schemas import PRODUCTS
from shelfrank.session import new_scratch_path
from shelfrank.sources.dataset import Dataset


def publish_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as a SQL table, refresh it under the same name, and read it back with SQL."""
    data = Dataset(spark, data_dir)
    table = published_products(data)
    table.publish(data["products"])
    return spark.sql("SELECT * FROM IDENTIFIER(?)", [table.name])


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog delivery into the published table and return every row with its merge action."""
    data = Dataset(spark, data_dir)
    table = published_products(data)
    actions = deliveries.merge_products(
        table, data["product_lines"], new_scratch_path(spark, "merge_report")
    )
    return deliveries.with_merge_actions(table.read(), actions, "parent_asin").select(
        "action", *PRODUCTS.names
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to 13 scalar columns: arrays joined by commas, nested values as JSON."""
    return catalog.flatten_products(Dataset(spark, data_dir)["products"])


def product_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per column of a catalog table published with uppercase column names."""
    return profile_column_completeness(
        published_products(Dataset(spark, data_dir), upper_case=True).read()
    )


def lookup_searchable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every product in the SQL table that has a valid review vector."""
    data = Dataset(spark, data_dir)
    products = published_products(data).lookup(
        data["review_vectors"].filter(is_valid_vector(col("embedding")))
    )
    return products.select(
        "parent_asin",
        "title",
        "main_category",
        "store",
        "average_rating",
        "rating_number",
        "price",
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows, reviews and vectors per product key, and flag whether the product is searchable."""
    data = Dataset(spark, data_dir)
    return catalog.key_coverage(
        data["products"], data["reviews"], data["review_vectors"]
    )


def rating_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog's rating counts and averages with those of the staged reviews."""
    data = Dataset(spark, data_dir)
    return catalog.reconcile_ratings(data["products"], data["reviews"])
