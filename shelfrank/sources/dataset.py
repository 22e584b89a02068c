"""Reader for a directory of the recommender's input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "encoder_tokens": schemas.ENCODER_TOKENS,
    "judged_queries": schemas.JUDGED_QUERIES,
    "judgments": schemas.JUDGMENTS,
    "product_lines": schemas.LINES,
    "products": schemas.PRODUCTS,
    "query_vectors": schemas.QUERY_VECTORS,
    "review_lines": schemas.LINES,
    "review_vectors": schemas.REVIEW_VECTORS,
    "reviews": schemas.REVIEWS,
    "search_queries": schemas.SEARCH_QUERIES,
    "search_requests": schemas.SEARCH_REQUESTS,
}


class Dataset:
    """Access the tables in a directory by name: ``Dataset(spark, base_dir)["reviews"]``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = str(base_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table from a Parquet file or directory. The explicit schema avoids a schema inference job."""
        schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )
