"""An append-only table with idempotent writes, so replaying a micro-batch does not duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources import filesystem
from shelfrank.sources.parquet import build_staging_writer


class AppendLog:
    """A Parquet table partitioned by micro-batch id. A replayed micro-batch overwrites its own partition.

    Micro-batch ids restart at 0 with a new checkpoint, so a new checkpoint also requires a new ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema
        filesystem.make_directory(spark, path)

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        build_staging_writer(df).save(f"{self.path}/micro_batch={micro_batch_id}")

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(self.path).drop("micro_batch")
        )
