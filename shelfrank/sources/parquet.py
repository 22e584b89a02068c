"""Parquet writers for staged data and result tables."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from shelfrank.functions.ranges import range_bucket, shard_label

# Write options for staged data: zstd level 5, 1 MiB pages, at most 100,000 rows per row group.
STAGING_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "5",
    "parquet.page.size": "1048576",
    "parquet.block.row.count.limit": "100000",
}

# Packed vectors rarely repeat and have no useful sort order, so disable dictionary encoding and statistics.
PACKED_VECTOR_FORMAT = {
    "parquet.enable.dictionary#embedding": "false",
    "parquet.column.statistics.enabled#embedding": "false",
}


def build_staging_writer(df: DataFrame) -> DataFrameWriter:
    """Return a compressed Parquet writer that overwrites all existing output."""
    return (
        df.write.format("parquet")
        .options(**STAGING_FORMAT, partitionOverwriteMode="static")
        .mode("overwrite")
    )


def build_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    Appends normally share a temporary directory, so a job would also commit files left by an earlier job that
    was killed. A random application attempt id gives this writer a separate temporary directory.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def write_shards(
    df: DataFrame, position_column: str, rows_per_shard: int, path: str
) -> None:
    """Stage numbered rows in partition directories such as ``shard=0/row_range=0_7000000``.

    Rows are written without a shuffle, so multiple tasks can write a large shard in parallel.
    """
    shard = range_bucket(col(position_column), rows_per_shard)
    sharded_df = df.withColumns(
        {"shard": shard, "row_range": shard_label(shard, rows_per_shard)}
    )
    build_staging_writer(sharded_df).partitionBy("shard", "row_range").save(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and return a DataFrame that reads it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> DataFrame:
    """Like :func:`write_table`, but partition by ``partition_column``. Large partitions are split across tasks."""
    df.hint("rebalance", partition_column).write.options(
        **PACKED_VECTOR_FORMAT
    ).partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
