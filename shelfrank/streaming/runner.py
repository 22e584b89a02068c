"""Run Structured Streaming jobs over a directory of incoming files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfrank.execution import get_scan_parallelism
from shelfrank.session import new_scratch_path, session_settings
from shelfrank.sources import filesystem


class StreamJob(Protocol):
    """A streaming job that incrementally updates a stored result."""

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Return a writer that applies the job to a stream, without starting it."""
        ...

    def result(self) -> DataFrame:
        """Return the current stored result."""
        ...


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``input_dir`` and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def run_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> None:
    """Resume from ``checkpoint``, process all available data, and stop.

    If ``interval`` is set (e.g. ``"1 minute"``), keep running and poll for new files at that trigger interval.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(df: DataFrame, job: StreamJob, num_chunks: int = 2) -> DataFrame:
    """Replay a static DataFrame through a streaming job, e.g. for a backfill, and return the job's result.

    Rows are assigned to chunks round-robin, so they arrive out of order. The stream is stopped after
    each chunk and restarted from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    chunked_df = df.withColumn(
        "instalment", pmod(monotonically_increasing_id(), lit(num_chunks))
    )
    chunked_df.write.partitionBy("instalment").parquet(staging_dir)
    filesystem.make_directory(spark, input_dir)
    for partition in sorted(
        filesystem.list_directory(spark, staging_dir, "instalment=")
    ):
        filesystem.rename(
            spark, f"{staging_dir}/{partition}", f"{input_dir}/{partition}"
        )
        # Adaptive query execution cannot repartition streaming state, so set the partition count to fit the input.
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(get_scan_parallelism(df))}
        ):
            run_stream(
                job.writer(read_parquet_stream(spark, input_dir, df.schema)),
                f"{scratch_dir}/checkpoint",
            )
    return job.result()
