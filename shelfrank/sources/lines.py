"""Read deliveries of raw records as numbered JSON lines."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from shelfrank.execution import materialize
from shelfrank.functions.text import compact_json
from shelfrank.operators.joins import Lookup
from shelfrank.schemas import LINES

NUMBERED_FORMAT = "lines"


def read_delivery(
    spark: SparkSession, path: str, file_format: str = "jsonl"
) -> DataFrame:
    """Read a delivery into ``line_id``, ``source_file`` and ``line`` columns.

    ``file_format`` is ``jsonl`` for plain or compressed JSON Lines files, or ``lines`` for a Parquet table with
    those three columns. Any other value is a Spark file format, and each record is serialized to a JSON line.
    """
    if file_format == NUMBERED_FORMAT:
        return spark.read.schema(LINES).parquet(path)
    lines_df = materialize(scan_lines(spark, path, file_format))
    return (
        FileOrder(lines_df, "place")
        .number(lines_df, "line_id")
        .select("line_id", "source_file", "line")
    )


def scan_lines(spark: SparkSession, path: str, file_format: str = "jsonl") -> DataFrame:
    """Read each ``line`` with its ``source_file``, input ``split`` and ``place``, a sequential id within the split."""
    if file_format == "jsonl":
        raw_df = spark.read.option("lineSep", "\n").text(path)
        line = col("value")
    else:
        raw_df = spark.read.load(path, file_format)
        line = compact_json(struct("*"))
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    lineage_columns = {
        "source_file": col("split.file_path"),
        "place": monotonically_increasing_id(),
    }
    return raw_df.select(split, line.alias("line")).withColumns(lineage_columns)


class FileOrder:
    """Assigns global row numbers to scanned lines, ordered by file name and ``place``.

    ``stored`` must be a checkpoint of the lines, optionally filtered. The order does not depend on how Spark
    splits the files. Offsets are computed by collecting one row count per split, so the lines are never sorted.
    """

    def __init__(self, stored: DataFrame, place: str):
        split_stats_df = stored.groupBy("split").agg(
            count("*").alias("size"), F.min(place).alias("first")
        )
        splits = split_stats_df.orderBy("split").toArrow()
        sizes = splits["size"].to_numpy()
        offsets = pa.table(
            {
                "split": splits["split"],
                "_shift": sizes.cumsum() - sizes - splits["first"].to_numpy(),
            }
        )
        self._place = place
        self._shifts = Lookup(stored.sparkSession.createDataFrame(offsets))

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the zero-based global row number to any subset of the lines."""
        with_offsets_df = self._shifts.joined_to(df, "split")
        return with_offsets_df.withColumn(
            output_column, col(self._place) + col("_shift")
        ).drop("_shift")
