"""DataFrame execution helpers: checkpointing, size-limited collection and repartitioning."""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from shelfrank.session import get_total_cores, max_broadcast_bytes, get_shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    return materialize_with_metric(df, count("*"))


def collect_if_small(
    df: DataFrame, row_bytes: int, max_rows: int | None = None
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the broadcast limit or ``max_rows``.

    ``row_bytes`` is the estimated row size, used to limit how many rows the size check fetches.
    """
    byte_limit = max_broadcast_bytes(df.sparkSession)
    row_limit = (
        byte_limit // row_bytes
        if max_rows is None
        else min(max_rows, byte_limit // row_bytes)
    )
    table = df.limit(row_limit + 1).toArrow()
    return table if table.num_rows <= row_limit and table.nbytes <= byte_limit else None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Useful for choosing a layout, but not an upper bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_scan_parallelism(df: DataFrame) -> int:
    """Return the task count for expensive work on a scan: one per input partition, and at least one per core."""
    return max(get_total_cores(df.sparkSession), df.rdd.getNumPartitions())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores, before expensive per-row work.

    Avoid calling this on a plan with a shuffle, which Spark would have to execute to get the partition count.
    """
    num_cores = get_total_cores(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
