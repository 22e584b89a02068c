"""DataFrame helpers used by the corpus operators to persist intermediate results and batch rows for tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, call_function, col, lit, transform, xxhash64
from pyspark.sql.types import StructType

from shelfrank.execution import materialize
from shelfrank.llm.arrays import find_run_starts
from shelfrank.session import new_scratch_path, session_settings, get_stage_parallelism
from shelfrank.tasks import map_batches, release_memory

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class PortableBroadcast:
    """A broadcast ``value`` serialized with its class definitions, since executors may not have this package.

    Each Python worker deserializes it once and caches it for later tasks in the job.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._forms = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._forms.value
        if "pickled" in cache:
            cache["live"] = pickle.loads(cache.pop("pickled"))
        return cache["live"]


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back, to enable column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files immediately."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, independent of partitioning. A hash prefilter limits the shuffle."""
    row_hash = xxhash64(*df.columns)
    return (
        df.filter((row_hash / 2.0**64 + 0.5) * df.count() <= 2 * max_rows)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside an array function."""
    return transform(array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Group by the integer ``key`` column and apply ``func`` to each group. The caller must bound the group size.

    Consecutive keys go to consecutive partitions, which causes less skew than hash partitioning a few large groups.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield keys[start], batch[start:end]

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _concat_batch_groups(split_by_key(batches)))

    partitioned_df = df.repartitionById(
        get_stage_parallelism(df.sparkSession), col(key).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key), apply_to_groups, schema
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into tables with about ``target_bytes`` of text in ``column``. Texts are never split."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        byte_offset = 0
        for batch in batches:
            # Add a fixed per-row overhead so that empty texts also count toward the chunk size.
            lengths = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
                + 16
            )
            chunk_ids = (byte_offset + lengths.cumsum() - lengths) // target_bytes
            byte_offset += lengths.sum()
            for start, end in pairwise([*find_run_starts(chunk_ids), len(chunk_ids)]):
                yield chunk_ids[start], batch[start:end]

    return _concat_batch_groups(assign_chunk_ids())


def _concat_batch_groups(
    keyed_batches: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[pa.Table]:
    """Yield one table per run of batches with the same key, releasing unused memory after each is processed."""
    for _, group in groupby(keyed_batches, itemgetter(0)):
        yield pa.Table.from_batches([batch for _, batch in group])
        release_memory()
