"""Utilities for applying Python functions to the Arrow batches of a Spark task."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from threading import Event
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from shelfrank.session import UNIX_SOCKETS_SETTING, session_settings

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
BatchFunction = Callable[[Iterator[Batch]], Iterable[Batch]]

_PATIENCE_SECONDS = 1.0
_RELIEF_BYTES = 8 * 2**20
_MAX_AHEAD_BYTES = 256 * 2**20
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def map_batches(
    rows: DataFrame, function: BatchFunction[pa.RecordBatch], schema: StructType | str
) -> DataFrame:
    """Apply ``rows.mapInArrow(function, schema)``, guarding against deadlock when input and output are both large."""
    return rows.mapInArrow(_with_deadlock_guard(function, rows.sparkSession), schema)


def map_column(
    column: Column, function: BatchFunction[pa.Array], data_type: DataType | str
) -> Column:
    """Apply ``function`` to batches of ``column`` as an Arrow UDF that returns one value per input row."""
    guarded_function = _with_deadlock_guard(function, SparkSession.active())

    def apply_function(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return guarded_function(batches)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a downstream filter on its result.
    return arrow_udf(apply_function, data_type).asNondeterministic()(column)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes, for wide rows."""
    return session_settings(spark, _SMALL_BATCHES)


def release_memory() -> None:
    """Release unused memory from the Arrow pools, which a worker would otherwise retain indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_deadlock_guard(
    function: BatchFunction[Batch], spark: SparkSession
) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """Wrap ``function`` to prevent socket deadlocks and release unused memory when it finishes.

    Uses :func:`run_with_read_ahead` unless Unix domain sockets are enabled, which is the recommended setup.
    """
    may_deadlock = spark.conf.get(UNIX_SOCKETS_SETTING, "false").lower() != "true"

    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from (
            run_with_read_ahead(function, batches)
            if may_deadlock
            else function(batches)
        )
        release_memory()

    return wrapper


def run_with_read_ahead(
    function: BatchFunction[Batch], batches: Iterable[Batch]
) -> Iterator[Batch]:
    """Yield from ``function(batches)``, prefetching a bounded amount of input whenever an output write blocks.

    A task communicates with the JVM over one loopback connection. If its receive buffer overflows, some Linux
    kernels ignore ACKs until the task reads again, so a task that is writing would deadlock.
    """
    batch_iter, buffer = iter(batches), deque()

    def iter_inputs() -> Iterator[Batch]:
        while (
            batch := buffer.popleft() if buffer else next(batch_iter, None)
        ) is not None:
            yield batch

    def get_buffered_bytes() -> int:
        return sum(batch.nbytes for batch in buffer)

    def prefetch(output_sent: Event) -> None:
        while not output_sent.wait(_PATIENCE_SECONDS):
            target_bytes = min(get_buffered_bytes() + _RELIEF_BYTES, _MAX_AHEAD_BYTES)
            while (
                get_buffered_bytes() < target_bytes
                and (batch := next(batch_iter, None)) is not None
            ):
                buffer.append(batch)

    with ThreadPoolExecutor(max_workers=1) as thread_pool:
        for output in function(iter_inputs()):
            output_sent = Event()
            prefetch_future = thread_pool.submit(prefetch, output_sent)
            try:
                yield output
            finally:
                output_sent.set()
            prefetch_future.result()
