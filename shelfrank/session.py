"""Spark session helpers: recommended settings, the shared working directory and size limits."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_SETTING = "spark.shelfrank.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

UNIX_SOCKETS_SETTING = "spark.python.unix.domain.socket.enabled"
_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A vector row is 1.5 KB; batches of this size fit in the CPU cache.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Vector data is expensive to decode, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use the JVM's case mappings, since loading ICU tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Over loopback TCP, a Python task with large input and output can stall.
    UNIX_SOCKETS_SETTING: "true",
    # Streaming state has no watermark and grows without bound, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("shelfrank")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session may leave it unset,
    in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Larger tables are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_stage_parallelism(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of the core count and the shuffle partition count."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
