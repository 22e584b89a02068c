"""A Parquet store of review vectors, partitioned into batches of consecutive review ids.

Each partition directory is named after its batch's first and last id, such as ``id_range=50000_99999``. A batch is
the unit of work: it fits in one task and one file, and can be overwritten independently. A metadata file at the
store's root records which encoder produced the vectors.

Replacement stores and compacted batches are written once to the sibling staging directory ``<path>.work``. One rename
marks them as ready; further renames archive the old data and move the new data into place. If a run is interrupted
during these moves, the next writer completes them. Readers never move files, and nothing is deleted.
"""

import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from shelfrank.defaults import BATCH_ROWS
from shelfrank.encoders.base import Encoder, check_same_encoder
from shelfrank.functions.ranges import (
    batch_label,
    in_range,
    isin_integers,
    range_bucket,
)
from shelfrank.operators.joins import Lookup
from shelfrank.schemas import REVIEW_VECTORS, concat_schemas, struct_of
from shelfrank.session import get_stage_parallelism, unique_name
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import build_append_writer

_log = logging.getLogger(__name__)

_ID_RANGE_COLUMN = "id_range"
_ENCODER_METADATA_FILE = "_encoder.json"
_READY_STORE_DIR = "ready_store"
_READY_BATCHES_DIR = "ready_batches"
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # Row groups of about 12 MB let multiple tasks read one batch in parallel.
    "parquet.block.row.count.limit": "8192",
}


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read all review vectors from a vector store or any other Parquet file or directory."""
    return (
        spark.read.schema(REVIEW_VECTORS)
        .parquet(_resolve_read_path(spark, path))
        .select(REVIEW_VECTORS.names)
    )


def read_vectors_for_encoder(
    encoder: Encoder, spark: SparkSession, path: str, batches: range | None = None
) -> DataFrame:
    """Read vectors for text search, optionally limited to a range of batches. Raise on an encoder mismatch."""
    check_same_encoder(read_encoder_fingerprint(spark, path), encoder.fingerprint, path)
    if batches is None:
        return read_vectors(spark, path)
    read_path = _resolve_read_path(spark, path)
    if batch_rows := _infer_batch_rows(spark, read_path):
        return _scan_vectors(spark, read_path, batch_rows, batches).select(
            REVIEW_VECTORS.names
        )
    id_filter = in_range(
        col("review_id"), batches.start * BATCH_ROWS, batches.stop * BATCH_ROWS
    )
    return read_vectors(spark, path).filter(id_filter)


def read_encoder_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return the encoder fingerprint of a store or index, or ``None`` if none is recorded."""
    read_path = _resolve_read_path(spark, path)
    return (
        filesystem.read_json(spark, f"{read_path}/{_ENCODER_METADATA_FILE}")
        if filesystem.is_directory(spark, read_path)
        else None
    )


def write_encoder_fingerprint(
    spark: SparkSession, directory: str, fingerprint: str | None
) -> None:
    if fingerprint is not None:
        filesystem.write_json(
            spark, f"{directory}/{_ENCODER_METADATA_FILE}", fingerprint
        )


class VectorStore:
    """A vector store at ``path``, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, batch_rows: int = BATCH_ROWS):
        self.spark = spark
        self.path = path
        self.batch_rows = batch_rows
        _commit_pending_moves(spark, path)
        filesystem.make_directory(spark, path)
        # Mixing batch sizes in one store would produce overlapping id ranges.
        if (stored_batch_rows := _infer_batch_rows(spark, path)) not in (
            None,
            batch_rows,
        ):
            raise ValueError(
                f"{path} has batches of {stored_batch_rows}, not {batch_rows}"
            )

    def admit(self, encoder: Encoder) -> None:
        """Validate ``encoder`` against the stored fingerprint, recording it first if the store is new."""
        _commit_pending_moves(self.spark, self.path)
        if self._is_new():
            write_encoder_fingerprint(self.spark, self.path, encoder.fingerprint)
        check_same_encoder(
            read_encoder_fingerprint(self.spark, self.path),
            encoder.fingerprint,
            self.path,
        )

    @contextmanager
    def replacement(self) -> Iterator["VectorStore"]:
        """Yield an empty store that replaces this one if the ``with`` block succeeds."""
        _commit_pending_moves(self.spark, self.path)
        if self._is_new():
            yield self
        else:
            yield from self._draft(_READY_STORE_DIR)

    @contextmanager
    def batch_replacements(self) -> Iterator["VectorStore"]:
        """Like :meth:`replacement`, but replace only the batches written to the staging store."""
        yield from self._draft(_READY_BATCHES_DIR)

    def batch_of(self) -> Column:
        """Return an expression that derives the batch number from ``review_id``."""
        return range_bucket(col("review_id"), self.batch_rows)

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read ``review_id``, ``parent_asin``, ``batch`` and ``embedding``, scanning only ``batches`` if given."""
        vectors_df = _scan_vectors(self.spark, self.path, self.batch_rows, batches)
        return vectors_df.select("review_id", "parent_asin", "batch", "embedding")

    def read_listed(self, batch_lookup: Lookup) -> DataFrame:
        """Like :meth:`read`, but take the ``batch`` numbers from a lookup table of any size."""
        # Dynamic partition pruning applies only when the other side of the join has a filter.
        batches_df = batch_lookup.hinted().filter(col("batch") >= -(2**63))
        vectors_df = self.read()
        return vectors_df.join(batches_df, "batch", "left_semi").select(
            vectors_df.columns
        )

    def manifest(self) -> DataFrame:
        """Return the label, file count, row count, null vector count and min/max id of each non-empty batch."""
        return (
            _scan_vectors(self.spark, self.path, self.batch_rows)
            .groupBy("batch", col(_ID_RANGE_COLUMN).alias("label"))
            .agg(
                count_distinct("file").alias("files"),
                count("*").alias("stored_rows"),
                count_if(col("embedding").isNull()).alias("null_vectors"),
                F.min("review_id").alias("min_review_id"),
                F.max("review_id").alias("max_review_id"),
            )
        )

    def rows_for(self, df: DataFrame, batches: Collection[int]) -> DataFrame:
        """Filter ``df`` to the rows whose ``review_id`` belongs to one of ``batches``."""
        start = min(batches, default=0)
        end = max(batches, default=-1) + 1
        in_range_df = df.filter(
            in_range(col("review_id"), start * self.batch_rows, end * self.batch_rows)
        )
        return (
            in_range_df.withColumn("_batch", self.batch_of())
            .filter(isin_integers("_batch", batches))
            .drop("_batch")
        )

    def rows_for_listed(self, df: DataFrame, batch_lookup: Lookup) -> DataFrame:
        """Like :meth:`rows_for`, but take the ``batch`` numbers from a lookup table."""
        return (
            df.withColumn("batch", self.batch_of())
            .join(batch_lookup.hinted(), "batch", "left_semi")
            .drop("batch")
        )

    def gather(self, df: DataFrame, min_partitions: int = 1) -> DataFrame:
        """Repartition ``df`` so that each batch is in a single partition, distributing batches evenly."""
        num_partitions = max(get_stage_parallelism(self.spark), min_partitions)
        return df.repartitionById(
            num_partitions, pmod(self.batch_of(), lit(num_partitions)).cast("int")
        )

    def replace(
        self,
        vectors_df: DataFrame,
        batches: Collection[int] = (),
        gathered: bool = False,
    ) -> int:
        """Overwrite each batch in ``vectors_df`` with a single file and return the number of rows written.

        Any of ``batches`` absent from ``vectors_df`` is truncated. Set ``gathered`` to skip the shuffle when
        the vectors are already partitioned by :meth:`gather`.
        """
        row_count, written_batches = self._write(
            vectors_df if gathered else self.gather(vectors_df), True, batches
        )
        self.clear(set(batches) - written_batches)
        return row_count

    def clear(self, batches: Iterable[int]) -> None:
        """Truncate the given batches."""
        for batch in batches:
            first_id = batch * self.batch_rows
            batch_path = f"{self.path}/{_ID_RANGE_COLUMN}={first_id}_{first_id + self.batch_rows - 1}"
            if filesystem.exists(self.spark, batch_path):
                self.spark.createDataFrame([], REVIEW_VECTORS).limit(0).write.mode(
                    "overwrite"
                ).parquet(batch_path)

    def append(self, vectors_df: DataFrame) -> int:
        """Append vectors to their batches as new files, without a shuffle, and return the number of rows written."""
        return self._write(vectors_df, overwrite=False)[0]

    def _write(
        self,
        vectors_df: DataFrame,
        overwrite: bool,
        tracked_batches: Collection[int] = (),
    ) -> tuple[int, set[int]]:
        """Write the vectors and return the row count and the subset of ``tracked_batches`` that received rows."""
        observation = Observation()
        tracked_batch = when(isin_integers("batch", tracked_batches), col("batch"))
        df = vectors_df.select(*REVIEW_VECTORS.names, self.batch_of().alias("batch"))
        df = df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(tracked_batch).alias("batches"),
        )
        output_df = df.drop("batch").withColumn(
            _ID_RANGE_COLUMN, batch_label(self.batch_of(), self.batch_rows)
        )
        writer = (
            output_df.write.mode("overwrite")
            if overwrite
            else build_append_writer(output_df)
        )
        writer.options(**_WRITE_OPTIONS).partitionBy(_ID_RANGE_COLUMN).parquet(
            self.path
        )
        row_count = observation.get["rows"]
        written_batches = set(observation.get["batches"])
        _log.info("Wrote %d vectors to %s", row_count, self.path)
        return row_count, written_batches

    def _is_new(self) -> bool:
        return (
            _infer_batch_rows(self.spark, self.path) is None
            and read_encoder_fingerprint(self.spark, self.path) is None
        )

    def _draft(self, ready_dir_name: str) -> Iterator["VectorStore"]:
        staging_store = VectorStore(
            self.spark, _work_path(self.path, unique_name("draft")), self.batch_rows
        )
        yield staging_store
        filesystem.rename(
            self.spark, staging_store.path, _work_path(self.path, ready_dir_name)
        )
        _commit_pending_moves(self.spark, self.path)


def _scan_vectors(
    spark: SparkSession,
    path: str,
    batch_rows: int,
    batches: Collection[int] | None = None,
) -> DataFrame:
    schema = concat_schemas(
        REVIEW_VECTORS, struct_of(**{_ID_RANGE_COLUMN: StringType()})
    )
    first_id = substring_index(_ID_RANGE_COLUMN, "_", 1).cast("long")
    metadata_columns = {
        "batch": range_bucket(first_id, batch_rows),
        "file": col("_metadata.file_name"),
    }
    vectors_df = spark.read.schema(schema).parquet(path).withColumns(metadata_columns)
    return (
        vectors_df
        if batches is None
        else vectors_df.filter(isin_integers("batch", batches))
    )


def _infer_batch_rows(spark: SparkSession, path: str) -> int | None:
    name = next(filesystem.list_directory(spark, path, f"{_ID_RANGE_COLUMN}="), None)
    if name is None:
        return None
    first_id, last_id = map(int, name.removeprefix(f"{_ID_RANGE_COLUMN}=").split("_"))
    return last_id - first_id + 1


def _work_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}.work/{name}"


def _resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the directory to read the store from, preferring a ready replacement that has not been moved yet."""
    if filesystem.exists(spark, _work_path(path, _READY_BATCHES_DIR)):
        raise RuntimeError(
            f"A compaction of {path} is running or has stopped; wait for it, or run it again"
        )
    ready_store_path = _work_path(path, _READY_STORE_DIR)
    return ready_store_path if filesystem.exists(spark, ready_store_path) else path


def _commit_pending_moves(spark: SparkSession, path: str) -> None:
    """Move any ready store or batches to ``path``, archiving the replaced data in a new ``retired`` directory."""
    ready_store_path = _work_path(path, _READY_STORE_DIR)
    ready_batches_path = _work_path(path, _READY_BATCHES_DIR)
    archive_path = _work_path(path, unique_name("retired"))

    def archive_if_exists(source_path: str, name: str) -> None:
        if filesystem.exists(spark, source_path):
            filesystem.make_directory(spark, archive_path)
            filesystem.rename(spark, source_path, f"{archive_path}/{name}")

    if filesystem.exists(spark, ready_store_path):
        archive_if_exists(path, "store")
        filesystem.rename(spark, ready_store_path, path)
    for name in filesystem.list_directory(
        spark, ready_batches_path, f"{_ID_RANGE_COLUMN}="
    ):
        archive_if_exists(f"{path}/{name}", name)
        filesystem.rename(spark, f"{ready_batches_path}/{name}", f"{path}/{name}")
    archive_if_exists(ready_batches_path, _READY_BATCHES_DIR)
