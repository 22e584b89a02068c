"""Vector sums and means by key, and element-wise matrix sums.

Each task pre-aggregates its rows before the shuffle, and the merge streams over sorted partial sums. This
tolerates any key skew: a hot key shuffles one row per task and is never held in memory as a group.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, min_by, struct
from pyspark.sql.types import BinaryType, DataType, LongType, StructType

from shelfrank.blocks import (
    Block,
    factorize_values,
    to_list_array,
    to_binary_array,
    pieces,
    indices_by_group,
    read_blocks,
    to_block,
    normalize_rows,
)
from shelfrank.defaults import DIMENSION
from shelfrank.functions.ratings import round_score
from shelfrank.functions.vectors import squared_distance
from shelfrank.operators.joins import join_lookup
from shelfrank.schemas import VECTOR, struct_of
from shelfrank.session import max_broadcast_bytes, get_stage_parallelism
from shelfrank.tasks import map_batches

# Number of most frequent keys whose partial sums a task buffers between blocks.
_MAX_BUFFERED_KEYS = 256


def unit_mean_vectors(df: DataFrame, key: str, dimension: int = DIMENSION) -> DataFrame:
    """Return the ``vector_count`` and L2-normalized mean of the valid vectors for each non-null key."""
    partial_df = _partial_sums(df, key, dimension)
    return _merge(
        partial_df,
        key,
        dimension,
        VECTOR,
        lambda sums: to_list_array(normalize_rows(sums.matrix)),
    )


def mean_vectors(df: DataFrame, key: str, dimension: int = DIMENSION) -> DataFrame:
    """Return the ``vector_count`` and mean vector, packed in double precision, for each non-null key."""

    def compute_means(sums: Block) -> pa.Array:
        return to_binary_array(sums.matrix / sums.column("vector_count")[:, None])

    return _merge(
        _partial_sums(df, key, dimension), key, dimension, BinaryType(), compute_means
    )


def find_representatives_and_outliers(
    df: DataFrame, key: str, dimension: int = DIMENSION
) -> DataFrame:
    """Find the reviews nearest to and farthest from each key's centroid.

    ``spread`` is the mean squared distance to the centroid. Ties are broken by the lowest review ID.
    """
    centroids_df = mean_vectors(df, key, dimension).select(
        key, col("embedding").alias("mean")
    )
    distance = squared_distance(col("embedding"), col("mean"), dimension)
    distances_df = (
        join_lookup(df, centroids_df, key)
        .select(key, "review_id", distance.alias("distance"))
        .dropna()
    )
    rounded_distance = round_score(col("distance"))
    return distances_df.groupBy(key).agg(
        count("*").alias("vector_count"),
        min_by("review_id", struct(rounded_distance, "review_id")).alias(
            "typical_review_id"
        ),
        min_by("review_id", struct(-rounded_distance, "review_id")).alias(
            "unusual_review_id"
        ),
        avg("distance").alias("spread"),
    )


def sum_matrices(
    df: DataFrame,
    compute_matrices: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices, all of the given ``shape``, that ``compute_matrices`` produces for each partition.

    The partition totals are collected to the driver if their combined size is small. Otherwise they are first
    merged by matrix row in a shuffle, and a single matrix is collected.
    """
    spark, width = df.sparkSession, shape[1]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute_matrices(batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "vector_count": np.ones_like(nonzero_rows),
                "embedding": to_binary_array(total[nonzero_rows]),
            }
        )

    num_partitions = 2 * get_stage_parallelism(spark)
    partial_df = map_batches(
        df.coalesce(num_partitions),
        sum_partition,
        _vector_sum_schema("row", LongType(), BinaryType()),
    )
    if num_partitions * shape[0] * width * 8 > max_broadcast_bytes(spark):
        partial_df = _merge(
            partial_df,
            "row",
            width,
            BinaryType(),
            lambda sums: to_binary_array(sums.matrix),
        )
    row_sums = _sum_by_key([to_block(partial_df.toArrow(), width)], "row")
    result = np.zeros(shape)
    result[row_sums.column("row")] = row_sums.matrix
    return result


def _partial_sums(df: DataFrame, key: str, dimension: int) -> DataFrame:
    def select_frequent_keys(sums: Block) -> np.ndarray:
        return np.argsort(-sums.column("vector_count"))[:_MAX_BUFFERED_KEYS]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _aggregate_blocks(
            read_blocks(batches, dimension), key, select_frequent_keys
        ):
            yield from sums.with_columns(embedding=to_binary_array(sums.matrix))

    keyed_df = df.filter(col(key).isNotNull())
    with_counts_df = keyed_df.select(
        key, lit(1).cast("long").alias("vector_count"), "embedding"
    )
    return map_batches(
        with_counts_df,
        sum_partition,
        _vector_sum_schema(key, df.schema[key].dataType, BinaryType()),
    )


def _merge(
    partial_df: DataFrame,
    key: str,
    dimension: int,
    vector_type: DataType,
    finalize: Callable[[Block], pa.Array],
) -> DataFrame:
    def select_last_key(sums: Block) -> np.ndarray:
        return np.array([len(sums) - 1])

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _aggregate_blocks(
            read_blocks(batches, dimension, rows=1), key, select_last_key
        ):
            yield from sums.with_columns(embedding=finalize(sums))

    sorted_df = partial_df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df,
        merge_partition,
        _vector_sum_schema(key, partial_df.schema[key].dataType, vector_type),
    )


def _aggregate_blocks(
    blocks: Iterable[Block], key: str, select_buffered: Callable[[Block], np.ndarray]
) -> Iterator[Block]:
    """Sum each block by key. Sums chosen by ``select_buffered`` merge into the next block; the rest are emitted."""
    buffer: list[Block] = []
    for block in blocks:
        sums = _sum_by_key([*buffer, block], key)
        buffer_indices = select_buffered(sums)
        buffer = [sums.take(buffer_indices)]
        flush_indices = np.delete(np.arange(len(sums)), buffer_indices)
        for chunk in pieces(len(flush_indices)):
            yield sums.take(flush_indices[chunk])
        del block, sums
    yield from buffer


def _sum_by_key(blocks: list[Block], key: str) -> Block:
    """Sum the blocks into one row per key, in order of first appearance. Sums are accumulated in place."""
    rows = pa.concat_tables([block.rows for block in blocks], promote_options="default")
    codes = factorize_values(rows[key])
    first_indices = np.unique(codes, return_index=True)[1]
    # Initialize with -0.0, the additive identity that also preserves signed zeros.
    totals = np.full((len(first_indices), blocks[0].matrix.shape[1]), -0.0)
    for block, block_codes in zip(
        blocks, np.split(codes, np.cumsum([len(block) for block in blocks]))
    ):
        for code, indices in indices_by_group(block_codes).items():
            vectors = block.matrix[indices]
            totals[code] += (
                vectors.sum(axis=0, dtype=np.float64)
                if len(vectors) > 1
                else vectors[0]
            )
    counts = np.bincount(codes, rows["vector_count"].to_numpy()).astype(np.int64)
    return Block(
        pa.table({key: rows[key].take(first_indices), "vector_count": counts}), totals
    )


def _vector_sum_schema(
    key: str, key_type: DataType, vector_type: DataType
) -> StructType:
    return struct_of(**{key: key_type}, vector_count=LongType(), embedding=vector_type)
