"""Block nested-loop join of two large vector tables, using bounded-size tiles.

The join key is ``zone``. Each zone's queries and items are split into slices according to their row counts,
and a *tile* pairs one query slice with one item slice. This handles skew, as a larger zone simply gets
more tiles. A task buffers a tile's items and streams its queries against them one block at a time, so
the items are not reshuffled for each block of queries.

Rows are shuffled and buffered as *bundles*: losslessly compressed batches of rows from the same tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from shelfrank.blocks import (
    Block,
    to_byte_matrix,
    coalesce_blocks,
    to_binary_array,
    pieces,
    indices_by_group,
    read_blocks,
)
from shelfrank.execution import materialize_with_metric
from shelfrank.operators.joins import Lookup
from shelfrank.operators.ordering import with_exclusive_running_sum
from shelfrank.operators.packing import filter_by_dimension
from shelfrank.session import get_total_cores
from shelfrank.tasks import map_batches

TileFunction = Callable[[Block, Iterable[Block]], Iterable[pa.RecordBatch]]

_MAX_SLICE_ITEMS = 262_144
_MAX_SLICE_QUERIES = 524_288
_MIN_SLICE_ROWS = 1024
_BLOCK_QUERIES = 16_384
_BUNDLE_ROWS = 512
_MAX_TASKS = 100_000


def map_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_func: TileFunction,
    schema: StructType,
    queries_per_block: int,
    dimension: int,
) -> DataFrame:
    """Apply ``tile_func`` to every tile, pairing each query with each item in its zone exactly once.

    Each call receives up to about ``queries_per_block`` queries. Both inputs are read twice; the first pass only
    counts the rows per zone.
    """
    grids, tile_count = _plan_tile_grids(queries, items)
    queries_per_block = min(queries_per_block, _BLOCK_QUERIES)
    first_tile = col("_first_tile")
    height = col("_query_slices")
    width = col("_item_slices")

    def bundle_by_tile(
        df: DataFrame, is_query: bool, slice_id: Column, tiles: Column
    ) -> DataFrame:
        tiled = (
            grids.joined_to(df, "zone")
            .withColumn("_slice", slice_id)
            .withColumn("_tile", explode(tiles))
        )
        # A single sort key that orders each tile's items immediately before its queries.
        keyed = tiled.select(
            (2 * col("_tile") + int(is_query)).alias("_slot"), *df.columns
        )
        return _bundle_vectors(
            keyed,
            dimension,
            min(_BUNDLE_ROWS, queries_per_block) if is_query else _BUNDLE_ROWS,
        )

    query_slice = pmod(F.hash("query_id"), height)
    item_slice = pmod(
        F.hash(*items.drop("embedding").columns, spark_partition_id()), width
    )
    slice_col = col("_slice")
    query_tiles = sequence(
        first_tile + slice_col * width, first_tile + (slice_col + 1) * width - 1
    )
    item_tiles = sequence(
        first_tile + slice_col, first_tile + height * width - 1, width
    )
    query_bundles = bundle_by_tile(queries, True, query_slice, query_tiles)
    combined = query_bundles.union(
        bundle_by_tile(
            filter_by_dimension(items, dimension), False, item_slice, item_tiles
        )
    )

    def deserialize_bundles(bundles: Iterable[tuple[int, bytes]]) -> Iterator[Block]:
        return (_deserialize_block(bundle, dimension) for _, bundle in bundles)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            (slot.as_py(), bundle.as_py())
            for batch in batches
            for slot, bundle in zip(*batch.columns)
        )
        item_buffer: dict[int, list[tuple[int, bytes]]] = {}
        for slot, bundles in groupby(records, itemgetter(0)):
            tile, is_query = divmod(slot, 2)
            if not is_query:
                item_buffer.clear()
                item_buffer[tile] = _serialize_by_cell(
                    coalesce_blocks(deserialize_bundles(bundles))
                )
            elif tile in item_buffer:
                for block in coalesce_blocks(
                    deserialize_bundles(bundles), queries_per_block
                ):
                    yield from tile_func(
                        block, coalesce_blocks(deserialize_bundles(item_buffer[tile]))
                    )

    num_tasks = min(max(tile_count, 1), _MAX_TASKS)
    partitioned = combined.repartitionById(
        num_tasks, pmod(shiftright("slot", 1), lit(num_tasks)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("slot"), process_partition, schema
    )


def _plan_tile_grids(queries: DataFrame, items: DataFrame) -> tuple[Lookup, int]:
    """Return a lookup of each zone's slice counts and first tile id, along with the total tile count.

    Slices shrink below the maximum size when there would otherwise be fewer tiles than cores.
    """
    tagged = queries.select("zone", lit(True).alias("is_query")).union(
        items.select("zone", lit(False))
    )
    zone_counts = tagged.groupBy("zone").agg(
        count_if("is_query"), count_if(~col("is_query"))
    )
    query_count = col("asking").cast("double")
    item_count = col("stored")
    matched_zones = zone_counts.toDF("zone", "asking", "stored").filter(
        query_count * item_count > 0
    )
    sizes, total_pairs = materialize_with_metric(
        matched_zones, F.sum(query_count * item_count)
    )

    pairs_per_core = (total_pairs or 0) / get_total_cores(queries.sparkSession)
    queries_per_slice = min(
        _MAX_SLICE_QUERIES, max(_MIN_SLICE_ROWS, math.sqrt(pairs_per_core))
    )
    items_per_slice = min(
        _MAX_SLICE_ITEMS, max(_MIN_SLICE_ROWS, pairs_per_core / queries_per_slice)
    )
    height = ceil(query_count / queries_per_slice)
    width = ceil(item_count / items_per_slice)
    grids = sizes.select("zone", height, width, height * width).toDF(
        "zone", "_query_slices", "_item_slices", "_tiles"
    )
    grids_with_offsets = with_exclusive_running_sum(
        grids, "_tiles", ["zone"], "_first_tile"
    ).drop("_tiles")
    return Lookup(grids_with_offsets), grids.agg(F.sum("_tiles")).first()[0] or 0


def _bundle_vectors(rows: DataFrame, dimension: int, size: int) -> DataFrame:
    """Serialize valid vectors by ``_slot`` into (``slot``, ``bundle``) records of at most ``size`` rows each."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimension):
            payload = Block(block.rows.drop_columns("_slot"), block.matrix)
            slots, bundles = zip(
                *_serialize_by_group(payload, block.column("_slot"), size)
            )
            yield pa.record_batch(
                {
                    "slot": pa.array(slots, pa.int64()),
                    "bundle": pa.array(bundles, pa.binary()),
                }
            )

    return map_batches(rows, serialize_partition, "slot long, bundle binary")


def _serialize_by_cell(items: Iterable[Block]) -> list[tuple[int, bytes]]:
    """Serialize items sorted by ``cell``, if present, so that queries scan all of a cell's items together."""
    bundles = []
    for block in items:
        bundles += _serialize_by_group(
            block, np.broadcast_to(block.column_or("cell", 0), len(block)), _BUNDLE_ROWS
        )
    return sorted(bundles, key=itemgetter(0))


def _serialize_by_group(
    block: Block, group_keys: np.ndarray, size: int
) -> Iterator[tuple[int, bytes]]:
    for key, indices in indices_by_group(group_keys).items():
        for chunk in pieces(len(indices), size):
            yield key, _serialize_block(block.take(indices[chunk]))


def _serialize_block(block: Block) -> bytes:
    """Serialize a block as zstd-compressed Arrow IPC, byte-stream splitting the floats to improve compression."""
    byte_planes = (
        np.ascontiguousarray(block.matrix)
        .view(np.uint8)
        .reshape(-1, block.matrix.itemsize)
        .T
    )
    table = block.rows.append_column(
        "embedding", to_binary_array(byte_planes.reshape(len(block), -1))
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_block(bundle: bytes, dimension: int) -> Block:
    table = pa.ipc.open_stream(
        bundle, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    raw = to_byte_matrix(table["embedding"].combine_chunks())
    byte_planes = raw.reshape(raw.shape[1] // dimension, -1)
    matrix = (
        np.stack(byte_planes, axis=1)
        .view(f"<f{len(byte_planes)}")
        .reshape(-1, dimension)
    )
    return Block(table.drop_columns("embedding"), matrix)
