"""Conversion to and from the packed binary format used to shuffle, checkpoint and cache vectors."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from shelfrank.blocks import to_list_array, to_binary_array, read_blocks
from shelfrank.defaults import DIMENSION
from shelfrank.functions.vectors import has_dimension
from shelfrank.schemas import VECTOR, concat_schemas, struct_of
from shelfrank.tasks import map_batches


def pack_vectors(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows with a valid ``embedding``, packed as binary. Cache the result for repeated searches."""
    if _is_packed(df):
        return df

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimension, rows=1):
            yield from block.with_columns(embedding=to_binary_array(block.matrix))

    schema = concat_schemas(
        df.drop("embedding").schema, struct_of(embedding=BinaryType())
    )
    return map_batches(filter_by_dimension(df, dimension), pack, schema)


def unpack_vectors(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows with a valid ``embedding``, unpacked to an array of 32-bit floats."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, dimension, rows=1):
            yield from block.with_columns(
                embedding=to_list_array(block.matrix.astype("f4"))
            )

    return map_batches(
        df,
        unpack,
        concat_schemas(df.drop("embedding").schema, struct_of(embedding=VECTOR)),
    )


def filter_by_dimension(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and has length ``dimension``. Packed vectors are already validated."""
    return (
        df if _is_packed(df) else df.filter(has_dimension(col("embedding"), dimension))
    )


def _is_packed(df: DataFrame) -> bool:
    return isinstance(df.schema["embedding"].dataType, BinaryType)
