"""A vector store with 16x compression that can be searched without the original vectors.

Each code holds a vector's PCA coordinates, quantized to int8, and two 32-bit floats: the quantization
scale and the norm of the projection residual. The residuals of any two vectors are assumed to be
orthogonal, which reduces the estimated distance to a squared Euclidean distance between
low-dimensional vectors.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from shelfrank.blocks import to_byte_matrix, to_binary_array, read_blocks, squared_norms
from shelfrank.defaults import DIMENSION, NEIGHBORS
from shelfrank.models.linear import LinearMap, fit_principal_directions
from shelfrank.schemas import REVIEW_VECTORS, concat_schemas, struct_of
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.tasks import map_batches

_log = logging.getLogger(__name__)

CODE_BYTES = 96
_FLOAT_BYTES = 8
_MAX_QUANTIZATION_LEVEL = 127


class CompressedStore:
    """The ``codes`` and their ``projection``, as written to ``path`` by :meth:`build`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        code_bytes: int = CODE_BYTES,
        dimension: int = DIMENSION,
    ) -> "CompressedStore":
        """Compress every valid vector to ``code_bytes`` bytes and write the store to ``path``."""
        store = cls(vectors.sparkSession, path)
        projection = fit_principal_directions(
            vectors, code_bytes - _FLOAT_BYTES, dimension
        )
        projection.save(store.spark, f"{path}/projection")
        codes = _map_vectors(vectors.select(REVIEW_VECTORS.names), projection, _encode)
        codes.withColumnRenamed("embedding", "code").write.parquet(f"{path}/codes")
        _log.info(
            "Stored %d bytes per vector instead of %d at %s",
            code_bytes,
            4 * dimension,
            path,
        )
        return store

    @cached_property
    def projection(self) -> LinearMap:
        return LinearMap.load(self.spark, f"{self.path}/projection")

    def codes(self) -> DataFrame:
        """Read the stored rows: ``review_id``, ``parent_asin`` and the binary ``code``."""
        schema = "review_id bigint, parent_asin string, code binary"
        return self.spark.read.schema(schema).parquet(f"{self.path}/codes")

    def search(self, queries: DataFrame, k: int = NEIGHBORS) -> DataFrame:
        """Return each query's ``k`` nearest reviews by ``estimated_distance``."""

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                embeddings = to_binary_array(_decode(to_byte_matrix(batch["code"])))
                yield batch.drop_columns("code").append_column("embedding", embeddings)

        items = map_batches(
            self.codes(),
            decode,
            "review_id bigint, parent_asin string, embedding binary",
        )
        spec = SearchSpec(k=k, dimension=self.projection.outputs + 2)
        hits = nearest_neighbors(
            _map_vectors(queries, self.projection, _augment_query_vectors), items, spec
        )
        return hits.withColumnRenamed("distance", "estimated_distance")


def _map_vectors(
    vectors: DataFrame,
    projection: LinearMap,
    convert: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Replace each valid vector with ``convert`` applied to its projected coordinates and residual norm."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, projection.inputs, rows=1):
            coordinates = projection.apply(block.matrix)
            residual_sq_norms = squared_norms(
                block.matrix - projection.centre
            ) - squared_norms(coordinates)
            converted = convert(coordinates, np.sqrt(np.maximum(residual_sq_norms, 0)))
            yield from block.with_columns(embedding=to_binary_array(converted))

    schema = concat_schemas(
        vectors.drop("embedding").schema, struct_of(embedding=BinaryType())
    )
    return map_batches(vectors, project, schema)


def _encode(coordinates: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    scale = np.abs(coordinates).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    quantized = np.rint(coordinates / np.where(scale > 0, scale, 1)[:, None]).astype(
        np.int8
    )
    floats = np.column_stack([scale, left_out]).astype("<f4")
    return np.hstack([quantized.view(np.uint8), floats.view(np.uint8)])


def _decode(codes: np.ndarray) -> np.ndarray:
    scale, residual_norms = np.ascontiguousarray(codes[:, -_FLOAT_BYTES:]).view("<f4").T
    coordinates = codes[:, :-_FLOAT_BYTES].view(np.int8) * scale[:, None]
    return np.column_stack([coordinates, np.zeros_like(residual_norms), residual_norms])


def _augment_query_vectors(coordinates: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    return np.column_stack([coordinates, left_out, np.zeros_like(left_out)]).astype(
        np.float32
    )
