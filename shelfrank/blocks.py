"""Conversion between Arrow vector columns and NumPy matrices, for code that runs on executors.

A vector column is either a numeric array or *packed*: binary values containing the raw floats.
Spark copies a packed vector as a single buffer, which makes shuffles and repeated scans much cheaper.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 8192
PIECE_ROWS = (
    1024  # chunk size for operations that make several float64 copies of their input
)
_CACHE_SLICE_ROWS = 128


@dataclass(frozen=True)
class Block:
    """A batch of rows, with the vectors in a NumPy matrix and the remaining columns in an Arrow table."""

    rows: pa.Table
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.matrix)

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def column_or(self, name: str, default: float) -> np.ndarray | float:
        return self.column(name) if name in self.rows.column_names else default

    def take(self, indices: np.ndarray) -> "Block":
        return Block(self.rows.take(indices), self.matrix[indices])

    def slice(self, start: int, end: int) -> "Block":
        return Block(self.rows.slice(start, end - start), self.matrix[start:end])

    def with_columns(self, **columns: pa.Array | np.ndarray) -> list[pa.RecordBatch]:
        """Append ``columns`` to the non-vector columns and return record batches for task output."""
        return pa.table(
            {**dict(zip(self.rows.column_names, self.rows.columns)), **columns}
        ).to_batches()


def concat_blocks(blocks: Sequence[Block]) -> Block:
    if len(blocks) == 1:
        return blocks[0]
    rows = pa.concat_tables([block.rows for block in blocks], promote_options="default")
    return Block(
        rows.combine_chunks(), np.concatenate([block.matrix for block in blocks])
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors (those with exactly ``dimension`` finite values)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if len(vectors) == 0:
        return np.zeros(0, bool), np.zeros((0, dimension), np.float32)
    if not pa.types.is_nested(vectors.type):
        raw_bytes = to_byte_matrix(vectors)
        return np.ones(len(raw_bytes), bool), raw_bytes.view(
            f"<f{raw_bytes.shape[1] // dimension}"
        )

    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    valid_mask = lengths == dimension
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if lengths[~valid_mask].any():
        values = values[np.repeat(valid_mask, lengths)]
    matrix = values.reshape(-1, dimension)
    finite_mask = np.isfinite(matrix).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, matrix if finite_mask.all() else matrix[finite_mask]


def to_block(table: pa.Table, dimension: int) -> Block:
    """Convert ``table`` to a block, dropping rows with an invalid ``embedding``."""
    valid_mask, matrix = to_matrix(table["embedding"], dimension)
    rows = table.drop_columns("embedding")
    return Block(rows if valid_mask.all() else rows.filter(valid_mask), matrix)


def read_blocks(
    batches: Iterable[pa.RecordBatch], dimension: int, rows: int = BLOCK_ROWS
) -> Iterator[Block]:
    """Read the valid vectors in a task's input into non-empty blocks of about ``rows`` rows."""
    tables = (
        pa.Table.from_batches([batch[chunk]])
        for batch in batches
        for chunk in pieces(len(batch))
    )
    return coalesce_blocks((to_block(table, dimension) for table in tables), rows)


def coalesce_blocks(blocks: Iterable[Block], rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Merge consecutive blocks until they reach ``rows`` rows. Buffered inputs are released before each yield."""
    buffer: list[Block] = []

    def flush() -> Block:
        merged = concat_blocks(buffer)
        buffer.clear()
        return merged

    buffered_rows = 0
    for block in filter(len, blocks):
        buffer.append(block)
        buffered_rows += len(block)
        if buffered_rows >= rows:
            buffered_rows = 0
            yield flush()
    if buffer:
        yield flush()


def pieces(rows: int, chunk_size: int = PIECE_ROWS) -> Iterator[slice]:
    """Yield slices that split ``rows`` rows into chunks of at most ``chunk_size``."""
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def to_list_array(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to a list array. With ``valid_mask``, rows fill its true positions and the rest are null."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Pack the matrix into a binary array with one value per row."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.FixedSizeBinaryArray.from_buffers(
        binary_type, len(matrix), [None, data]
    ).cast(pa.binary())


def to_byte_matrix(packed: pa.Array) -> np.ndarray:
    """View a binary array as a byte matrix with one row per value. Values must be non-null and of equal length."""
    width = len(packed[0].as_py())
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    _, offsets, data = packed.buffers()
    start = int(np.frombuffer(offsets, offset_type, packed.offset + 1)[-1])
    return np.frombuffer(data, np.uint8, len(packed) * width, start).reshape(-1, width)


def iter_cache_slices(rows: int) -> Iterator[slice]:
    """Yield row slices small enough for their temporary arrays to fit in the CPU cache."""
    return pieces(rows, _CACHE_SLICE_ROWS)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute each row's squared L2 norm in float64. Equal rows give identical results regardless of position."""
    sq_norms = np.empty(len(matrix))
    for chunk in iter_cache_slices(len(matrix)):
        sq_norms[chunk] = np.square(matrix[chunk], dtype=np.float64).sum(axis=1)
    return sq_norms


def paired_squared_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the squared Euclidean distance, in float64, for each pair of indexed left and right rows."""
    distances = np.empty(len(left_indices))
    for chunk in iter_cache_slices(len(distances)):
        diffs = left.take(left_indices[chunk], axis=0).astype(np.float64, copy=False)
        diffs -= right.take(right_indices[chunk], axis=0)
        distances[chunk] = np.square(diffs, out=diffs).sum(axis=1)
    return distances


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and return a float32 matrix. Zero rows stay zero."""
    norms = np.sqrt(squared_norms(matrix))
    divisors = np.where(norms > 0, norms, 1.0)[:, None]
    return np.divide(matrix, divisors, out=np.empty(matrix.shape, np.float32))


def factorize_values(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance. Null gets its own code."""
    return pc.dictionary_encode(
        values.combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()


def null_safe_equality_matrix(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise equality matrix of ``left`` and ``right``, treating nulls as equal."""
    codes = factorize_values(pa.chunked_array(left.chunks + right.chunks))
    return codes[: len(left), None] == codes[len(left) :]


def indices_by_group(codes: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct code, in ascending order, to the indices where it occurs."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return dict(zip(unique_codes.tolist(), np.split(order, starts[1:])))
