"""The Encoder protocol and an adapter for sentence embedding models."""

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif

from shelfrank.blocks import to_list_array, pieces, normalize_rows
from shelfrank.defaults import DIMENSION
from shelfrank.schemas import VECTOR
from shelfrank.tasks import BatchFunction, map_column

# Maps non-empty texts to a matrix with one embedding per row.
SentenceModel = Callable[[list[str]], np.ndarray]


class EncoderMismatch(ValueError):
    """Raised when searching or appending to stored vectors that were produced by a different encoder."""


def check_same_encoder(expected: str | None, actual: str | None, location: str) -> None:
    """Raise if the ``actual`` fingerprint differs from the ``expected`` one stored at ``location``, if any."""
    if expected is not None and actual != expected:
        raise EncoderMismatch(
            f"{location} holds vectors of the encoder {expected}, not of {actual}"
        )


class Encoder(Protocol):
    """Text embedding interface. Queries must use the same embedding space as the reviews they search.

    Encoders with the same ``fingerprint`` produce identical vectors. The fingerprint is ``None`` if unknown.
    """

    dimension: int
    fingerprint: str | None

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``embedding``, an L2-normalized float32 vector.

        All rows are kept. The embedding is null if the text is null or empty, or the model returns a zero vector.
        """
        ...


class ModelEncoder:
    """Encoder that wraps a sentence model. Each Python worker calls ``load_model`` once per job, not per task."""

    def __init__(
        self,
        load_model: Callable[[], SentenceModel],
        dimension: int = DIMENSION,
        fingerprint: str | None = None,
    ):
        self.load_model = load_model
        self.dimension = dimension
        self.fingerprint = fingerprint

    def encode(self, df: DataFrame) -> DataFrame:
        load_model = self.load_model
        dimension = self.dimension
        # Workers reuse their copy of a broadcast value across tasks, so it acts as a per-worker cache.
        model_cache = df.sparkSession.sparkContext.broadcast([])

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if not model_cache.value:
                model_cache.value.append(load_model())
            (model,) = model_cache.value
            for texts in batches:
                dict_encoded = texts.dictionary_encode()
                unique_texts = dict_encoded.dictionary.to_pylist()
                matrix = (
                    np.asarray(model(unique_texts))
                    if unique_texts
                    else np.zeros((0, dimension))
                )
                if matrix.shape != (len(unique_texts), dimension):
                    raise ValueError(
                        f"The model gave shape {matrix.shape}, not {(len(unique_texts), dimension)}"
                    )
                valid_mask = texts.is_valid().to_numpy(zero_copy_only=False)
                yield to_unit_vector_array(
                    matrix[dict_encoded.indices.drop_null().to_numpy()], valid_mask
                )

        return with_embedding(df, embed, nullif("text", lit("")))


def with_embedding(
    df: DataFrame, embed: BatchFunction[pa.Array], input_column: Column
) -> DataFrame:
    """Replace ``text`` with ``embedding``, computed by applying ``embed`` to batches of ``input_column``.

    Embeddings use far more memory than their text, so batch size is capped regardless of the session setting.
    """

    def embed_in_chunks(batches: Iterator[pa.Array]) -> Iterable[pa.Array]:
        return embed(batch[chunk] for batch in batches for chunk in pieces(len(batch)))

    return df.withColumn(
        "embedding", map_column(input_column, embed_in_chunks, VECTOR)
    ).drop("text")


def to_unit_vector_array(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Place L2-normalized rows where ``valid_mask`` is true. Other positions and zero or non-finite rows are null."""
    normalizable = matrix.any(axis=1) & np.isfinite(matrix).all(axis=1)
    output_mask = valid_mask.copy()
    output_mask[valid_mask] = normalizable
    return to_list_array(
        normalize_rows(matrix if normalizable.all() else matrix[normalizable]),
        output_mask,
    )
