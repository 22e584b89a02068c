"""Bag-of-words encoder that embeds text as the L2-normalized sum of its token embeddings."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    lit,
    xxhash64,
)

from shelfrank.blocks import indices_by_group, to_block
from shelfrank.defaults import DIMENSION
from shelfrank.encoders.base import to_unit_vector_array, with_embedding
from shelfrank.execution import collect_if_small
from shelfrank.functions.text import digest, words
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.pooling import unit_mean_vectors

# Prepended to every text, so that text with only out-of-vocabulary words still gets a nonzero embedding.
START_TOKEN = "<start>"

_TERMS_PER_MATMUL = 512


class _Weights(NamedTuple):
    """Checksum of the weights (sum of row hashes), plus the vocabulary and matrix if small enough to broadcast."""

    checksum: int
    shared: Broadcast | None


class TokenEncoder:
    """Encoder backed by a lookup table of ``token`` and ``embedding``. Out-of-vocabulary words are ignored.

    Tokenization runs in Spark. If the weights are small enough to broadcast, they are summed map-side;
    otherwise they are joined to the tokens.
    """

    def __init__(self, weights: DataFrame, dimension: int = DIMENSION):
        self.weights = weights.select("token", "embedding")
        self.dimension = dimension

    @property
    def fingerprint(self) -> str:
        """Content hash of the tokens and weights, independent of storage location and row order."""
        return f"tokens-{self._inspected.checksum % 2**64:016x}"

    def encode(self, df: DataFrame) -> DataFrame:
        broadcast_weights = self._inspected.shared
        if broadcast_weights is None:
            return self._encode_by_join(df)

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, weights = broadcast_weights.value
            for token_lists in batches:
                counts = count_tokens(token_lists, vocabulary)
                sums = sparse_dense_matmul(
                    counts.text, counts.token, counts.count, weights, len(token_lists)
                )
                yield to_unit_vector_array(sums, np.ones(len(sums), bool))

        return with_embedding(df, embed, tokenize_text(col("text")))

    def count_words(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the total (``words``) and out-of-vocabulary (``unknown_words``) word counts for each row."""
        tokens = df.select(id_column, explode_outer(words(col("text"))).alias("token"))
        flagged_tokens = join_lookup(
            tokens,
            self.weights.select("token", lit(True).alias("known")),
            "token",
            "left",
        )
        return flagged_tokens.groupBy(id_column).agg(
            F.count("token").alias("words"),
            (F.count("token") - F.count("known")).alias("unknown_words"),
        )

    def _encode_by_join(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_digest", digest(col("text")))
        unique_texts = hashed_df.select("_digest", "text").distinct()
        tokens = unique_texts.select(
            "_digest", explode(tokenize_text(col("text"))).alias("token")
        )
        embeddings = unit_mean_vectors(
            join_lookup(tokens, self.weights, "token"), "_digest", self.dimension
        )
        nonzero_embeddings = embeddings.filter(
            exists("embedding", lambda value: value != 0)
        ).drop("vector_count")
        return join_lookup(hashed_df, nonzero_embeddings, "_digest", "left").drop(
            "_digest", "text"
        )

    @cached_property
    def _inspected(self) -> _Weights:
        is_invalid = ~is_valid_vector(col("embedding"), self.dimension)
        df = self.weights.withColumns(
            {"hash": xxhash64("token", "embedding"), "damaged": is_invalid}
        )
        table = collect_if_small(df, row_bytes=4 * self.dimension)
        if table is None:
            checksum, has_invalid = df.agg(
                F.sum(col("hash").cast("decimal(28)")), bool_or("damaged")
            ).first()
        else:
            checksum = sum(table["hash"].to_pylist())
            has_invalid = any(table["damaged"].to_pylist())
        if has_invalid:
            raise ValueError(f"Every token needs {self.dimension} finite weights")
        if table is None:
            return _Weights(int(checksum or 0), None)
        weights = to_block(table.sort_by("token"), self.dimension)
        vocabulary = weights.rows["token"].combine_chunks()
        return _Weights(
            checksum,
            self.weights.sparkSession.sparkContext.broadcast(
                (vocabulary, weights.matrix)
            ),
        )


def tokenize_text(text: Column) -> Column:
    """Split text into words and prepend the start token. Return null for null or empty text."""
    return concat(array(lit(START_TOKEN)), words(text))


class TokenCounts(NamedTuple):
    """Sparse document-term matrix in COO format, sorted by text index and then by token id."""

    text: np.ndarray
    token: np.ndarray
    count: np.ndarray


def count_tokens(token_lists: pa.Array, vocabulary: pa.Array) -> TokenCounts:
    """Count each in-vocabulary token per text. The sorted output makes sums independent of word order."""
    token_ids = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    text_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().fill_null(0).to_numpy()
    )
    vocab_size = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (text_indices * vocab_size + token_ids)[token_ids >= 0], return_counts=True
    )
    return TokenCounts(*np.divmod(flat_indices, vocab_size), counts.astype(np.float64))


def sparse_dense_matmul(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    matrix: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a dense one: ``out[row_indices[i]] += values[i] * matrix[col_indices[i]]``.

    ``row_indices`` must be sorted. Rows with the same number of entries are computed in one batched matmul,
    where each row's result is independent of the others.
    """
    out = np.zeros((num_rows, matrix.shape[1]))
    row_offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    for nnz, group_rows in indices_by_group(np.diff(row_offsets)).items():
        for rows in np.array_split(
            group_rows,
            min(len(group_rows), nnz * len(group_rows) // _TERMS_PER_MATMUL + 1),
        ):
            entry_indices = row_offsets[rows, None] + np.arange(nnz)
            out[rows] = (
                values[entry_indices][:, None, :]
                @ matrix.take(col_indices[entry_indices], axis=0)
            )[:, 0]
    return out
