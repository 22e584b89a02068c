"""Train token weights on review text using latent semantic analysis (Deerwester et al., 1990).

Tokens that occur in the same reviews get similar weights. The top singular vectors of the document-term
matrix are computed by subspace iteration (Halko et al., 2011). Each iteration scans the corpus once, and
the token co-occurrence matrix is never materialized.

The latent space is fitted on the most frequent tokens, the *anchors*. Every token in the corpus, however rare, is then
folded in as the normalized mean of the reviews that contain it. The resulting table is never collected to the driver.

Reviews contain a lot of boilerplate, so inverse document frequency is a weak signal. A token's *importance* is based on
lift instead: how much more likely it is to appear in a review when another review of the same product contains it.
"""

import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    transform,
    when,
)

from shelfrank.blocks import to_binary_array
from shelfrank.defaults import DIMENSION
from shelfrank.encoders.tokens import (
    START_TOKEN,
    TokenCounts,
    count_tokens,
    tokenize_text,
    sparse_dense_matmul,
)
from shelfrank.execution import materialize, materialize_with_count, spread
from shelfrank.functions.text import has_text
from shelfrank.operators.joins import join_lookup, join_on_id
from shelfrank.operators.pooling import sum_matrices, unit_mean_vectors
from shelfrank.schemas import ENCODER_TOKENS, VECTOR
from shelfrank.tasks import map_batches

_log = logging.getLogger(__name__)

NUM_ANCHORS = 30_000
ITERATIONS = 3
_MIN_IMPORTANCE = (
    0.1  # Keeps the embedding non-zero for text with only boilerplate or unknown tokens
)
_MIN_STRENGTH = 1e-6


def train_token_weights(
    reviews: DataFrame,
    dimension: int = DIMENSION,
    anchors: int = NUM_ANCHORS,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Train the ``token`` and ``embedding`` table for :class:`TokenEncoder`, covering every token in the reviews.

    ``anchors`` limits the amount of data collected to the driver or sent to tasks.
    """
    texts = spread(reviews.filter(has_text(col("text"))).select("parent_asin", "text"))
    documents, num_documents = materialize_with_count(
        texts.select("parent_asin", tokenize_text(col("text")).alias("tokens"))
    )
    if not num_documents:
        return reviews.sparkSession.createDataFrame(
            [(START_TOKEN, np.eye(dimension)[0].tolist())], ENCODER_TOKENS
        )
    token_stats = materialize(_compute_token_stats(documents, num_documents))
    anchor_stats = (
        token_stats.orderBy(desc("reviews"), "token").limit(anchors).toArrow()
    )
    space = _Space.fit(documents, anchor_stats, dimension, iterations, seed)

    partial_sums = map_batches(
        documents, space.fold_in, "token string, embedding binary"
    )
    unit_vectors = join_on_id(
        unit_mean_vectors(partial_sums, "token", dimension), token_stats, "token"
    )
    weights = transform("embedding", lambda value: value * col("importance")).cast(
        VECTOR
    )
    _log.info(
        "Learned token weights from %d reviews, on %d anchors",
        num_documents,
        anchor_stats.num_rows,
    )
    return unit_vectors.select("token", weights.alias("embedding"))


class _Space(NamedTuple):
    """A latent semantic space: the anchor tokens, their importance weights and the projection basis."""

    anchors: pa.Array
    importance: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        anchor_stats: pa.Table,
        dimension: int,
        iterations: int,
        seed: int,
    ) -> "_Space":
        anchors = anchor_stats["token"].combine_chunks()
        importance = anchor_stats["importance"].to_numpy()
        rank = min(dimension, len(anchors))
        basis = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((len(anchors), rank))
        ).Q
        eigenvalues = np.ones(1)
        for _ in range(iterations):
            gram_product = sum_matrices(
                documents,
                cls(anchors, importance, basis.astype("f4")).times_gram,
                basis.shape,
            )
            basis, eigenvalues, _ = np.linalg.svd(gram_product, full_matrices=False)
        # Folding in scales each component by its Gram matrix eigenvalue; reduce that factor to its fourth root.
        # The top components are topics shared by many reviews, so weighting them higher brings related tokens closer.
        scaled_basis = (
            basis * np.maximum(eigenvalues / eigenvalues[0], _MIN_STRENGTH) ** -0.75
        )
        return cls(
            anchors,
            importance,
            np.pad(scaled_basis, ((0, 0), (0, dimension - rank))).astype("f4"),
        )

    def times_gram(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield ``A.T @ A @ basis``, where each row of ``A`` is a review's L2-normalized weighted anchor counts."""
        total = np.zeros(self.basis.shape)
        for batch in batches:
            entries = self._entries(batch)
            token_ids, sums = _sum_by_token(
                entries, sparse_dense_matmul(*entries, self.basis, batch.num_rows)
            )
            total[token_ids] += sums
        yield total

    def fold_in(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each token in a batch, yield the weighted sum of the latent vectors of the reviews that contain it."""
        for batch in batches:
            vocabulary = batch["tokens"].flatten().unique()
            doc_ids, token_ids, counts = count_tokens(batch["tokens"], vocabulary)
            doc_vectors = sparse_dense_matmul(
                *self._entries(batch), self.basis, batch.num_rows
            )
            _, sums = _sum_by_token(
                TokenCounts(doc_ids, token_ids, 1 + np.log(counts)), doc_vectors
            )
            yield pa.record_batch(
                {"token": vocabulary, "embedding": to_binary_array(sums.astype("f4"))}
            )

    def _entries(self, batch: pa.RecordBatch) -> TokenCounts:
        doc_ids, token_ids, counts = count_tokens(batch["tokens"], self.anchors)
        weights = (1 + np.log(counts)) * self.importance[token_ids]
        return TokenCounts(
            doc_ids,
            token_ids,
            weights / np.sqrt(np.bincount(doc_ids, weights * weights))[doc_ids],
        )


def _sum_by_token(
    entries: TokenCounts, doc_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ``entries`` and the weighted sum of document vectors for each."""
    order = np.argsort(entries.token, kind="stable")
    token_ids, inverse = np.unique(entries.token[order], return_inverse=True)
    return token_ids, sparse_dense_matmul(
        inverse, entries.text[order], entries.count[order], doc_vectors, len(token_ids)
    )


def _compute_token_stats(documents: DataFrame, num_documents: int) -> DataFrame:
    """Compute the document frequency (``reviews``) and ``importance`` of each ``token``."""
    token = explode(array_distinct("tokens")).alias("token")
    token_counts = (
        documents.select("parent_asin", token)
        .groupBy("parent_asin", "token")
        .agg(count("*").alias("uses"))
    )
    sibling_counts = (
        documents.groupBy("parent_asin")
        .agg((count("*") - 1).alias("siblings"))
        .filter("siblings > 0")
    )

    # How often a random other review of the same product also contains the token: observed vs. expected by chance.
    observed = F.sum(col("uses") * (col("uses") - 1.0) / col("siblings"))
    expected = (
        F.sum(when(col("siblings") > 0, col("uses")))
        / max(num_documents, 1)
        * F.sum("uses")
    )
    log_lift = greatest(log((observed + 1) / (expected + 1)), lit(0.0))
    importance = (_MIN_IMPORTANCE + log_lift).alias("importance")
    product_token_counts = join_lookup(
        token_counts, sibling_counts, "parent_asin", "left"
    )
    return product_token_counts.groupBy("token").agg(
        F.sum("uses").alias("reviews"), importance
    )
