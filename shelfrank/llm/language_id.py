"""Language identification with string kernels.

Text similarity is measured with the normalised blended-spectrum presence kernel, which counts shared character
n-grams of all lengths up to a limit (Ionescu, Popescu and Cahill, 2014). A one-versus-rest kernel ridge regression
is fitted for each language. The Nyström method restricts the regressions to a few *landmark* texts, so
neither training nor scoring needs an all-pairs comparison.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64

from shelfrank.execution import materialize
from shelfrank.llm.arrays import sorted_distinct
from shelfrank.llm.frames import PortableBroadcast
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.tasks import map_batches, map_column

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8000
NUM_LANDMARKS = 512
MAX_NGRAM_LENGTH = 4

# N-grams are hashed to this many bits, which bounds the model size regardless of alphabet or landmark length.
_SLOT_BITS = 20
_CHARS_PER_CHUNK = 2**20
_TEXTS_PER_MATMUL = 32
_NGRAMS_PER_MATMUL = 2**15
_EXCERPT_WORDS = 12
_TRAINING_TASKS = 8
_LETTER_PATTERN = r"\p{L}"


def hash_char_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the distinct hashes of all n-grams up to ``max_ngram_length``, after normalising case and whitespace."""
    code_points = np.frombuffer(
        f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32
    )
    hashes = np.empty(0, np.uint32)
    for start in range(0, len(code_points), _CHARS_PER_CHUNK):
        chunk = code_points[start : start + _CHARS_PER_CHUNK + max_ngram_length - 1]
        state = np.zeros(len(chunk) + 1, np.uint32)
        hash_arrays = [hashes]
        for offset in range(max_ngram_length):
            state = (state[:-1] + chunk[offset:]) * np.uint32(0x9E3779B1)
            hash_arrays.append(state >> (32 - _SLOT_BITS))
        hashes = sorted_distinct(np.concatenate(hash_arrays))
    return hashes


class _Vocabulary:
    """Index of the landmarks' n-grams. Other n-grams do not contribute to the kernel."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        hashes = sorted_distinct(np.concatenate(ngram_sets))
        self.size = len(hashes)
        self.column = np.full(2**_SLOT_BITS, -1, np.int32)
        self.column[hashes] = np.arange(self.size)

    def presence(
        self, ngram_sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the texts' L2-normalised presence vectors as blocks of (column indices, submatrix)."""
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        columns = self.column[np.concatenate(ngram_sets)]
        rows = np.arange(len(ngram_sets)).repeat(sizes)[columns >= 0]
        columns = columns[columns >= 0]
        is_used = np.zeros(self.size, bool)
        is_used[columns] = True
        matrix = np.zeros((len(ngram_sets), is_used.sum()), np.float32)
        matrix[rows, (is_used.cumsum() - 1)[columns]] = (sizes**-0.5)[rows]
        boundaries = range(_NGRAMS_PER_MATMUL, matrix.shape[1], _NGRAMS_PER_MATMUL)
        return zip(
            np.split(np.flatnonzero(is_used), boundaries),
            np.split(matrix, boundaries, axis=1),
        )


class Landmarks:
    """The texts that form the regression basis, stored as one bit per landmark and n-gram."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self.vocabulary = _Vocabulary(ngram_sets)
        self._scales = np.array(
            [len(ngrams) ** -0.5 for ngrams in ngram_sets], np.float32
        )
        self._bits = np.zeros(
            (self.vocabulary.size, (len(ngram_sets) + 7) // 8), np.uint8
        )
        for i, ngrams in enumerate(ngram_sets):
            self._bits[self.vocabulary.column[ngrams], i // 8] |= 0x80 >> i % 8

    def __len__(self) -> int:
        return len(self._scales)

    def kernel(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        blocks = (self.vocabulary.presence(chunk) for chunk in _iter_chunks(ngram_sets))
        return np.vstack(
            [
                sum(matrix @ self._vectors(columns) for columns, matrix in block)
                for block in blocks
            ]
        )

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights that map a presence vector to the scores ``kernel @ coefficients``."""
        offsets = range(0, self.vocabulary.size, _NGRAMS_PER_MATMUL)
        blocks = [
            self._vectors(slice(start, start + _NGRAMS_PER_MATMUL)) @ coefficients
            for start in offsets
        ]
        return np.vstack(blocks).astype(np.float32)

    def _vectors(self, columns: np.ndarray | slice) -> np.ndarray:
        return (
            np.unpackbits(self._bits[columns], axis=1, count=len(self._scales))
            * self._scales
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` is the precomputed product of the landmark vectors and their coefficients."""

    languages: tuple[str, ...]
    longest: int
    vocabulary: _Vocabulary
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return a regression score per text and language: near 1 for the text's language, near 0 for the others."""
        ngram_chunks = (
            [hash_char_ngrams(text, self.longest) for text in chunk]
            for chunk in _iter_chunks(texts)
        )
        blocks = map(self.vocabulary.presence, ngram_chunks)
        return np.vstack(
            [
                sum(matrix @ self.weights[columns] for columns, matrix in block)
                for block in blocks
            ]
        )


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = NUM_LANDMARKS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    ridge_penalty: float = 1e-3,
) -> LanguageModel | None:
    """Fit a model on the ``text`` and ``lang`` columns of ``labelled_df``, or return ``None`` if no rows are valid.

    Rows with no label or no letters are ignored. Training uses a deterministic sample of at most ``max_rows`` full
    texts. The sample and the ``landmarks`` are split evenly across languages, with at least one per language.
    Each text is augmented with a short excerpt so that the model also handles titles and snippets.
    """
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.select("lang", "text", xxhash64("text").alias("hash"))
    hashes_df = materialize(valid_df.select("lang", "hash").distinct())
    languages = tuple(
        sorted(row.lang for row in hashes_df.select("lang").distinct().collect())
    )
    if not languages:
        return None
    sample_df = _sample_per_language(
        valid_df, hashes_df, max(1, max_rows // len(languages))
    )
    landmarks_df = sample_df.filter(col("rank") <= max(1, landmarks // len(languages)))

    def extract_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    hash_char_ngrams(text, max_ngram_length).tobytes()
                    for text in texts.to_pylist()
                ],
                pa.binary(),
            )

    landmark_rows = sorted(
        landmarks_df.select(
            "lang", "rank", map_column(col("text"), extract_ngrams, "binary")
        ).collect()
    )
    ngram_sets = [
        np.frombuffer(ngram_bytes, np.uint32) for _, _, ngram_bytes in landmark_rows
    ]
    basis = Landmarks(ngram_sets)
    gram, moments = np.split(
        _normal_equations(sample_df, basis, languages, max_ngram_length),
        [len(ngram_sets)],
        axis=1,
    )
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        gram + ridge_penalty * basis.kernel(ngram_sets), moments, rcond=1e-10
    )[0]
    return LanguageModel(
        languages, max_ngram_length, basis.vocabulary, basis.combine(coefficients)
    )


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Classify ``text``, adding ``lang_pred`` and ``score`` (the top language's share of the positive scores).

    Predicts ``und`` with score 0 if the text is null or has no letters, or if ``model`` is ``None``. Ties are broken
    alphabetically. Rows are scored independently and texts are never truncated. Other columns are preserved, but
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if model is None:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_model = PortableBroadcast(documents.sparkSession, model)

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = broadcast_model.value.scores(
                texts.fill_null("").to_pylist()
            ).astype(np.float64)
            confidence = scores.max(axis=1).clip(min=0) / scores.clip(min=1e-12).sum(
                axis=1
            )
            labels = pa.array(broadcast_model.value.languages).take(
                scores.argmax(axis=1)
            )
            yield pa.StructArray.from_arrays(
                [labels, pa.array(confidence)], ["lang", "score"], mask=texts.is_null()
            )

    valid_text = when(col("text").rlike(_LETTER_PATTERN), col("text"))
    scored_df = documents.withColumn(
        "lang_pred",
        map_column(valid_text, classify, "struct<lang string, score double>"),
    )
    prediction = col("lang_pred")
    return scored_df.withColumns(
        {
            "lang_pred": coalesce(prediction.lang, lit(UNDETERMINED)),
            "score": coalesce(prediction.score, lit(0.0)),
        }
    )


def _iter_chunks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + _TEXTS_PER_MATMUL]
        for start in range(0, len(items), _TEXTS_PER_MATMUL)
    )


def _sample_per_language(
    df: DataFrame, hashes_df: DataFrame, rows_per_language: int
) -> DataFrame:
    """Return each language's distinct texts with the lowest hashes and their ``rank``. Only these are shuffled."""
    with_counts_df = join_lookup(hashes_df, hashes_df.groupBy("lang").count(), "lang")
    # Hashes are uniform, so this prefilter leaves only a small surplus to rank, regardless of the language's size.
    candidates_df = with_counts_df.filter(
        (col("hash") / 2.0**64 + 0.5) * col("count") <= 2 * rows_per_language + 50
    )
    ranked_df = top_n_per_group(candidates_df, ["lang"], ["hash"], rows_per_language)
    sample_df = (
        df.join(broadcast(ranked_df), ["lang", "hash"])
        .select("lang", "rank", "text")
        .distinct()
    )
    return materialize(sample_df.repartition(_TRAINING_TASKS))


def _normal_equations(
    sample_df: DataFrame,
    basis: Landmarks,
    languages: Sequence[str],
    max_ngram_length: int,
) -> np.ndarray:
    """Aggregate ``K'[K Y]`` in Spark, where ``K`` is the kernel matrix and ``Y`` holds the one-versus-rest targets."""
    broadcast_basis = PortableBroadcast(sample_df.sparkSession, basis)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            kernel = broadcast_basis.value.kernel(
                [
                    hash_char_ngrams(text, max_ngram_length)
                    for text in texts + list(map(_excerpt, texts))
                ]
            )
            targets = np.array(
                [
                    [label == language for language in languages]
                    for label in batch["lang"].to_pylist() * 2
                ]
            )
            sums = (kernel.T.astype(np.float64) @ np.hstack([kernel, targets])).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "sum": sums})

    cell_sums_df = (
        map_batches(sample_df, compute_partial_sums, "cell long, sum double")
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
    )
    return (
        cell_sums_df.toArrow().sort_by("cell")["sum"].to_numpy().reshape(len(basis), -1)
    )


def _excerpt(text: str) -> str:
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start = text_hash // _EXCERPT_WORDS % len(words)
    return " ".join(words[start : start + 1 + text_hash % _EXCERPT_WORDS])
