"""Word tokenization and rolling hashes of word n-grams. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, size, split

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# The bases are odd, so they are invertible modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_BASE_VECTOR = np.array([[base] for base in _BASES], np.uint64)
_INVERSE_BASE_VECTOR = np.array([[pow(base, -1, 2**64)] for base in _BASES], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to bytes, treating null as empty. ``split`` and ``lower`` on bytes only handle ASCII."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Compute two Rabin-Karp hashes per sliding window of ``width`` words, as an array of shape (2, windows).

    Each hash is a polynomial over the window's word hashes in one base, modulo 2**64. The rolling hash is computed
    as a difference of prefix sums, so the cost does not depend on ``width``.
    """
    if not 0 < width <= len(words):
        return np.empty((2, 0), np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    prefix_sums = np.zeros((2, len(words) + 1), np.uint64)
    np.cumsum(
        word_hashes * _INVERSE_BASE_VECTOR.repeat(len(words), axis=1).cumprod(axis=1),
        axis=1,
        out=prefix_sums[:, 1:],
    )
    powers = _BASE_VECTOR.repeat(len(words), axis=1).cumprod(axis=1)
    return (
        (prefix_sums[:, width:] - prefix_sums[:, :-width]) * powers[:, width - 1 :]
    ).view(np.int64)
