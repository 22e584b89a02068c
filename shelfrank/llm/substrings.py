"""Cross-document passage deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length, struct

from shelfrank.llm.census import find_shared_hashes
from shelfrank.llm.frames import materialize_and_clean_shuffles
from shelfrank.llm.words import utf8_texts, window_hashes
from shelfrank.tasks import map_column

WINDOW_WORDS = 13

# Low estimate of the size of a word plus its space. Only used to size the buckets for counting windows.
_BYTES_PER_WORD = 6
_REMOVAL_SCHEMA = (
    "struct<n_words long, removed array<struct<start long, end long>>, text string>"
)
_INTERVAL_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "removed": pa.list_(_INTERVAL_ARROW_TYPE),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` words that also occurs under a smaller ``doc_id``.

    All windows are hashed and counted across the corpus, and each document's duplicate windows are merged into
    maximal intervals. Duplicates are detected on the input text, before any removal. Returns every row with the
    deduplicated ``text``, the original ``n_words``, ``n_removed``, and ``removed`` (zero-based, end-exclusive word
    intervals). Whitespace between the remaining words is preserved.

    Null, empty and short texts are unchanged. Rows with a null id are neither deduplicated nor used to deduplicate
    other rows. Rows that share an id count as one document: all are returned, and they are not deduplicated against
    each other. Other columns pass through unless their names collide with an output column.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    keyed_df = documents.select(
        col("doc_id").cast("long").alias("owner"), struct("*").alias("row")
    )
    texts_df = keyed_df.select("owner", "row.text").dropna()
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    repeated_hashes_df = find_shared_hashes(
        texts_df,
        lambda text: window_hashes(text.split(), window_size),
        total_bytes // _BYTES_PER_WORD,
        spare_first=True,
    )

    def deduplicate_batches(batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        for batch in batches:
            pairs = zip(utf8_texts(batch.field("text")), batch.field("hashes"))
            yield pa.array(
                [
                    _remove_repeated_windows(text, hashes.values, window_size)
                    for text, hashes in pairs
                ],
                _REMOVAL_ARROW_TYPE,
            )

    joined_df = keyed_df.join(
        materialize_and_clean_shuffles(repeated_hashes_df).hint("merge"),
        "owner",
        "left",
    )
    deduped_df = joined_df.select(
        "row",
        map_column(
            struct("row.text", "hashes"), deduplicate_batches, _REMOVAL_SCHEMA
        ).alias("cut"),
    )
    n_removed = aggregate(
        "cut.removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    result = (
        col("row")
        .withField("text", coalesce("cut.text", "row.text"))
        .withField("n_words", col("cut.n_words"))
        .withField("n_removed", n_removed)
        .withField("removed", col("cut.removed"))
    )
    return deduped_df.select(result.alias("row")).select("row.*")


def merge_windows(starts: np.ndarray, window_size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be ascending and non-empty."""
    gaps = np.flatnonzero(np.diff(starts) > window_size)
    return list(
        zip(
            starts[np.r_[0, gaps + 1]].tolist(),
            (starts[np.r_[gaps, -1]] + window_size).tolist(),
        )
    )


def _remove_repeated_windows(
    text: bytes, repeated_hashes: pa.Array | None, window_size: int
) -> tuple[int, list[tuple[int, int]], bytes | None]:
    """Return the word count, the removed intervals and the remaining text (``None`` if nothing was removed)."""
    words = text.split()
    starts = (
        np.flatnonzero(
            np.isin(window_hashes(words, window_size)[0], repeated_hashes.to_numpy())
        )
        if repeated_hashes
        else ()
    )
    if not len(starts):
        return len(words), [], None
    intervals = merge_windows(starts, window_size)
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_offsets = np.r_[np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)]
    bounds = [0, *word_offsets[np.ravel(intervals)], len(text)]
    return (
        len(words),
        intervals,
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
    )
