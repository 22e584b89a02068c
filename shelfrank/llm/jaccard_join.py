"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased. A shorter text forms
a single shingle. A null text or one without words has an empty set and matches nothing. Texts and shingles are
identified by 64-bit hashes.

Exact duplicates enter the join once, as a single *node*. One counting pass over the corpus prunes nodes with too
many unique shingles to reach the threshold. The remaining nodes are compared in :mod:`shelfrank.llm.token_groups`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfrank.execution import materialize, materialize_with_metric
from shelfrank.llm.arrays import sorted_distinct
from shelfrank.llm.census import find_shared_hashes
from shelfrank.llm.components import connected_components
from shelfrank.llm.frames import materialize_and_clean_shuffles
from shelfrank.llm.token_groups import (
    GROUP_SIZE,
    find_all_edges,
    min_overlap,
    find_spanning_edges,
)
from shelfrank.llm.words import utf8_texts, window_hashes
from shelfrank.operators.joins import Lookup, join_lookup
from shelfrank.operators.ordering import first_per_group
from shelfrank.tasks import map_batches, use_small_batches

SHINGLE_WORDS = 5
THRESHOLD = 0.75


class _node_id:
    """Self-join of ``documents`` (doc_id, text) on a Jaccard similarity of at least ``threshold``.

    Every row is treated as a document, even if its id is null or duplicated. A component's id is null only if all
    its document ids are null. Empty input produces empty results, and other columns do not affect matching.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        group_size: int = GROUP_SIZE,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        self._documents = documents
        self._group_size = group_size
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts_df = documents.select("doc_id", _node().alias("node"), "text")
        with use_small_batches(documents.sparkSession):
            self._rows, total_shingles = materialize_with_metric(
                _count_shingles(texts_df, shingle_words), F.sum("n_shingles")
            )
        hash_shingles = partial(_shingle_hashes, width=shingle_words)
        shared_hashes_df = find_shared_hashes(
            texts_df.withColumnRenamed("node", "owner"),
            hash_shingles,
            total_shingles or 0,
        ).toDF("node", "tokens")
        sizes_df = self._rows.select("node", col("n_shingles").alias("size")).distinct()
        is_candidate = size("tokens") >= min_overlap(col("size"), self._threshold)
        with use_small_batches(documents.sparkSession):
            self._sets = materialize_and_clean_shuffles(
                shared_hashes_df.join(sizes_df.hint("merge"), "node").filter(
                    is_candidate
                )
            )

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its component)."""
        members_df = self._rooted()
        components_df = members_df.groupBy("root").agg(
            F.min("doc_id").alias("name"), count("*").alias("members")
        )
        labelled_df = join_lookup(
            members_df, components_df.filter(col("members") > 1), "root", "left"
        )
        return labelled_df.select(
            "doc_id", "n_shingles", coalesce("name", "doc_id").alias("component_id")
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component. All columns are preserved."""
        members_df = self._rooted().withColumn("key", _row_key(col("node")))
        sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
        canonical_df = members_df.groupBy("root").agg(
            F.min(sort_key).key.alias("first"), count("*").alias("members")
        )
        duplicates_df = join_lookup(
            members_df, canonical_df.filter(col("members") > 1), "root"
        )
        grouped_keys = duplicates_df.select(
            "key", (col("key") == col("first")).alias("stays")
        ).groupBy("key", "stays")
        # A retained row needs further deduplication only if its key occurs more than once.
        dedup_lookup = Lookup(
            grouped_keys.count().filter(~col("stays") | (col("count") > 1))
        )
        keyed_df = self._documents.select(
            _row_key(_node()).alias("key"), struct("*").alias("row")
        )
        tied_df = join_lookup(
            keyed_df, dedup_lookup.rows.filter("stays"), "key", "left_semi"
        )
        deduplicated_df = dedup_lookup.joined_to(keyed_df, "key", "left_anti").union(
            first_per_group(tied_df, ["key"], [to_json("row")])
        )
        return deduplicated_df.select("row.*")

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``text_id`` (smallest id with identical text)."""
        labelled_df = self._text_ids().joined_to(self._rows, "node", "left")
        return labelled_df.select(
            "doc_id", "n_shingles", coalesce("text_id", "doc_id").alias("text_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``text_id``, ``other_text_id`` and ``similarity``.

        The pair count is quadratic in cluster size. :meth:`classes` and :meth:`survivors` avoid enumerating them.
        """
        text_id_lookup = self._text_ids()
        edges_df = text_id_lookup.joined_to(
            materialize(find_all_edges(self._sets, self._threshold, self._group_size)),
            "node",
        )
        similarity = (col("overlap") / col("combined")).alias("similarity")
        left_resolved_df = edges_df.select(
            col("text_id").alias("first"), col("other").alias("node"), similarity
        )
        ids = sort_array(array("first", "text_id"))
        pairs_df = text_id_lookup.joined_to(left_resolved_df, "node")
        return pairs_df.select(
            ids[0].alias("text_id"), ids[1].alias("other_text_id"), "similarity"
        )

    def _text_ids(self) -> Lookup:
        return Lookup(
            self._rows.filter(col("n_shingles") > 0)
            .groupBy("node")
            .agg(F.min("doc_id").alias("text_id"))
        )

    def _rooted(self) -> DataFrame:
        """Return the rows with a ``root`` column that identifies their connected component."""
        with use_small_batches(self._sets.sparkSession):
            roots_df = connected_components(
                find_spanning_edges(self._sets, self._threshold, self._group_size)
            )
        root = when(col("n_shingles") > 0, coalesce("root", "node")).otherwise(
            xxhash64("node", "doc_id")
        )
        return join_lookup(self._rows, roots_df, "node", "left").withColumn(
            "root", root
        )


def _node() -> Column:
    return xxhash64("text")


def _row_key(node: Column) -> Column:
    return concat_ws(":", "doc_id", node)


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    return window_hashes(words, min(width, len(words)))


def _count_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    def add_shingle_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                len(sorted_distinct(_shingle_hashes(text, width)[0]))
                for text in utf8_texts(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(counts, pa.int64())
            )

    return map_batches(
        texts_df,
        add_shingle_counts,
        texts_df.drop("text").schema.add("n_shingles", "long"),
    )
