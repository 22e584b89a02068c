"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph's digest is added to a few hashed cells. Subtracting the tables of two versions cancels their shared
paragraphs, regardless of document length. A digest can be recovered from a pure cell, which holds no other digest,
and removing it from its other cells exposes more pure cells. This is known as *peeling* (Goodrich and Mitzenmacher,
2011; Eppstein, Goodrich, Uyeda and Varghese, 2011). If the difference exceeds the table's capacity, peeling fails
and both tables are rebuilt at twice the size.

Tables are built and peeled for a whole batch of documents at once.
"""

import base64
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import struct

from shelfrank.llm.arrays import to_list_array, find_run_starts, splitmix64
from shelfrank.llm.words import utf8_texts
from shelfrank.tasks import map_column

DEFAULT_NUM_CELLS = 32
MAX_PARAGRAPH_BYTES = 512

_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s+|。".encode())
_SENTENCES_PER_PARAGRAPH = 3
# Each table is split into this many equal subtables, and a digest maps to one cell in each.
_NUM_SUBTABLES = 4
_CHECKSUM_SEED = 0
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, cells long"


class _Digests(NamedTuple):
    """Paragraph digests for a batch of documents. A sign of -1 marks a subtracted digest."""

    documents: np.ndarray
    values: np.ndarray
    signs: np.ndarray

    @staticmethod
    def of_texts(texts: Sequence[bytes]) -> "_Digests":
        digests = [paragraph_digests(text) for text in texts]
        values = np.array(
            [digest for doc_digests in digests for digest in doc_digests], np.int64
        )
        return _Digests(
            np.arange(len(texts)).repeat([len(doc_digests) for doc_digests in digests]),
            values,
            np.ones_like(values),
        )

    @staticmethod
    def joined(parts: Sequence["_Digests"]) -> "_Digests":
        """Concatenate ``parts``, then sort and deduplicate by document and value."""
        combined = _Digests(*np.hstack([np.empty((3, 0), np.int64), *parts]))
        sorted_digests = combined.take(
            np.lexsort((combined.values, combined.documents))
        )
        return sorted_digests.take(
            find_run_starts(sorted_digests.documents, sorted_digests.values)
        )

    def take(self, indexer: np.ndarray) -> "_Digests":
        return _Digests(*(column[indexer] for column in self))

    def of_documents(self, sorted_doc_indices: np.ndarray) -> "_Digests":
        """Select the digests of the given documents and reindex those documents from 0."""
        subset = self.take(np.isin(self.documents, sorted_doc_indices))
        return subset._replace(
            documents=np.searchsorted(sorted_doc_indices, subset.documents)
        )

    def add_to(self, tables: np.ndarray) -> np.ndarray:
        """Insert the digests into ``tables`` in place. Each cell holds a count, a digest sum and a checksum sum."""
        subtable_size = tables.shape[1] // _NUM_SUBTABLES
        entries = (
            np.column_stack(
                [np.ones_like(self.values), self.values, _checksum(self.values)]
            )
            * self.signs[:, None]
        )
        for i in range(_NUM_SUBTABLES):
            cell_indices = (
                splitmix64(self.values, tables.shape[1] + i) % subtable_size
            ).astype(np.int64) + i * subtable_size
            np.add.at(tables, (self.documents, cell_indices), entries)
        return tables

    def sketch(self, num_documents: int, num_cells: int) -> np.ndarray:
        return self.add_to(np.zeros((num_documents, num_cells, 3), np.int64))

    def encoded(self, num_documents: int, num_cells: int) -> pa.Array:
        return pa.array(
            [
                base64.b64encode(table)
                for table in self.sketch(num_documents, num_cells).astype("<i8")
            ],
            pa.string(),
        )


def split_paragraphs(text: bytes) -> Iterator[bytes]:
    """Yield the non-blank lines of ``text``, stripped of surrounding whitespace.

    A line longer than ``MAX_PARAGRAPH_BYTES`` may be a whole document without line breaks, where any edit would
    change its only digest. Such lines are split about every third sentence using content-defined chunking: each
    boundary depends only on that sentence's hash, so an edit does not shift the other boundaries.
    """
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        if len(line) <= MAX_PARAGRAPH_BYTES:
            yield line
            continue
        sentence_spans = pairwise(
            [0, *(match.end() for match in _SENTENCE_END_PATTERN.finditer(line))]
        )
        boundaries = [
            end
            for start, end in sentence_spans
            if not xxhash.xxh3_64_intdigest(line[start:end]) % _SENTENCES_PER_PARAGRAPH
        ]
        yield from (
            line[start:end].rstrip()
            for start, end in pairwise([0, *boundaries, len(line)])
            if start < end
        )


def paragraph_digests(text: bytes) -> list[int]:
    """Return a signed 64-bit digest per paragraph from :func:`split_paragraphs`. Repeats get distinct digests."""
    occurrences, digests = Counter(), []
    for paragraph in split_paragraphs(text):
        digests.append(
            xxhash.xxh3_64_intdigest(paragraph, occurrences[paragraph]) - 2**63
        )
        occurrences[paragraph] += 1
    return digests


def fingerprint(text: Column, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return the text's IBLT in Base64, 32 characters per cell. Treats null as empty and ignores paragraph order."""
    _validate_cell_count(num_cells)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _Digests.of_texts(utf8_texts(texts)).encoded(len(texts), num_cells)
            for texts in batches
        )

    return map_column(text, encode, "string")


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the same diff as :func:`compare_versions` using only two stored fingerprints.

    Returns null if either fingerprint is null, their sizes differ, or the number of differing paragraphs exceeds
    their capacity of about half the cell count.
    """

    def compare(batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [_compare_stored(**pair) for pair in batch.to_pylist()]
            )

    return map_column(struct(old.alias("old"), new.alias("new")), compare, _DIFF_SCHEMA)


def compare_versions(
    old: Column, new: Column, num_cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Diff two texts by their fingerprints, doubling the table size until peeling succeeds.

    Returns a struct with the ``removed`` and ``added`` :func:`paragraph_digests`, the final number of ``cells``,
    ``likeness`` (the Jaccard similarity of the paragraphs), and the ``old_fingerprint`` and ``new_fingerprint`` at
    the initial size. Null is treated as empty, two texts without paragraphs have similarity 1, and texts may be of
    any length. This is a column expression, so other columns and rows are unaffected.
    """
    _validate_cell_count(num_cells)

    def compare(batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        for batch in batches:
            version_digests = [
                _Digests.of_texts(utf8_texts(texts)) for texts in batch.flatten()
            ]
            diff = pa.RecordBatch.from_struct_array(
                _reconcile(*version_digests, len(batch), num_cells)
            )
            for name, digests in zip(
                ("old_fingerprint", "new_fingerprint"), version_digests
            ):
                diff = diff.append_column(name, digests.encoded(len(batch), num_cells))
            yield diff.to_struct_array()

    schema = f"{_DIFF_SCHEMA}, old_fingerprint string, new_fingerprint string"
    return map_column(struct(old.alias("old"), new.alias("new")), compare, schema)


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < 1 or num_cells % _NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )


def _checksum(values: np.ndarray) -> np.ndarray:
    return splitmix64(values, _CHECKSUM_SEED).view(np.int64)


def _paragraph_counts(tables: np.ndarray) -> np.ndarray:
    return tables[:, :, 0].sum(axis=1) // _NUM_SUBTABLES


def _peel(tables: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Peel the difference ``tables`` in place. Return the digests of fully decoded tables and a failure mask."""
    peeled = []
    while True:
        doc_indices, cell_indices = np.nonzero(np.abs(tables[:, :, 0]) == 1)
        signs, sums, checksums = tables[doc_indices, cell_indices].T
        pure_digests = _Digests(doc_indices, sums * signs, signs).take(
            _checksum(sums * signs) == checksums * signs
        )
        if not len(pure_digests.values):
            decoded = _Digests.joined(peeled)
            failed = tables.any(axis=(1, 2))
            return decoded.take(~failed[decoded.documents]), failed
        peeled.append(_Digests.joined([pure_digests]))
        peeled[-1]._replace(signs=-peeled[-1].signs).add_to(tables)


def _reconcile(
    old: _Digests, new: _Digests, num_documents: int, num_cells: int
) -> pa.StructArray:
    pending, recovered = np.arange(num_documents), []
    cell_counts, totals = np.zeros((2, num_documents), np.int64)
    while len(pending):
        old_tables, new_tables = (
            digests.of_documents(pending).sketch(len(pending), num_cells)
            for digests in (old, new)
        )
        cell_counts[pending], totals[pending] = num_cells, _paragraph_counts(
            old_tables
        ) + _paragraph_counts(new_tables)
        decoded, failed = _peel(old_tables - new_tables)
        recovered.append(decoded._replace(documents=pending[decoded.documents]))
        pending, num_cells = pending[failed], 2 * num_cells
    return _build_diff(_Digests.joined(recovered), totals, cell_counts)


def _compare_stored(old: str | None, new: str | None) -> pa.StructArray:
    if not old or not new or len(old) != len(new):
        return _build_diff(
            _Digests.joined([]),
            np.zeros(1),
            np.zeros(1, np.int64),
            unknown=np.ones(1, bool),
        )
    old_table, new_table = (
        np.frombuffer(base64.b64decode(encoded), "<i8").reshape(1, -1, 3)
        for encoded in (old, new)
    )
    decoded, failed = _peel(old_table - new_table)
    return _build_diff(
        decoded,
        _paragraph_counts(old_table + new_table),
        np.array([old_table.shape[1]]),
        unknown=failed,
    )


def _build_diff(
    decoded: _Digests,
    totals: np.ndarray,
    cell_counts: np.ndarray,
    unknown: np.ndarray | None = None,
) -> pa.StructArray:
    """Build one diff struct per document. ``totals`` holds the combined paragraph count of both versions."""
    changes = [decoded.take(decoded.signs == sign) for sign in (1, -1)]
    counts = [
        np.bincount(digests.documents, minlength=len(totals)) for digests in changes
    ]
    num_changed = counts[0] + counts[1]
    similarity = np.where(
        num_changed, (totals - num_changed) / (totals + num_changed).clip(min=1), 1.0
    )
    fields = [
        *(
            to_list_array(digests.values, count)
            for digests, count in zip(changes, counts)
        ),
        similarity,
        cell_counts,
    ]
    mask = None if unknown is None else pa.array(unknown)
    return pa.StructArray.from_arrays(
        fields, ["removed", "added", "likeness", "cells"], mask=mask
    )
