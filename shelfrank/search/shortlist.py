"""Per-task search kernel that compares a block of queries with a stream of item blocks.

A single-precision matrix multiplication estimates all distances. Only the pairs that could be hits, given
its worst-case rounding error, are then recomputed in double precision. The result is therefore exact and
identical vectors tie exactly, regardless of how the rows are partitioned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.blocks import (
    Block,
    null_safe_equality_matrix,
    factorize_values,
    to_binary_array,
    paired_squared_distances,
    pieces,
    indices_by_group,
    squared_norms,
)
from shelfrank.search.rules import SearchSpec

_PAIRS_PER_PRODUCT = 2**21  # distances estimated per matrix multiplication
_ITEMS_PER_PRODUCT = 8192
_PAIRS_PER_MERGE = 2**18  # candidate pairs buffered before computing exact distances
_HITS_PER_SHORTLIST = 2**17  # hits sorted together in one accumulator
_MAX_HELD_HITS = 2**19  # hits that a cell-based search buffers between blocks
_SINGLE_PRECISION_LIMIT = (
    1e30  # squared norms above this could overflow a float32 matrix multiplication
)


def find_hits(
    queries: Block, items: Iterable[Block], search: SearchSpec
) -> Iterator[pa.Table]:
    """Yield the hits among ``items``: the item columns, ``distance``, and the query's index as ``_query``.

    A query may specify ``cells`` to probe, its own ``_radius``, and a ``_spare`` count to overfetch beyond ``k``.
    A cell-based search flushes early when its buffer is full, so it may yield more hits per query than requested.
    """
    hits_per_query = (search.k or 1) + np.sum(queries.column_or("_spare", 0)) / max(
        len(queries), 1
    )
    chunks = pieces(len(queries), max(1, int(_HITS_PER_SHORTLIST / hits_per_query)))
    accumulators = [
        _HitAccumulator(queries.slice(chunk.start, chunk.stop), search, chunk.start)
        for chunk in chunks
    ]
    max_hits = max(
        (int(accumulator.wanted.max()) for accumulator in accumulators), default=1
    )
    has_cells = "cells" in queries.rows.column_names
    for block in items:
        block = _prepare_items(block, search, max_hits)
        for accumulator in accumulators:
            for pairs in accumulator.near_pairs(block):
                if search.k is None:
                    yield pairs
                else:
                    accumulator.add(pairs)
            if has_cells and accumulator.held * len(accumulators) > _MAX_HELD_HITS:
                yield from accumulator.drain()
    for accumulator in accumulators:
        yield from accumulator.drain()


class _CandidatePairs(NamedTuple):
    """Query indices, item indices and estimated distances of the pairs that passed the prefilter."""

    query: np.ndarray
    item: np.ndarray
    distance: np.ndarray


class _HitAccumulator:
    """Running top hits and per-query distance bounds (``reach``) for the queries starting at offset ``first``."""

    def __init__(self, queries: Block, search: SearchSpec, first: int):
        self.queries = queries
        self.search = search
        self.first = first
        self.hits: list[pa.Table] = []
        self.reach = np.full(
            len(queries), queries.column_or("_radius", search.radius), float
        )
        self.wanted = np.full(len(queries), search.k or 2**31) + queries.column_or(
            "_spare", 0
        )
        self.lengths = squared_norms(queries.matrix)
        self.visitors = (
            _group_queries_by_cell(queries)
            if "cells" in queries.rows.column_names
            else None
        )

    @property
    def held(self) -> int:
        return sum(map(len, self.hits))

    def near_pairs(self, items: Block) -> Iterator[pa.Table]:
        """Yield the query-item pairs within each query's distance bound, with exact distances."""
        candidates, num_buffered = [], 0
        for query_rows, item_rows, chunk in self._meetings(items):
            sq_norms = np.einsum("ij,ij->i", chunk.matrix, chunk.matrix)
            step = max(1, _PAIRS_PER_PRODUCT // len(chunk))
            for start in range(0, len(query_rows), step):
                candidates.append(
                    self._screen(
                        query_rows[start : start + step], chunk, item_rows, sq_norms
                    )
                )
                num_buffered += len(candidates[-1].query)
                if num_buffered >= _PAIRS_PER_MERGE:
                    yield self._measure(items, candidates)
                    candidates, num_buffered = [], 0
        if num_buffered:
            yield self._measure(items, candidates)

    def add(self, pairs: pa.Table) -> None:
        """Buffer ``pairs``, merging once there are enough to justify re-sorting the existing hits."""
        if len(pairs):
            self.hits.append(pairs)
            if len(self.hits) == 1 or self.held > 1.5 * len(self.hits[0]):
                self._merge()

    def drain(self) -> Iterator[pa.Table]:
        """Yield and clear the current top hits, retaining the distance bounds they established."""
        if len(self.hits) > 1:
            self._merge()
        if self.hits:
            yield self.hits.pop()

    def _merge(self) -> None:
        search = self.search
        combined = pa.concat_tables(self.hits).combine_chunks()
        sort_keys = [
            (name, "ascending") for name in ("_query", "distance", search.item_id)
        ]
        order = pc.sort_indices(combined, sort_keys).to_numpy()
        query_rows = combined["_query"].to_numpy()[order] - self.first
        if search.one_per:
            dedup_keys = (
                query_rows * len(combined)
                + factorize_values(combined[search.one_per])[order]
            )
            first_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
            order = order[first_indices]
            query_rows = query_rows[first_indices]
        rank = np.arange(1, len(query_rows) + 1) - np.searchsorted(
            query_rows, query_rows
        )
        is_kth = rank == self.wanted[query_rows]
        self.reach[query_rows[is_kth]] = combined["distance"].to_numpy()[order[is_kth]]
        self.hits = [combined.take(order[rank <= self.wanted[query_rows]])]

    def _meetings(self, items: Block) -> Iterator[tuple[np.ndarray, np.ndarray, Block]]:
        """Yield the query indices, item indices and items to compare: all pairs, or each cell with its queries."""
        if self.visitors is None:
            for start in range(0, len(items), _ITEMS_PER_PRODUCT):
                chunk = items.slice(start, start + _ITEMS_PER_PRODUCT)
                yield np.arange(len(self.queries)), np.arange(
                    start, start + len(chunk)
                ), chunk
            return
        for cell, item_rows in indices_by_group(items.column("cell")).items():
            if cell in self.visitors:
                yield self.visitors[cell], item_rows, items.take(item_rows)

    def _screen(
        self,
        query_rows: np.ndarray,
        items: Block,
        item_rows: np.ndarray,
        sq_norms: np.ndarray,
    ) -> _CandidatePairs:
        """Prefilter pairs by estimated distance. ``item_rows`` holds the indices of ``items`` in their source block."""
        scores = self._scores(query_rows, items, sq_norms)
        in_range = self._within_reach(query_rows, scores)
        if np.count_nonzero(in_range) > 2 * self.wanted[query_rows].sum():
            self._shorten_reach(query_rows, scores, items)
            in_range = self._within_reach(query_rows, scores)
        rows, cols = np.divmod(np.flatnonzero(in_range), len(items))
        return _CandidatePairs(
            query_rows[rows],
            item_rows[cols],
            scores[rows, cols] + self.lengths[query_rows[rows]],
        )

    def _scores(
        self, query_rows: np.ndarray, items: Block, sq_norms: np.ndarray
    ) -> np.ndarray:
        """Return estimated distances minus each query's squared norm, or infinity for excluded pairs."""
        search, dtype = self.search, np.float32
        if (
            max(float(sq_norms.max()), self.lengths[query_rows].max())
            > _SINGLE_PRECISION_LIMIT
        ):
            dtype = np.float64
            sq_norms = squared_norms(items.matrix)
        queries = -2 * self.queries.matrix[query_rows].astype(dtype)
        scores = queries @ items.matrix.astype(dtype, copy=False).T
        scores += sq_norms
        if search.differ_in:
            query_values = self.queries.rows[search.differ_in].take(query_rows)
            np.putmask(
                scores,
                null_safe_equality_matrix(query_values, items.rows[search.differ_in]),
                np.inf,
            )
        if search.allowed:
            np.putmask(
                scores,
                ~search.allowed(self.queries.rows.take(query_rows), items.rows),
                np.inf,
            )
        return scores

    def _within_reach(self, query_rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        threshold = (
            self._with_margin(query_rows, self.reach[query_rows])
            - self.lengths[query_rows]
        )
        return (
            scores
            <= np.minimum(threshold, np.finfo(scores.dtype).max).astype(scores.dtype)[
                :, None
            ]
        )

    def _shorten_reach(
        self, query_rows: np.ndarray, scores: np.ndarray, items: Block
    ) -> None:
        """Tighten the distance bound of each query with enough items in ``scores``, using its k-th estimate."""
        if self.search.one_per:
            group_starts = np.flatnonzero(
                np.diff(factorize_values(items.rows[self.search.one_per]), prepend=-1)
            )
            scores = np.minimum.reduceat(scores, group_starts, axis=1)
        limits = self.wanted[query_rows]
        filled = np.flatnonzero(limits <= scores.shape[1])
        max_hits = limits[filled].max(initial=1)
        top_scores = np.sort(
            np.partition(scores, max_hits - 1, axis=1)[:, :max_hits], axis=1
        )
        self._limit_reach(
            query_rows[filled],
            top_scores[filled, limits[filled] - 1] + self.lengths[query_rows[filled]],
        )

    def _limit_reach(self, rows: np.ndarray, kth_estimate: np.ndarray) -> None:
        self.reach[rows] = np.minimum(
            self.reach[rows], self._with_margin(rows, np.maximum(kth_estimate, 0))
        )

    def _with_margin(self, query_rows: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Return ``distance`` plus the worst-case rounding error of its estimate.

        The error is below ``dimension * eps * (|q|^2 + |x|^2)``, and ``|x|^2 <= 2 |q|^2 + 2 distance``.
        """
        finfo = np.finfo(np.float32)
        scale = 4 * (self.search.dimension + 4)
        return distance + scale * (
            float(finfo.eps) * (self.lengths[query_rows] + distance) + float(finfo.tiny)
        )

    def _best_estimates(self, pairs: _CandidatePairs) -> np.ndarray:
        """Tighten the distance bounds using all buffered estimates and return a mask of the pairs still in range."""
        query_rows = np.arange(len(self.queries))
        if not self.search.one_per:
            # Non-negative floats sort like their bit patterns, so one integer sort orders by query and distance.
            bits = (
                np.clip(pairs.distance, 0, _SINGLE_PRECISION_LIMIT)
                .astype(np.float32)
                .view(np.uint32)
            )
            sorted_estimates = (
                np.sort(pairs.query << 32 | bits).astype(np.uint32).view(np.float32)
            )
            counts = np.bincount(pairs.query, minlength=len(query_rows))
            filled = query_rows[counts >= self.wanted]
            kth_estimate = sorted_estimates[
                (np.cumsum(counts) - counts + self.wanted - 1)[filled]
            ]
            self._limit_reach(
                filled,
                np.where(
                    kth_estimate < _SINGLE_PRECISION_LIMIT / 2, kth_estimate, np.inf
                ),
            )
        return pairs.distance <= self._with_margin(query_rows, self.reach)[pairs.query]

    def _measure(self, items: Block, found: list[_CandidatePairs]) -> pa.Table:
        candidates = _CandidatePairs(*map(np.concatenate, zip(*found)))
        keep_mask = self._best_estimates(candidates)
        query_rows = candidates.query[keep_mask]
        item_rows = candidates.item[keep_mask]
        distances = paired_squared_distances(
            self.queries.matrix, query_rows, items.matrix, item_rows
        )
        in_range = distances <= self.reach[query_rows]
        pairs = items.rows.take(item_rows[in_range])
        if self.search.keep_vectors:
            pairs = pairs.append_column(
                "embedding", to_binary_array(items.matrix[item_rows[in_range]])
            )
        pairs = pairs.append_column("distance", pa.array(distances[in_range]))
        return pairs.append_column(
            "_query", pa.array(self.first + query_rows[in_range], pa.int64())
        )


def _prepare_items(items: Block, search: SearchSpec, max_hits: int) -> Block:
    if search.one_per:
        return items.take(
            np.argsort(factorize_values(items.rows[search.one_per]), kind="stable")
        )
    if search.k is None or search.differ_in or search.allowed:
        return items
    return _limit_duplicate_vectors(items, search.item_id, max_hits)


def _group_queries_by_cell(queries: Block) -> dict[int, np.ndarray]:
    cells = queries.rows["cells"].combine_chunks()
    query_rows = pc.list_parent_indices(cells).to_numpy()
    return {
        cell: query_rows[probes]
        for cell, probes in indices_by_group(cells.flatten().to_numpy()).items()
    }


def _limit_duplicate_vectors(items: Block, item_id: str, k: int) -> Block:
    """Drop excess copies of heavily duplicated vectors, since only the ``k`` lowest ids can be hits."""
    checksums = (
        np.ascontiguousarray(items.matrix).view(np.uint32).sum(axis=1, dtype=np.uint32)
    )
    unique_checksums, counts = np.unique(checksums, return_counts=True)
    excess_rows = []
    for checksum in unique_checksums[counts > 2 * k]:
        matches = np.flatnonzero(checksums == checksum)
        duplicates = matches[
            (items.matrix[matches] == items.matrix[matches[0]]).all(axis=1)
        ]
        excess_rows.append(
            duplicates[
                pc.sort_indices(items.rows[item_id].take(duplicates)).to_numpy()[k:]
            ]
        )
    return (
        items.take(np.delete(np.arange(len(items)), np.concatenate(excess_rows)))
        if excess_rows
        else items
    )
