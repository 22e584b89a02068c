"""Bin packing for a single shard: best-fit decreasing followed by swap-based local search."""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

Bin = list[int]
_SwapSubset = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin it fits in. Return the bins as lists of lengths."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(best_fit)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Reduce the bin count with moves and one-for-one or two-for-one swaps between underfull bins.

    Each step leaves one bin fuller than either was before, so the sum of squared loads increases and the search
    terminates. The emptiest bins are tried as sources first. The search stops when no improving step remains or
    the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    excess_bins = len(bins) - -(-sum(map(sum, bins)) // capacity)
    swap_index = _SwapIndex(bins, capacity)
    improved = True
    while improved and excess_bins:
        improved = False
        for source_id in sorted(range(len(bins)), key=lambda bin_id: sum(bins[bin_id])):
            while excess_bins and swap_index.trade(source_id):
                improved = True
                excess_bins -= not bins[source_id]
    return [items for items in bins if items]


def _iter_swap_subsets(items: Bin) -> Iterator[_SwapSubset]:
    """Yield each distinct subset of one or two lengths that can leave a bin in a single step."""
    counts = Counter(items)
    yield from ((length,) for length in counts)
    yield from ((length, length) for length, count in counts.items() if count > 1)
    yield from combinations(counts, 2)


class _SwapCandidates:
    """Subsets that bins can swap out, indexed by *slot size*: the bin's free space once the subset is removed."""

    def __init__(self, capacity: int, versions: list[int]):
        self._heaps: dict[int, list[tuple[int, int, int, _SwapSubset]]] = defaultdict(
            list
        )
        self._lightest = np.full(capacity + 1, capacity)
        self._capacity = capacity
        self._versions = versions

    def add(self, bin_id: int, subset: _SwapSubset, free_space: int) -> None:
        size = sum(subset)
        heap = self._heaps[size + free_space]
        heapq.heappush(heap, (size, bin_id, self._versions[bin_id], subset))
        self._lightest[size + free_space] = heap[0][0]

    def tightest(
        self, source_id: int, size: int, free_space: int
    ) -> tuple[int, int, _SwapSubset] | None:
        """Find the bin, other than the source, that is fullest after swapping a smaller subset for one of ``size``.

        The bin must end up with less than ``free_space`` remaining. Return its remaining space, its id and the
        subset it swaps out, or None if no bin qualifies.
        """
        for remaining in np.flatnonzero(
            self._lightest[size : size + free_space] < size
        ).tolist():
            candidate = self._best(size + remaining, source_id)
            if candidate and candidate[0] < size:
                return remaining, candidate[1], candidate[3]
        return None

    def _best(
        self, slot_size: int, source_id: int
    ) -> tuple[int, int, int, _SwapSubset] | None:
        heap = self._heaps[slot_size]
        source_candidates = []
        while heap and (
            heap[0][1] == source_id or heap[0][2] != self._versions[heap[0][1]]
        ):
            candidate = heapq.heappop(heap)
            if candidate[2] == self._versions[candidate[1]]:
                source_candidates.append(candidate)
        best = heap[0] if heap else None
        for candidate in source_candidates:
            heapq.heappush(heap, candidate)
        self._lightest[slot_size] = heap[0][0] if heap else self._capacity
        return best


class _SwapIndex:
    """Indexes the swap candidates of all underfull bins to find the best target without scanning every bin."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins = bins
        self._capacity = capacity
        self._versions = [0] * len(bins)
        self._singles, self._pairs = _SwapCandidates(
            capacity, self._versions
        ), _SwapCandidates(capacity, self._versions)
        for bin_id in range(len(bins)):
            self._announce(bin_id)

    def trade(self, source_id: int) -> bool:
        """Apply the move or swap from ``source_id`` that leaves its target fullest. Return whether one was found."""
        free_space = self._capacity - sum(self._bins[source_id])
        best = None
        for outgoing in _iter_swap_subsets(self._bins[source_id]) if free_space else ():
            for candidates in (
                (self._singles, self._pairs) if len(outgoing) == 1 else (self._singles,)
            ):
                if swap := candidates.tightest(source_id, sum(outgoing), free_space):
                    free_space, *best = *swap, outgoing
        if best is None:
            return False
        target_id, incoming, outgoing = best
        self._exchange(source_id, outgoing, incoming)
        self._exchange(target_id, incoming, outgoing)
        return True

    def _exchange(
        self, bin_id: int, outgoing: _SwapSubset, incoming: _SwapSubset
    ) -> None:
        for length in outgoing:
            self._bins[bin_id].remove(length)
        self._bins[bin_id] += incoming
        self._versions[bin_id] += 1
        self._announce(bin_id)

    def _announce(self, bin_id: int) -> None:
        free_space = self._capacity - sum(self._bins[bin_id])
        if 0 < free_space < self._capacity:
            for subset in ((), *_iter_swap_subsets(self._bins[bin_id])):
                (self._pairs if len(subset) == 2 else self._singles).add(
                    bin_id, subset, free_space
                )
