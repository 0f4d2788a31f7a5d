"""Bin packing for one group of items: best-fit decreasing, then exchange-based local search.

Items of equal length are interchangeable, so a bin is represented as a list of lengths.
"""

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import combinations

Bin = list[int]


class _SizeIndex:
    """Index of entries by size with floor and ceiling lookups; ties return the latest entry."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._entries: dict[int, dict] = {}

    def add(self, size: int, entry: Hashable) -> None:
        if size not in self._entries:
            insort(self._sizes, size)
        self._entries.setdefault(size, {})[entry] = None

    def remove(self, size: int, entry: Hashable) -> None:
        del self._entries[size][entry]
        if not self._entries[size]:
            del self._entries[size], self._sizes[bisect_left(self._sizes, size)]

    def at_least(self, size: int) -> tuple[int, Hashable] | None:
        return self._at(bisect_left(self._sizes, size))

    def at_most(self, size: int) -> tuple[int, Hashable] | None:
        return self._at(bisect_right(self._sizes, size) - 1)

    def _at(self, index: int) -> tuple[int, Hashable] | None:
        if not 0 <= index < len(self._sizes):
            return None
        return self._sizes[index], next(reversed(self._entries[self._sizes[index]]))


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin that would have the least free space left."""
    bins, bins_by_free_space = [], _SizeIndex()
    for length in sorted(lengths, reverse=True):
        if best_fit := bins_by_free_space.at_least(length):
            free_space, bin_id = best_fit
            bins_by_free_space.remove(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        bins_by_free_space.add(free_space - length, bin_id)
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until no exchange increases the sum of squared loads.

    Load only moves from emptier bins to fuller ones, which concentrates free space in a few
    bins. Bins that become empty are dropped.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin from the emptier ones, fullest first, and return whether any item moved."""
    candidates = _SizeIndex()

    def add_candidates(bin_id: int) -> None:
        for subset in _exchange_subsets(bins[bin_id]):
            candidates.add(sum(subset), (bin_id, subset))

    def remove_candidates(bin_id: int) -> None:
        for subset in _exchange_subsets(bins[bin_id]):
            candidates.remove(sum(subset), (bin_id, subset))

    heap = sorted((-sum(items), bin_id) for bin_id, items in enumerate(bins))
    for _, bin_id in heap:
        add_candidates(bin_id)
    moved = False
    while heap:
        negated_load, target_id = heapq.heappop(heap)
        if -negated_load != sum(bins[target_id]):
            continue
        remove_candidates(target_id)
        while exchange := _find_best_exchange(bins[target_id], capacity, candidates):
            outgoing, source_id, incoming = exchange
            remove_candidates(source_id)
            _move_items(incoming, bins[source_id], bins[target_id])
            _move_items(outgoing, bins[target_id], bins[source_id])
            add_candidates(source_id)
            heapq.heappush(heap, (-sum(bins[source_id]), source_id))
            moved = True
    return moved


def _find_best_exchange(
    items: Bin, capacity: int, candidates: _SizeIndex
) -> tuple | None:
    """Find the exchange of zero to two items for a candidate subset that fills the bin the most."""
    free_space = capacity - sum(items)
    best_gain = 0
    best_exchange = None
    for outgoing in [(), *_exchange_subsets(items)]:
        if best_gain == free_space:
            break
        size, candidate = candidates.at_most(sum(outgoing) + free_space) or (0, None)
        if size - sum(outgoing) > best_gain:
            best_gain = size - sum(outgoing)
            best_exchange = (outgoing, *candidate)
    return best_exchange


def _exchange_subsets(items: Bin) -> list[tuple[int, ...]]:
    """Return the distinct one-item and two-item subsets of a bin."""
    counts = Counter(items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*zip(counts), *equal_pairs, *combinations(sorted(counts), 2)]


def _move_items(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)
