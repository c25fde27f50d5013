"""Best-fit decreasing bin packing, refined by a local search over underfull bins.

Items are exchanged between bins when that increases the sum of squared bin loads. This moves items
from lighter bins to heavier ones until some are empty. Items of equal size are interchangeable, so
a bin is represented as a list of sizes.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

Bin = list[int]
Items = tuple[int, ...]

# Stop the search after this many consecutive sweeps that fail to empty a bin.
MAX_STALLED_SWEEPS = 3


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least remaining capacity."""
    bins: list[Bin] = []
    residuals: list[int] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        best_idx = bisect_left(residuals, size)
        if best_idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[best_idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_idx]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


def improve_packing(
    bins: Iterable[Bin], capacity: int, max_stalled: int = MAX_STALLED_SWEEPS
) -> list[Bin]:
    """Run local search until it converges or ``max_stalled`` consecutive sweeps empty no bin."""
    bins, n_stalled = [list(items) for items in bins], 0
    while n_stalled < max_stalled and _sweep(bins, capacity):
        n_stalled = n_stalled + 1 if all(bins) else 0
        bins = [items for items in bins if items]
    return bins


class _DonorIndex:
    """Index of the least-loaded bin that can supply one or two items of a given total size."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self.bins, self.capacity = bins, capacity
        self.fills: dict[int, int] = {}
        self.offers: dict[tuple[int, int], list] = defaultdict(list)
        self.lowest = np.full((3, capacity + 1), capacity)

    def enter(self, donor_idx: int) -> None:
        """Index a bin's items. Its earlier entries become stale, as they record a higher load."""
        self.fills[donor_idx] = load = sum(self.bins[donor_idx])
        for items in _iter_singles_and_pairs(self.bins[donor_idx]):
            heap = self.offers[len(items), sum(items)]
            heappush(heap, (load, donor_idx, items))
            self.lowest[len(items), sum(items)] = heap[0][0]

    def best_exchange(self, receiver: Bin) -> tuple[Items, int, Items] | None:
        """Return the best ``(outgoing items, donor index, incoming items)`` exchange, if any."""
        load = sum(receiver)
        deltas = np.arange(1, self.capacity - load + 1)
        best_gain, best = 0, None
        for outgoing in ((), *_iter_singles_and_pairs(receiver)):
            for n_incoming in (1, 2) if len(outgoing) == 1 else (1,):
                donor_loads = self.lowest[n_incoming, sum(outgoing) + 1 :][
                    : len(deltas)
                ]
                while (
                    gains := deltas * (load + deltas - donor_loads)
                ).max() > best_gain:
                    candidate = self._top_offer(
                        n_incoming, sum(outgoing) + 1 + int(gains.argmax())
                    )
                    if candidate:
                        best_gain = gains.max()
                        best = (outgoing, *candidate)
        return best

    def _top_offer(self, n_items: int, size: int) -> tuple[int, Items] | None:
        """Evict stale entries and return the top donor and items, or None if ``lowest`` changed."""
        heap = self.offers[n_items, size]
        cached_load = self.lowest[n_items, size]
        while heap and self.fills.get(heap[0][1]) != heap[0][0]:
            heappop(heap)
        self.lowest[n_items, size] = heap[0][0] if heap else self.capacity
        return heap[0][1:] if self.lowest[n_items, size] == cached_load else None


def _sweep(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from later bins; return whether any item moved."""
    underfull = sorted(
        (items for items in bins if sum(items) < capacity), key=sum, reverse=True
    )
    donors = _DonorIndex(underfull, capacity)
    has_moved = False
    for bin_idx in range(len(underfull)):
        donors.enter(bin_idx)
    for bin_idx, receiver in enumerate(underfull):
        del donors.fills[bin_idx]
        while 0 < sum(receiver) < capacity and (
            exchange := donors.best_exchange(receiver)
        ):
            outgoing, donor_idx, incoming = exchange
            _move_items(outgoing, receiver, underfull[donor_idx])
            _move_items(incoming, underfull[donor_idx], receiver)
            donors.enter(donor_idx)
            has_moved = True
    return has_moved


def _iter_singles_and_pairs(items: Bin) -> Iterator[Items]:
    counts = Counter(items)
    yield from combinations(counts, 1)
    yield from combinations(counts, 2)
    yield from ((size, size) for size, count in counts.items() if count > 1)


def _move_items(items: Items, source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)
