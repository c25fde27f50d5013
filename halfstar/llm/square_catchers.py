"""Online detection of runs in a sequence of words, using dyadic catchers (Kosolobov, 2015).

A square is a substring immediately followed by a copy of itself. A run (maximal repetition) is a
square extended in both directions for as long as its period holds.

Whenever an aligned block of 1, 2, 4, ... words is completed, a catcher is created to watch for its
next occurrences. A block of ``b`` words covers the periods from ``2b - 1`` to ``4b - 2`` and then
expires, so only a few catchers of each size are active. The first period of any run contains a full
block of the size that covers that period, so no run is missed.

On each append, the catchers whose blocks end in the new word compare them with the current suffix.
A match gives a candidate period, and its length gives the position where the square would complete.
A completed square opens a run, and the squares formed by subsequent words are merged into it.
A catcher deep inside an open run could only detect that run again, so it is suspended until the run
ends.

Long suffixes are compared in constant time with rolling hashes, and each new square is then verified
word by word. Time complexity is O(n log n) for typical text and O(n log^2 n) in the worst case.
"""

from array import array
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

# Modulus (a Mersenne prime) and base of the rolling hash.
HASH_PRIME = 2**61 - 1
HASH_BASE = 0x1F3D5B79A2C4E687
# Number of suffix words compared directly. Only longer matches, which are rare, require hashing.
DIRECT_WORDS = 16
# Cleanup interval in words. Expired catchers are also evicted when their word next occurs.
SWEEP_WORDS = 1 << 14


class Run(NamedTuple):
    """A run of ``length`` words starting at index ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


class RunDetector:
    """Streaming detector that reports each run at the first word that breaks its period."""

    def __init__(self) -> None:
        self._words: list[Hashable] = []
        self._prefix_hashes = array("q", [0])
        self._powers = array("q", [1])
        # Last word of a block -> end offsets of the blocks that have catchers.
        self._catchers: dict[Hashable, list[int]] = {}
        # Word count at which a square would complete -> candidate periods to check.
        # The next sweep is scheduled here too, to avoid a separate count check on every append.
        self._due: dict[int, list[int]] = {SWEEP_WORDS: []}
        # (start, period) of each run that reaches the latest word -> its suspended catchers.
        self._open: dict[tuple[int, int], array] = {}

    def append(self, word: Hashable) -> Sequence[Run]:
        """Append a word and return the runs that ended just before it."""
        closed_runs = self._break_runs(word) if self._open else ()
        words = self._words
        active_ends = []
        candidate_ends = []
        words.append(word)
        size = len(words)
        for end in self._catchers.get(word, ()):
            # Of the blocks sharing an end offset, the largest (``end & -end`` words) expires last.
            if size - end < 4 * (end & -end) - 1:
                active_ends.append(end)
                if size - end <= 2 or words[end - 2] == words[-2]:
                    candidate_ends.append(end)
        if candidate_ends:
            self._advance(candidate_ends)
            if self._open:
                active_ends = self._still_awake(active_ends)
        active_ends.append(size)
        self._catchers[word] = active_ends
        if size in self._due:
            for period in self._due.pop(size):
                self._open_if_square(period)
            if size % SWEEP_WORDS == 0:
                self._sweep()
        return closed_runs

    def open_runs(self) -> list[Run]:
        """Return the runs that reach the latest word and may still be extended."""
        return [
            Run(start, len(self._words) - start, period) for start, period in self._open
        ]

    def _break_runs(self, word: Hashable) -> list[Run]:
        words = self._words
        closed_runs = [run for run in self._open if words[-run[1]] != word]
        for run in closed_runs:
            for end in self._open.pop(run):
                if len(words) - end < 4 * (end & -end):
                    self._catchers.setdefault(words[end - 1], []).append(end)
        return [Run(start, len(words) - start, period) for start, period in closed_runs]

    def _sweep(self) -> None:
        """Evict the words whose catchers have all expired."""
        size = len(self._words)
        self._catchers = {
            word: ends
            for word, ends in self._catchers.items()
            if any(size - end < 4 * (end & -end) for end in ends)
        }
        self._due.setdefault(size + SWEEP_WORDS, [])

    def _still_awake(self, block_ends: list[int]) -> list[int]:
        """Suspend redundant catchers and return those that remain active.

        A catcher is redundant once all its remaining blocks end in a full period of an open run,
        because within that run a full period recurs only at multiples of its length.
        """
        for (start, period), suspended_ends in self._open.items():
            first, last = start + period, len(self._words) - 4 * period
            suspended_ends.extend([end for end in block_ends if first <= end <= last])
            block_ends = [end for end in block_ends if not first <= end <= last]
        return block_ends

    def _advance(self, block_ends: list[int]) -> None:
        size = len(self._words)
        for start, period in self._open:
            # Skip matches inside an open run at a multiple of its period: they duplicate that run.
            block_ends = [
                end for end in block_ends if end <= start or (size - end) % period
            ]
        for end in block_ends:
            period = size - end
            block_size = 1 << ((period + 1).bit_length() - 2)
            # A match spanning two blocks was already detected at the previous block.
            if self._is_suffix(end, block_size) and not self._is_suffix(
                end, 2 * block_size
            ):
                match_length = self._longest_suffix(end, block_size)
                self._due.setdefault(size + period - match_length, []).append(period)

    def _open_if_square(self, period: int) -> None:
        middle = len(self._words) - period
        start = middle - period
        if (
            self._is_suffix(middle, period)
            and not any(
                run_start <= start and run_period < period
                for run_start, run_period in self._open
            )
            and self._words[start:middle] == self._words[middle:]
        ):
            self._open[start, period] = array("q")

    def _longest_suffix(self, end: int, block_size: int) -> int:
        """Return the length of the suffix match at ``end``, given one block matches but not two."""
        match_length, step = block_size, block_size // 2
        while step:
            if self._is_suffix(end, match_length + step):
                match_length += step
            step //= 2
        return match_length

    def _is_suffix(self, end: int, length: int) -> bool:
        """Return whether the ``length`` words before ``end`` match the current suffix."""
        words = self._words
        n_direct = min(length, DIRECT_WORDS)
        if length > end or words[end - n_direct : end] != words[-n_direct:]:
            return False
        if length == n_direct:
            return True
        hashes, powers = self._prefix_hashes, self._powers
        for word in words[len(hashes) - 1 :]:
            hashes.append((hashes[-1] * HASH_BASE + hash(word)) % HASH_PRIME)
            powers.append(powers[-1] * HASH_BASE % HASH_PRIME)
        prefix_diff = (hashes[-1 - length] - hashes[end - length]) * powers[length]
        return (hashes[-1] - hashes[end] - prefix_diff) % HASH_PRIME == 0


def find_runs(words: Iterable[Hashable]) -> Iterator[Run]:
    """Yield every run spanning at least two periods, ordered by end position."""
    detector = RunDetector()
    for closed_runs in filter(None, map(detector.append, words)):
        yield from closed_runs
    yield from detector.open_runs()
