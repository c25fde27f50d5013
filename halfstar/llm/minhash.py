"""MinHash signatures and LSH banding for shingle sets.

Each signature coordinate is the minimum of a set's shingles under one permutation of the 32-bit
integers. Two sets agree on a coordinate with probability equal to their Jaccard similarity.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from halfstar.llm.ragged import RaggedArray
from halfstar.llm.texts import GOLDEN_GAMMA, mix64

EMPTY_SET_HASH = np.iinfo(np.uint32).max
# Sized so that a batch of shingles stays in the CPU cache while all permutations are applied.
SHINGLE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MinHash(ABC):
    """A family of ``n_hashes`` permutations. Signatures with the same seed are comparable."""

    n_hashes: int
    seed: int = 0

    @abstractmethod
    def permuted(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingle hashes under each permutation."""

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set. Rows for empty sets are filled with ``EMPTY_SET_HASH``."""
        parts = [np.empty((0, self.n_hashes), np.uint32)]
        for chunk in sets.chunks(SHINGLE_BATCH_SIZE):
            starts = chunk.starts[chunk.lengths > 0]
            permuted = self.permuted((chunk.values >> 32).astype(np.uint32))
            parts.append(
                np.array([np.minimum.reduceat(hashes, starts) for hashes in permuted]).T
            )
        signatures = np.full((len(sets), self.n_hashes), EMPTY_SET_HASH, np.uint32)
        signatures[sets.lengths > 0] = np.concatenate(parts)
        return signatures


class UniversalMinHash(MinHash):
    """MinHash with a separate permutation ``a * x + b`` modulo 2**32 (``a`` odd) per coordinate.

    The high bits, which determine the minimum, form a universal multiply-shift hash.
    """

    def permuted(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        coefficients = (
            _generate_odd_numbers(2 * self.n_hashes, self.seed)
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        return (shingles * multiplier + offset for multiplier, offset in coefficients)


class CirculantMinHash(MinHash):
    """MinHash that derives all coordinates from two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation removes any structure in the set. The second is circularly shifted by
    ``k`` positions to produce coordinate ``k``.
    """

    def permuted(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        first_multipliers, second_multipliers = (
            _generate_odd_numbers(4, self.seed).astype(np.uint32).reshape(2, 2)
        )
        positions = _permute(shingles, first_multipliers)
        return (
            _permute(positions - shift, second_multipliers)
            for shift in range(1, self.n_hashes + 1)
        )


@dataclass(frozen=True)
class Banding:
    """LSH banding with a false negative rate of at most ``miss_chance`` at similarity ``percent``."""

    percent: int
    rows_per_band: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.rows_per_band

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit key. Different bands get different keys."""
        terms = signatures * _generate_odd_numbers(self.n_hashes, seed=1)
        return (
            terms.reshape(-1, self.n_bands, self.rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )


def _generate_odd_numbers(count: int, seed: int) -> np.ndarray:
    steps = np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(steps + mix64(np.array([seed], np.uint64))) | 1


def _permute(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Permute the 32-bit integers. This is a bijection because all three steps are invertible."""
    values = values * multipliers[0]
    values ^= values >> 16
    values *= multipliers[1]
    return values
