"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build from the UTF-8 bytes of an Arrow string array. Null strings become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self)))

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        selected = self.of_texts(self.to_binary().take(indices))
        values = selected.values.view(self.values.dtype)
        return type(self)(values, selected.offsets // values.itemsize)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def between(self, start: int, end: int) -> Self:
        """Clip each row to the slice ``values[start:end]``, preserving the number of rows."""
        return type(self)(self.values[start:end], self.offsets.clip(start, end) - start)

    def distinct(self) -> Self:
        """Deduplicate each row and sort it in ascending order."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def chunks(self, size: int) -> Iterator[Self]:
        """Yield consecutive rows in chunks of about ``size`` values, for cache locality."""
        split_points = np.searchsorted(
            self.offsets, np.arange(size, len(self.values), size)
        )
        for start, stop in pairwise(sorted({0, *split_points.tolist(), len(self)})):
            offsets = self.offsets[start : stop + 1]
            yield type(self)(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def reduce(self, ufunc: np.ufunc, fill_value: float) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
        result = np.full(
            (len(self), *self.values.shape[1:]), fill_value, self.values.dtype
        )
        is_nonempty = self.lengths > 0
        result[is_nonempty] = ufunc.reduceat(self.values, self.starts[is_nonempty])
        return result

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
