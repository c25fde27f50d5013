"""Serialize integer vectors as byte strings, each using the narrowest type that fits its values.

Spark and Parquet process arrays element by element, but copy a binary value in one operation. This
matters for iterative jobs that write and read the same vectors many times.
"""

import numpy as np
import pyarrow as pa

# Supported element widths in bytes, narrowest first.
BYTE_WIDTHS = (1, 2, 4, 8)


def pack_vectors(vectors: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of an integer matrix as little-endian bytes."""
    max_magnitudes = np.maximum(vectors.max(axis=1), ~vectors.min(axis=1))
    width_indices = np.searchsorted(
        [1 << 8 * width - 1 for width in BYTE_WIDTHS[:-1]], max_magnitudes, "right"
    )
    packed_by_width = [
        _to_binary_array(vectors[width_indices == i].astype(f"<i{width}"))
        for i, width in enumerate(BYTE_WIDTHS)
    ]
    return pa.concat_arrays(packed_by_width).take(
        width_indices.argsort(kind="stable").argsort()
    )


def unpack_vectors(packed: pa.Array, dimension: int) -> np.ndarray:
    """Invert :func:`pack_vectors`, inferring each vector's element type from its byte length."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    vectors = np.empty((len(packed), dimension), np.int64)
    for length in np.unique(lengths):
        elements = data[np.repeat(lengths == length, lengths)].view(
            f"<i{length // dimension}"
        )
        vectors[lengths == length] = elements.reshape(-1, dimension)
    return vectors


def _to_binary_array(rows: np.ndarray) -> pa.BinaryArray:
    row_type = pa.binary(rows.itemsize * rows.shape[1])
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(row_type, len(rows), buffers).cast(pa.binary())
