"""Tall-and-skinny matrices stored as DataFrames with one ``vector`` array per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRIX_SCHEMA = "row_no BIGINT, vector ARRAY<DOUBLE>"


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=float).reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def elementwise(template: str, width: int) -> Column:
    """Build an array of ``width`` SQL expressions, replacing ``{i}`` with each element's index.

    Unlike a higher-order function, this supports codegen and allows aggregates as elements.
    """
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(width))})")


def vector_sum(vector_col: str) -> Column:
    """Sum arrays of doubles element-wise across rows. Best for few rows with long arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector_col))))


def inner_product(left: str, right: str, width: int) -> Column:
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(width))
    )


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Right-multiply each vector in ``vector_col`` by a small local matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(lists_to_matrix(vectors) @ matrix)

    return F.arrow_udf(multiply, "array<double>")(vector_col)


def gram_matrix(df: DataFrame, vector_col: Column | str, width: int) -> np.ndarray:
    """Sum each vector's outer product with itself, using one partial sum per partition."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = lists_to_matrix(batch[0])
            total += matrix.T @ matrix
        yield matrix_to_record_batch(total)

    vectors = df.select(vector_col).toDF("vector")
    return sum_matrices(vectors.mapInArrow(partial_sum, MATRIX_SCHEMA), width, width)


def matrix_to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert a small matrix to a record batch with the schema :func:`sum_matrices` expects."""
    return pa.record_batch(
        {"row_no": np.arange(len(matrix)), "vector": matrix_to_lists(matrix)}
    )


def sum_matrices(df: DataFrame, height: int, width: int) -> np.ndarray:
    """Sum any number of small matrices, given as rows of ``row_no`` and ``vector``."""
    total = np.zeros((height, width))
    for row_no, vector in df.groupBy("row_no").agg(vector_sum("vector")).collect():
        total[row_no] = vector
    return total
