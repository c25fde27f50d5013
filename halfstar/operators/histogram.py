"""Histograms whose bins are centred on multiples of their width.

Bins include their upper edge, and the first bin also includes its lower edge. Every bin up to the
last non-empty one is returned, with ``bin``, ``lower_edge``, ``upper_edge`` and a count. Nulls are
ignored. The input is scanned twice: once for its range and once for the counts.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.session import create_local_df

DEFAULT_BINS = 30

# How far above an edge, in bin widths, a value is still treated as on the edge. Computed values
# such as means need a larger tolerance than values that were entered as decimals.
COMPUTED_EDGE_TOLERANCE = 1e-8
DECIMAL_EDGE_TOLERANCE = 1e-12


def histogram_by_width(
    df: DataFrame, column: str, width: float, count_column: str = "n"
) -> DataFrame:
    """Count the values in bins of a given width, with edges that are exact decimals."""
    if width <= 0:
        raise ValueError(f"the bin width must be positive, not {width}")
    values_df, low, _ = _get_values_and_range(df, F.col(column))
    if low is None:
        return _build_histogram_table(values_df, [], count_column)
    step = Fraction(str(width))
    origin = (
        math.floor(Fraction(str(low)) / step - Fraction(1, 2)) + Fraction(1, 2)
    ) * step
    return _build_histogram_table(
        values_df,
        _count_bins(values_df, origin, step, DECIMAL_EDGE_TOLERANCE),
        count_column,
    )


def histogram(
    df: DataFrame,
    column: str,
    count_column: str = "n",
    bins: int = DEFAULT_BINS,
    *,
    log: bool = False,
) -> DataFrame:
    """Count the values in approximately ``bins`` equal-width bins that span their range.

    With ``log``, the bins have equal width on a log10 scale and non-positive values are ignored.
    If all values are equal, the result is a single bin with both edges at that value.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    values_df, low, high = _get_values_and_range(
        df, F.log10(column) if log else F.col(column)
    )
    if low is None:
        bin_rows = []
    elif math.isclose(low, high, rel_tol=1e-14):
        bin_rows = [(0, low, high, values_df.count())]
    else:
        step = (high - low) / (bins - 1)
        origin = (math.floor(low / step - 0.5 + DECIMAL_EDGE_TOLERANCE) + 0.5) * step
        bin_rows = _count_bins(values_df, origin, step, COMPUTED_EDGE_TOLERANCE)
    if log:
        bin_rows = [(i, 10**lower, 10**upper, n) for i, lower, upper, n in bin_rows]
    return _build_histogram_table(values_df, bin_rows, count_column)


def _get_values_and_range(
    df: DataFrame, value: Column
) -> tuple[DataFrame, float | None, float | None]:
    values_df = df.select(value.cast("double").alias("value")).dropna()
    return values_df, *values_df.agg(F.min("value"), F.max("value")).first()


def _count_bins(
    values_df: DataFrame,
    origin: float | Fraction,
    step: float | Fraction,
    tolerance: float,
) -> list[tuple[int, float, float, int]]:
    position = (F.col("value") - float(origin)) / float(step)
    bin_index = F.greatest(F.ceil(position - tolerance) - 1, F.lit(0))
    counts = dict(values_df.groupBy(bin_index).count().collect())
    return [
        (i, float(origin + i * step), float(origin + (i + 1) * step), counts.get(i, 0))
        for i in range(max(counts) + 1)
    ]


def _build_histogram_table(
    values_df: DataFrame, bins: list[tuple], count_column: str
) -> DataFrame:
    schema = f"bin INT, lower_edge DOUBLE, upper_edge DOUBLE, {count_column} BIGINT"
    return create_local_df(values_df.sparkSession, bins, schema)
