"""Deterministic sampling of ratings, independent of input order and partitioning."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_FIELDS, RATING_STEPS, user_movie_hash_sql
from halfstar.operators.copies import number_duplicates
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import PositionedValue, SortedValues
from halfstar.session import observe_metrics
from halfstar.sources.workspace import materialize, materialize_with_metrics

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Sort order for rows with the same digest. The ids only matter on a hash collision.
TIE_BREAK_COLUMNS = ("ts", "rating", "user_id", "movie_id")

# Digests are hex strings. This many leading digits are stored as a numeric prefix, which is
# enough to resolve nearly all comparisons.
STORED_DIGITS = 15

# The head partition covers the lowest digests, up to this multiple of the sampling fraction.
# It nearly always contains every sampled row.
HEAD_PARTITION_MARGIN = Fraction(11, 10)

# The search for a stratum's cutoff (its last sampled row) starts within this many standard errors
# of the value expected for uniform digests. A heavily duplicated user-movie pair can push the
# cutoff outside that window, in which case the window is widened.
WINDOW_STANDARD_ERRORS = 4
WINDOW_GROWTH_FACTOR = 16

DUPLICATES_PER_TASK = 5_000_000

# A group of n rows is imbalanced if its sample size is off by more than this times sqrt(n).
IMBALANCE_THRESHOLD = 3


@dataclass(frozen=True)
class SampleSpec:
    """An exact sampling fraction and the seed used to select rows."""

    share: Fraction
    seed: int

    def __post_init__(self) -> None:
        # Convert via str so that the float 0.07 becomes exactly 7/100.
        object.__setattr__(self, "share", Fraction(str(self.share)))
        if not 0 < self.share <= 1 or self.seed < 0:
            raise ValueError(
                f"{self} needs a share in (0, 1] and a seed that is not negative"
            )

    @property
    def column(self) -> str:
        """The column where :func:`build_sampling_frame` stores head partition digest prefixes."""
        return f"start_{self.seed}_{self.share.numerator}_{self.share.denominator}"

    @property
    def zone(self) -> str:
        """The partition column that is true for rows outside the head partition."""
        return self.column.replace("start", "behind")

    @property
    def front_end(self) -> int:
        """The inclusive upper bound on digest prefixes in the head partition."""
        return (
            math.ceil(min(self.share * HEAD_PARTITION_MARGIN, 1) * 16**STORED_DIGITS)
            - 1
        )

    def starts_up_to(self, upper_bounds: Iterable[int]) -> tuple[Column, Column]:
        """Return a partition filter and prefix expression covering prefixes up to ``upper_bounds``.

        The head partition is nearly always enough. Otherwise the remaining rows are rehashed.
        """
        if max(upper_bounds) <= self.front_end:
            return ~F.col(self.zone), F.col(self.column)
        return F.lit(True), F.coalesce(
            self.column, _digest_prefix(F.expr(user_movie_hash_sql(self.seed)))
        )

    def window(self, n_rows: int, n_std_errors: float) -> tuple[int, int]:
        """Return the inclusive prefix range within ``n_std_errors`` of the expected cutoff."""
        margin = n_std_errors * (
            math.sqrt(self.share * (1 - self.share) / n_rows) + 1 / n_rows
        )
        low = max(self.share - margin, 0)
        high = min(self.share + margin, 1)
        return math.floor(low * 16**STORED_DIGITS), math.floor(high * 16**STORED_DIGITS)


@dataclass(frozen=True)
class CumulativeCounts:
    """Counts of ratings ``<`` and ``<=`` each step of the rating scale, followed by the total.

    Unlike a group-by, these counts can be collected as metrics while the ratings are written, and
    they are nearly always enough to compute exact quartiles.
    """

    counts: Sequence[int]

    @staticmethod
    def aggregate(where: str = "true") -> str:
        """Build the SQL expression that computes the counts over rows matching ``where``."""
        predicates = [
            f"rating {op} {step}D" for step in RATING_STEPS for op in ("<", "<=")
        ]
        return f"array({', '.join(f'count_if({where} AND {pred})' for pred in [*predicates, 'true'])})"

    @property
    def size(self) -> int:
        return self.counts[-1]

    def __sub__(self, other: Self) -> Self:
        return type(self)(
            [left - right for left, right in zip(self.counts, other.counts)]
        )

    def quantile(self, share: float) -> tuple[float, int] | None:
        """Like :meth:`SortedValues.quantile`, but return None if an off-scale rating is needed."""
        position = 1 + share * (self.size - 1)
        low_idx, high_idx = (
            bisect_left(self.counts, fn(position)) for fn in (math.floor, math.ceil)
        )
        if low_idx % 2 == 0 or high_idx % 2 == 0:
            return None
        low = RATING_STEPS[low_idx // 2]
        high = RATING_STEPS[high_idx // 2]
        return low + (position % 1) * (high - low), self.counts[low_idx]


@dataclass(frozen=True)
class SamplingFrame:
    """Materialized ratings with their sampling columns and cumulative counts."""

    rows: DataFrame
    tally: CumulativeCounts

    def marked(self, spec: SampleSpec) -> DataFrame:
        """Add ``stratum`` and ``candidate`` as described in :func:`mark_stratified_sample`.

        To avoid shuffling the ratings, this scans the head partition for each stratum's cutoff
        and then compares every row against it.
        """
        bounds, sizes = self._strata()
        stratum_sql = " + ".join(
            ["1", *(f"int(rating > {bound!r}D)" for bound in bounds)]
        )
        stratified = self.rows.withColumn("stratum", F.expr(stratum_sql))
        if not sizes:
            return stratified.withColumn("candidate", F.lit(False))
        cutoffs, n_std_errors = {}, WINDOW_STANDARD_ERRORS
        while pending := {
            stratum: size for stratum, size in sizes.items() if stratum not in cutoffs
        }:
            cutoffs |= _find_cutoffs_in_window(stratified, pending, spec, n_std_errors)
            n_std_errors *= WINDOW_GROWTH_FACTOR
        return _mark_up_to_cutoffs(stratified, cutoffs, spec)

    def _strata(self) -> tuple[list[float], dict[int, int]]:
        """Return the stratum boundaries and the size of each non-empty stratum."""
        if self.tally.size == 0:
            return [], {}
        quartiles = [self.tally.quantile(share) for share in QUARTILES]
        if None in quartiles:
            quartiles = map(
                SortedValues.of(self.rows.select("rating")).quantile, QUARTILES
            )
        inner_quartiles = sorted(dict(quartiles).items())[1:-1]
        offsets = [0, *(count for _, count in inner_quartiles), self.tally.size]
        sizes = {
            stratum: end - start
            for stratum, (start, end) in enumerate(pairwise(offsets), 1)
        }
        return [bound for bound, _ in inner_quartiles], {
            stratum: size for stratum, size in sizes.items() if size
        }


def build_sampling_frame(ratings: DataFrame, *specs: SampleSpec) -> SamplingFrame:
    """Materialize the rating fields with each spec's digest prefix and collect cumulative counts.

    Each spec's head partition is written to separate files, so reads of the sample can prune
    the other partitions.
    """

    def get_head_prefix(spec: SampleSpec) -> Column:
        hex_prefix = F.substring(spec.column, 1, STORED_DIGITS)
        return F.when(
            hex_prefix <= f"{spec.front_end:0{STORED_DIGITS}x}",
            _digest_prefix(hex_prefix),
        )

    digests = {spec.column: F.expr(user_movie_hash_sql(spec.seed)) for spec in specs}
    prefixes = {spec.column: get_head_prefix(spec) for spec in specs}
    partition_cols = {spec.zone: F.isnull(spec.column) for spec in specs}
    projected = ratings.select(*RATING_FIELDS)
    hashed = (
        projected.withColumns(digests).withColumns(prefixes).withColumns(partition_cols)
    )
    materialized, metrics = materialize_with_metrics(
        hashed, *partition_cols, counts=CumulativeCounts.aggregate()
    )
    return SamplingFrame(materialized, CumulativeCounts(**metrics))


def mark_stratified_sample(ratings: DataFrame, spec: SampleSpec) -> DataFrame:
    """Return the four fields of valid ratings, with their ``stratum`` and a ``candidate`` flag.

    Strata are bounded by the distinct rating quartiles. In a stratum of n rows, exactly the first
    ceil(share * n) are candidates, ordered by seeded digest, then timestamp, then rating.
    """
    marked = build_sampling_frame(ratings, spec).marked(spec)
    return marked.select(*RATING_FIELDS, "stratum", "candidate")


def mark_random_sample(ratings: DataFrame, spec: SampleSpec) -> DataFrame:
    """Flag approximately ``spec.share`` of the rows as ``candidate`` by hashing their fields.

    Duplicate rows have the same hash, so heavy duplication can skew the sampled fraction of a
    movie, a rating value or the whole table. If that is detected, only the rows of imbalanced
    movies are shuffled to number their duplicates and resample. All rows are shuffled only if
    an imbalance remains.
    """
    marked = _sample_by_hash(ratings.withColumn("copy_no", F.lit(0)), spec)
    imbalanced = _find_imbalanced_groups(marked, spec)
    if imbalanced.isEmpty():
        return marked
    flagged = lookup(marked, imbalanced.dropna(), "movie_id")
    numbered = number_duplicates(flagged.where("is_upset").select(*ratings.columns))
    marked = (
        flagged.where("is_upset IS NULL")
        .drop("is_upset")
        .union(_sample_by_hash(numbered, spec))
    )
    if _find_imbalanced_groups(marked, spec).isEmpty():
        return marked
    return _sample_by_hash(number_duplicates(ratings), spec)


def _sample_by_hash(numbered: DataFrame, spec: SampleSpec) -> DataFrame:
    """Flag candidates by hash bucket, offsetting each ``copy_no`` by the sampling fraction."""
    n_buckets = spec.share.denominator
    n_sampled = spec.share.numerator
    bucket = F.pmod(F.xxhash64(F.lit(spec.seed), *RATING_FIELDS), F.lit(n_buckets))
    is_sampled = (bucket + F.col("copy_no") * n_sampled) % n_buckets < n_sampled
    return numbered.withColumn("candidate", is_sampled).drop("copy_no")


def _find_imbalanced_groups(marked: DataFrame, spec: SampleSpec) -> DataFrame:
    """Return one row per imbalanced group; ``movie_id`` is null at the rating and table levels."""
    deviation = F.abs(F.count_if("candidate") - float(spec.share) * F.count("*"))
    is_imbalanced = (deviation > IMBALANCE_THRESHOLD * F.sqrt(F.count("*"))).alias(
        "is_upset"
    )
    groups = marked.groupingSets([["movie_id"], ["rating"], []], "movie_id", "rating")
    return materialize(groups.agg(is_imbalanced).where("is_upset").drop("rating"))


def _find_cutoffs_in_window(
    stratified: DataFrame,
    sizes: Mapping[int, int],
    spec: SampleSpec,
    n_std_errors: float,
) -> dict[int, PositionedValue]:
    """Find each stratum's cutoff row in one scan, omitting any outside their search window."""
    windows = {
        stratum: spec.window(size, n_std_errors) for stratum, size in sizes.items()
    }
    low, high = (
        _constant_for_stratum(
            {stratum: f"{bounds[i]}L" for stratum, bounds in windows.items()}
        )
        for i in (0, 1)
    )
    partition_filter, prefix = spec.starts_up_to(end for _, end in windows.values())

    def count_per_stratum(condition: Column, name: str) -> Column:
        counts = (
            F.count_if(condition & (F.col("stratum") == stratum)) for stratum in sizes
        )
        return F.array(*counts).alias(name)

    metrics = count_per_stratum(prefix < low, "before"), count_per_stratum(
        prefix >= low, "inside"
    )
    observed, get_metrics = observe_metrics(
        stratified.where(partition_filter & (prefix <= high)), *metrics
    )
    hashed = observed.where(prefix >= low).withColumn(
        "digest", F.expr(user_movie_hash_sql(spec.seed))
    )
    sort_cols = dict.fromkeys(
        ["stratum", "digest", *TIE_BREAK_COLUMNS, *stratified.columns]
    )
    window_rows = (
        materialize(hashed).groupBy(*sort_cols).agg(F.count("*").alias("copies"))
    )
    sorted_rows = SortedValues(window_rows)
    counts = get_metrics()

    cutoffs, offset = {}, 0
    for (stratum, size), n_before, n_inside in zip(
        sizes.items(), counts["before"], counts["inside"]
    ):
        if 0 < (position := math.ceil(spec.share * size) - n_before) <= n_inside:
            cutoffs[stratum] = sorted_rows.at(offset + position)
        offset += n_inside
    return cutoffs


def _mark_up_to_cutoffs(
    stratified: DataFrame, cutoffs: Mapping[int, PositionedValue], spec: SampleSpec
) -> DataFrame:
    """Flag rows up to each stratum's cutoff, comparing the full sort key only on prefix ties."""
    dtypes = dict(stratified.dtypes) | {"digest": "string"}

    def to_sql_literals(cutoff: PositionedValue, columns: Iterable[str]) -> list[str]:
        literals = {
            name: "NULL" if cutoff.value[name] is None else f"'{cutoff.value[name]}'"
            for name in columns
        }
        return [
            f"CAST({literal} AS {dtypes[name]}) AS {name}"
            for name, literal in literals.items()
        ]

    cutoff_prefixes = {
        stratum: int(cutoff.value.digest[:STORED_DIGITS], 16)
        for stratum, cutoff in cutoffs.items()
    }
    partition_filter, prefix = spec.starts_up_to(cutoff_prefixes.values())
    cutoff_prefix = _constant_for_stratum(
        {stratum: f"{value}L" for stratum, value in cutoff_prefixes.items()}
    )
    sort_key = F.struct(
        F.expr(user_movie_hash_sql(spec.seed)).alias("digest"), *TIE_BREAK_COLUMNS
    )
    cutoff_keys = {
        stratum: ", ".join(to_sql_literals(cutoff, ["digest", *TIE_BREAK_COLUMNS]))
        for stratum, cutoff in cutoffs.items()
    }
    cutoff_key = _constant_for_stratum(
        {stratum: f"struct({fields})" for stratum, fields in cutoff_keys.items()}
    )
    is_prefix_tie = prefix == cutoff_prefix
    is_sampled = F.when(is_prefix_tie, sort_key <= cutoff_key).otherwise(
        prefix < cutoff_prefix
    )
    marked = stratified.withColumn("candidate", partition_filter & is_sampled)

    # If a cutoff splits a group of duplicates, regenerate them from their count to flag only some.
    if not (
        split_cutoffs := {
            stratum: cutoff
            for stratum, cutoff in cutoffs.items()
            if cutoff.copy_no < cutoff.copies
        }
    ):
        return marked
    is_cutoff_duplicate = F.when(
        is_prefix_tie & F.col("stratum").isin(*split_cutoffs), sort_key == cutoff_key
    ).otherwise(False)
    marked = marked.where(~is_cutoff_duplicate)
    for cutoff in split_cutoffs.values():
        duplicates = stratified.sparkSession.range(
            0, cutoff.copies, 1, math.ceil(cutoff.copies / DUPLICATES_PER_TASK)
        )
        marked = marked.union(
            duplicates.selectExpr(
                *to_sql_literals(cutoff, stratified.columns), f"id < {cutoff.copy_no}"
            )
        )
    return marked


def _digest_prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, STORED_DIGITS), 16, 10).cast("bigint")


def _constant_for_stratum(constants: Mapping[int, str]) -> Column:
    """Look up the SQL constant for each row's stratum, or null if there is none."""
    # An array lookup generates less code than a CASE, and the code is the same for every sample.
    elements_sql = ", ".join(
        constants.get(stratum, "NULL") for stratum in range(len(QUARTILES))
    )
    return F.expr(f"get(array({elements_sql}), stratum)")
