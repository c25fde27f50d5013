"""Split valid ratings into train, test and holdout sets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_FIELDS
from halfstar.functions.weeks import review_week
from halfstar.operators.joins import LookupTable, lookup_all
from halfstar.operators.ordering import SortedValues
from halfstar.operators.profile import rating_means
from halfstar.operators.sampling import (
    SampleSpec,
    SamplingFrame,
    CumulativeCounts,
    mark_random_sample,
    mark_stratified_sample,
    build_sampling_frame,
)
from halfstar.sources.workspace import materialize, materialize_with_metrics

# The study samples the holdout set from all ratings, then the test set from the remainder.
HOLDOUT_SAMPLE_SPEC = SampleSpec(Fraction(1, 10), seed=1)
TEST_SAMPLE_SPEC = SampleSpec(Fraction(1, 5), seed=2024)

SPLIT_NAMES = ("train", "test", "holdout")

TIMESTAMP_OUTLIER_QUANTILE = Fraction(99, 100)
YEAR_SECONDS = 365 * 86_400


def mark_held_out(marked: DataFrame) -> DataFrame:
    """Add ``held_out``: true for a candidate whose user and movie each have a non-candidate row.

    Rejected candidates do not count as non-candidate rows when checking other candidates.
    """
    non_candidates = marked.where("NOT candidate").selectExpr("*", "false AS held_out")
    return non_candidates.unionByName(
        materialize(_validate_candidates(marked), "held_out")
    )


def stratified_split(
    ratings: DataFrame, spec: SampleSpec, train_label: str, eval_label: str
) -> DataFrame:
    """Set ``split`` to ``train_label`` or ``eval_label`` using an exact stratified sample.

    ``returned`` flags sampled rows reassigned to ``train_label`` to avoid a cold-start user or
    movie.
    """
    split_cols = {
        "split": F.when(F.col("held_out"), eval_label).otherwise(train_label),
        "returned": F.expr("candidate AND NOT held_out"),
    }
    assigned = mark_held_out(mark_stratified_sample(ratings, spec).drop("stratum"))
    return assigned.withColumns(split_cols).drop("candidate", "held_out")


def dev_holdout_split(
    ratings: DataFrame, spec: SampleSpec = HOLDOUT_SAMPLE_SPEC
) -> DataFrame:
    """Split ratings into 'dev' and 'holdout'."""
    return stratified_split(ratings, spec, "dev", "holdout")


def train_test_split(dev: DataFrame, spec: SampleSpec = TEST_SAMPLE_SPEC) -> DataFrame:
    """Split development ratings into 'train' and 'test'."""
    return stratified_split(dev, spec, "train", "test")


def nested_split(
    ratings: DataFrame,
    holdout_spec: SampleSpec = HOLDOUT_SAMPLE_SPEC,
    test_spec: SampleSpec = TEST_SAMPLE_SPEC,
) -> DataFrame:
    """Set ``split`` to 'train', 'test' or 'holdout'. Materialize the result before reusing it.

    No separate counting pass is needed. Counts are collected while the hashed ratings and the
    holdout set are written, and their difference gives the strata for the test sample.
    """
    frame = build_sampling_frame(ratings, holdout_spec, test_spec)
    test_cols = [*RATING_FIELDS, test_spec.column, test_spec.zone]
    holdout_marked = frame.marked(holdout_spec).select(*test_cols, "candidate")
    candidates, holdout_metrics = materialize_with_metrics(
        _validate_candidates(holdout_marked),
        "held_out",
        counts=CumulativeCounts.aggregate(where="held_out"),
    )
    dev = holdout_marked.where("NOT candidate").union(
        candidates.where("NOT held_out").drop("held_out")
    )
    test_marked = SamplingFrame(
        dev.drop("candidate"), frame.tally - CumulativeCounts(**holdout_metrics)
    ).marked(test_spec)
    rows_by_label = {
        "'train'": test_marked.where("NOT candidate"),
        "IF(held_out, 'test', 'train')": _validate_candidates(test_marked),
        "'holdout'": candidates.where("held_out"),
    }
    splits = (
        rows.selectExpr(*RATING_FIELDS, f"{label_sql} AS split")
        for label_sql, rows in rows_by_label.items()
    )
    return reduce(DataFrame.union, splits)


def random_split(ratings: DataFrame, spec: SampleSpec = TEST_SAMPLE_SPEC) -> DataFrame:
    """Split ratings into 'train' and 'test' by hash. The ``candidate`` fraction is approximate."""
    assigned = mark_held_out(mark_random_sample(ratings, spec))
    return assigned.selectExpr(
        "* EXCEPT (held_out)", "IF(held_out, 'test', 'train') AS split"
    )


def split_by_time(
    ratings: DataFrame, test_share: float
) -> tuple[DataFrame, int | None]:
    """Label as 'test' the latest whole review weeks holding at most ``test_share`` of the ratings.

    Also returns the last 'train' week. Ratings more than a year past the
    ``TIMESTAMP_OUTLIER_QUANTILE`` week are dropped as clock errors, so they are not mistaken for
    the latest data.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {test_share}")
    week = F.coalesce(review_week("ts"), "ts")
    counts = materialize(
        ratings.groupBy(week.alias("week")).agg(F.count("*").alias("copies"))
    )

    def get_quantile_week(weeks: SortedValues, quantile: Fraction) -> int | None:
        return (
            weeks.at(math.ceil(quantile * weeks.size)).value.week
            if weeks.size
            else None
        )

    max_valid_week = min(
        (get_quantile_week(SortedValues(counts), TIMESTAMP_OUTLIER_QUANTILE) or 0)
        + YEAR_SECONDS,
        2**63 - 1,
    )
    valid_weeks = SortedValues(counts.where(F.col("week") <= max_valid_week))
    last_train_week = get_quantile_week(valid_weeks, 1 - Fraction(str(test_share)))
    label = F.when(week > last_train_week, "test").otherwise("train")
    return (
        ratings.where(week <= max_valid_week).withColumn("split", label),
        last_train_week,
    )


def audit_split(labelled: DataFrame) -> DataFrame:
    """Return the size, mean rating and key coverage in 'train' for each set of a nested split.

    Pivoting each key's row counts by split shows whether it appears in 'train' without a join.
    """

    def compute_coverage(*keys: Column | str, **metrics: str) -> DataFrame:
        per_key = labelled.groupBy(*keys).agg(
            *(F.count_if(F.col("split") == name).alias(name) for name in SPLIT_NAMES)
        )
        unpivoted = per_key.withColumn("in_train", F.col("train") > 0).unpivot(
            "in_train", SPLIT_NAMES, "split", "n"
        )
        by_split = unpivoted.where("n > 0").groupBy("split")
        return by_split.agg(*(F.expr(sql).alias(name) for name, sql in metrics.items()))

    distinct_sql = "count(*)"
    unseen_sql = "sum(IF(in_train, 0, n))"
    summaries = [
        rating_means(labelled, "split"),
        compute_coverage("user_id", n_users=distinct_sql, n_unseen_user=unseen_sql),
        compute_coverage("movie_id", n_movies=distinct_sql, n_unseen_movie=unseen_sql),
        compute_coverage(review_week("ts"), n_unseen_week=unseen_sql),
        compute_coverage(
            "user_id", "movie_id", n_pair_in_train="sum(IF(in_train, n, 0))"
        ),
    ]
    return reduce(lambda left, right: left.join(right, "split"), summaries).select(
        *("split", "n_ratings", "n_users", "n_movies", "mean_rating"),
        *("n_unseen_user", "n_unseen_movie", "n_unseen_week", "n_pair_in_train"),
    )


def filter_split(labelled: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows whose ``split`` is one of ``split_names``."""
    return labelled.where(F.col("split").isin(*split_names))


def _validate_candidates(marked: DataFrame) -> DataFrame:
    """Return the candidate rows with a ``held_out`` flag.

    A single scan finds the few cold-start users and movies, which appear only in candidate rows.
    Only the candidates are joined against them.
    """
    keys = ("user_id", "movie_id")
    flag_cols = [f"_only_drawn_{key}" for key in keys]
    by_id = marked.groupingSets([[key] for key in keys], *keys)
    cold_start_ids = materialize(
        by_id.agg(F.bool_and("candidate").alias("flag")).where("flag")
    )
    lookup_tables = [
        LookupTable(
            cold_start_ids.select(key, F.col("flag").alias(flag_col)).dropna(), key
        )
        for key, flag_col in zip(keys, flag_cols)
    ]
    candidates = lookup_all(marked.where("candidate"), lookup_tables)
    return candidates.withColumn("held_out", F.isnull(F.coalesce(*flag_cols))).drop(
        *flag_cols
    )
