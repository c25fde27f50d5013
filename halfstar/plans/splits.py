"""Jobs that sample and split the ratings and audit split balance."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_FIELDS
from halfstar.operators.deliveries import get_valid_events
from halfstar.operators.joins import flag_existing_keys
from halfstar.operators.sampling import mark_stratified_sample
from halfstar.operators.splits import (
    TEST_SAMPLE_SPEC,
    audit_split,
    dev_holdout_split,
    filter_split,
    random_split,
)
from halfstar.plans.common import load_split_ratings, get_or_create_splits, stored_table
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% stratified sample with an exact size per rating quartile."""
    flagged = mark_stratified_sample(
        read_valid_ratings(spark, data_dir), TEST_SAMPLE_SPEC
    )
    return flagged.where("candidate").drop("candidate")


def split_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a stratified 10% holdout set whose users and movies all appear in the dev set.

    Writes ``dev`` and ``holdout``.
    """
    output = resolve_output_folder(spark, output_dir, "split_holdout", data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    return get_or_create_splits(
        output, ["dev", "holdout"], lambda: dev_holdout_split(ratings)
    )


def split_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split off the holdout set, then a 20% test set from the remaining ratings.

    Writes ``train``, ``test`` and ``holdout``. The modelling jobs accept this job's output folder
    as their ``split_dir``.
    """
    return load_split_ratings(
        spark, data_dir, resolve_output_folder(spark, output_dir).path
    )


def approx_stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the ratings roughly 80/20 by hash, avoiding the scans needed for exact stratification.

    Writes ``train`` and ``test``.
    """
    output = resolve_output_folder(
        spark, output_dir, "approx_stratified_split", data_dir
    )
    ratings = read_valid_ratings(spark, data_dir)
    return get_or_create_splits(
        output, ["train", "test"], lambda: random_split(ratings)
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balance of the train, test and holdout splits and their key coverage in train."""
    return audit_split(load_split_ratings(spark, data_dir))


def repair_feed_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a test set from feed events, assigning those with an unseen user or movie to train.

    Writes ``events`` (with each event's split), ``test`` and ``train`` (including the history).
    """
    output = resolve_output_folder(spark, output_dir, "repair_feed_holdout", data_dir)
    history = read_valid_ratings(spark, data_dir)

    def assign_event_splits() -> DataFrame:
        feed = get_valid_events(read_table(spark, data_dir, "rating_feed")).drop(
            "received_ts"
        )
        flagged = flag_existing_keys(
            feed, history, known_user="user_id", known_movie="movie_id"
        )
        return flagged.selectExpr(
            "*", "IF(known_user AND known_movie, 'test', 'train') AS split"
        )

    events = stored_table(output, "events", assign_event_splits)
    test, cold_start = (
        filter_split(events, name).select(*RATING_FIELDS) for name in ("test", "train")
    )
    output.write_all({"test": test, "train": history.unionByName(cold_start)})
    return events
