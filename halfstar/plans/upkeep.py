"""Maintenance jobs for the stored ratings and model: integrity checks, merges and retraining."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_FIELDS, is_valid_rating
from halfstar.models.bias import Shrinkage, fit_effects
from halfstar.models.evaluation import rmse
from halfstar.models.registry import ModelRegistry
from halfstar.operators.core import mark_k_core
from halfstar.operators.deliveries import (
    USER_MOVIE_KEYS,
    deduplicate_events,
    get_latest_ratings,
    get_rating_upserts,
    get_valid_events,
    classify_events,
)
from halfstar.operators.features import with_model_keys
from halfstar.operators.integrity import content_digest, count_violations
from halfstar.operators.joins import (
    LookupTable,
    lookup_all,
    anti_join_on_shared_columns,
)
from halfstar.operators.ordering import with_position
from halfstar.operators.profile import MIN_RATING_COUNTS, rating_means
from halfstar.plans.common import (
    load_bucketed_ratings,
    get_or_create_splits,
    stored_table,
)
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.files import compute_input_fingerprint
from halfstar.sources.folder import OutputFolder
from halfstar.sources.incremental import AppendTable, UpsertTable
from halfstar.sources.manifest import N_BUCKETS
from halfstar.sources.tables import (
    RATING_SCHEMA,
    read_table,
    read_valid_ratings,
    get_table_path,
)
from halfstar.sources.workspace import materialize, resolve_output_folder, scratch_scope

LATEST_RATINGS_SCHEMA = f"{RATING_SCHEMA}, outcome STRING, delivery_no INT"
BACKFILL_DELIVERIES = 10

TRIAL_FRACTION = Fraction(1, 5)
TRIAL_SCHEMA = """
    model STRING, version STRING, n_fitted BIGINT, mu DOUBLE, n_trial BIGINT, n_unseen BIGINT,
    rmse DOUBLE"""


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings, unknown and unrated movies, duplicates and shared titles."""
    return count_violations(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_user: int = MIN_RATING_COUNTS["user"],
    per_movie: int = MIN_RATING_COUNTS["movie"],
) -> DataFrame:
    """Flag the k-core: the largest subset of valid ratings that meets the user and movie minimums.

    Ratings are counted within the subset, so dropping a sparse movie can push its users below the
    threshold, and removals can cascade. Writes ``core``, and the remaining ratings as ``fringe``.
    """
    output = resolve_output_folder(
        spark, output_dir, "dense_rating_core", data_dir, per_user, per_movie
    )

    def build_splits() -> DataFrame:
        min_counts = {"user_id": per_user, "movie_id": per_movie}
        flagged = mark_k_core(read_valid_ratings(spark, data_dir), min_counts)
        return flagged.selectExpr(
            *RATING_FIELDS, "IF(in_core, 'core', 'fringe') AS split"
        )

    splits = get_or_create_splits(output, ["core", "fringe"], build_splits)
    return splits.selectExpr(*RATING_FIELDS, "split = 'core' AS in_core")


def bucket_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the valid ratings by movie and return them with movie details and mean ratings.

    Writes ``ratings_by_movie``. Joins on ``movie_id``, like the two here, then avoid shuffling the
    ratings regardless of catalogue size. The fitting jobs accept this job's output directory as
    their ``buckets_dir``.
    """
    ratings = load_bucketed_ratings(spark, data_dir, output_dir)
    lookup_tables = read_table(spark, data_dir, "movies"), materialize(
        rating_means(ratings, "movie_id")
    )
    enriched = lookup_all(
        ratings, [LookupTable(table, "movie_id") for table in lookup_tables]
    )
    return enriched.select(
        *RATING_FIELDS, "title", "genres", "n_ratings", "mean_rating"
    )


def classify_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid feed event by what it adds to the rating history, before merging."""
    events = get_valid_events(read_table(spark, data_dir, "rating_feed")).drop(
        "received_ts"
    )
    return classify_events(materialize(events), read_valid_ratings(spark, data_dir))


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed events that do not duplicate a stored row, and return the full table.

    The ``ratings`` table is bootstrapped from the history. Each delivery adds one batch, and
    replaying a delivery is a no-op. ``origin`` labels each row as 'history' or 'feed'.
    """
    output = resolve_output_folder(spark, output_dir, "append_new_ratings")
    table = AppendTable(output / "ratings", f"{RATING_SCHEMA}, origin STRING")
    table.write(
        0, read_table(spark, data_dir, "ratings").withColumn("origin", F.lit("history"))
    )
    events = deduplicate_events(read_table(spark, data_dir, "rating_feed")).select(
        *RATING_FIELDS
    )
    _upsert_batch(
        table,
        anti_join_on_shared_columns(events, table.read()).withColumn(
            "origin", F.lit("feed")
        ),
    )
    return table.read()


def upsert_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Upsert feed events into a table of the latest rating per user and movie.

    The ``current_ratings`` table is bootstrapped from the history. A merge writes only inserted and
    updated rows and commits atomically, so an interrupted merge leaves the table unchanged.
    ``outcome`` records whether each row was kept, inserted or updated.
    """
    output = resolve_output_folder(spark, output_dir, "upsert_latest_ratings")
    table = _bootstrap_from_history(output, data_dir, n_buckets)
    events = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    _upsert_batch(table, _compute_changes(table, events))
    return table.read().drop("delivery_no")


def backfill_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = BACKFILL_DELIVERIES,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Backfill events in equal ``received_ts`` intervals, committing one batch per interval.

    An interruption loses at most one batch, and a rerun resumes from the last commit.
    ``delivery_no`` is the batch that wrote a user-movie pair's current rating (0 for the history),
    and ``outcome`` is the merge action taken in that batch.
    """
    feed_fingerprint = compute_input_fingerprint(
        spark, get_table_path(data_dir, "rating_feed")
    )
    output = resolve_output_folder(
        spark, output_dir, "backfill_latest_ratings", feed_fingerprint, n_deliveries
    )
    table = _bootstrap_from_history(output, data_dir, n_buckets)
    events = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    min_ts, max_ts = events.agg(F.min("received_ts"), F.max("received_ts")).first()
    if min_ts is None:
        return table.read()
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    for batch_id in range(table.next_batch(), n_deliveries + 1):
        batch_filter = f"received_ts >= {bounds[batch_id - 1]} AND received_ts < {bounds[batch_id]}"
        with scratch_scope(spark):
            table.write(batch_id, _compute_changes(table, events.where(batch_filter)))
    return table.read()


def read_latest_ratings(
    spark: SparkSession, output_dir: str, version: int = -1
) -> DataFrame:
    """Read ``current_ratings`` at its latest version or as of an earlier, zero-based ``version``.

    Long runs retain only the last few versions.
    """
    folder = OutputFolder(spark, output_dir) / "current_ratings"
    return UpsertTable(
        folder,
        LATEST_RATINGS_SCHEMA,
        USER_MOVIE_KEYS,
        version=None if version < 0 else version,
    ).read()


def read_rating_changes(
    spark: SparkSession, output_dir: str, since: int = 0
) -> DataFrame:
    """Return the user-movie pairs whose current rating changed after table version ``since``.

    Each row has the old and new rating and timestamp, so consumers can update their aggregates
    without rescanning the table. Old values are null for inserted pairs, and new values are null
    for pairs deleted by a restore.
    """
    table = UpsertTable(
        OutputFolder(spark, output_dir) / "current_ratings",
        LATEST_RATINGS_SCHEMA,
        USER_MOVIE_KEYS,
    )
    exprs = (
        f"{side}.{field} AS {side}_{field}"
        for side in ("old", "new")
        for field in ("rating", "ts")
    )
    changes = table.changes_since(since).selectExpr(*USER_MOVIE_KEYS, *exprs)
    return changes.where("NOT (old_rating <=> new_rating AND old_ts <=> new_ts)")


def restore_latest_ratings(
    spark: SparkSession, output_dir: str, version: int
) -> DataFrame:
    """Roll back to ``version``, e.g. after a bad delivery, and return the resulting changes.

    The restore commits a new version, so it can be rolled back too. No rating data is rewritten.
    """
    versioned_table = UpsertTable(
        OutputFolder(spark, output_dir) / "current_ratings",
        LATEST_RATINGS_SCHEMA,
        USER_MOVIE_KEYS,
    ).stored
    pre_restore_version = versioned_table.version
    versioned_table.restore(version)
    return read_rating_changes(spark, output_dir, pre_restore_version)


def rating_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed events and return the old and new rating of each changed user-movie pair."""
    path = resolve_output_folder(spark, output_dir).path
    upsert_latest_ratings(spark, data_dir, path)
    return read_rating_changes(spark, path)


def retrain_and_publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the feed events, compare with the current model, and publish the better one.

    The most recent 20% of the new events are held out for evaluation, and the retrained model is
    published only if its RMSE is strictly lower. Writes ``versions``, ``comparisons`` and
    ``releases``. Versions are named by a digest of their training data, so reruns on the same input
    are idempotent. The scoring jobs accept this job's output directory as their ``model_dir``.
    """
    output = resolve_output_folder(spark, output_dir, "retrain_and_publish_model")
    registry = ModelRegistry(output)
    movies = read_table(spark, data_dir, "movies")
    history = read_valid_ratings(spark, data_dir)
    new_events = anti_join_on_shared_columns(
        get_valid_events(read_table(spark, data_dir, "rating_feed")), history
    )
    ranked = with_position(
        new_events, [F.desc("received_ts"), F.desc("event_id")], "age"
    )
    is_holdout = F.col("age") < math.ceil(TRIAL_FRACTION * ranked.count())
    holdout, new_train = (
        ranked.where(condition).select(*RATING_FIELDS)
        for condition in (is_holdout, ~is_holdout)
    )

    base_digest = content_digest(history, movies)
    delta_digest = content_digest(new_train)
    versions = {
        "current": f"current-{base_digest}",
        "retrained": f"retrained-{base_digest}-{delta_digest}",
    }

    def fit_and_evaluate(name: str, ratings: DataFrame) -> tuple:
        fit = partial(fit_effects, ratings, Shrinkage.mixed(), movies=movies)
        model = registry.version(versions[name], fit)
        if name == "current" and registry.published() is None:
            registry.publish(versions[name])
        scored = model.predict(with_model_keys(holdout, movies))
        metrics = scored.agg(
            F.count("*"), F.count_if(F.col("n_unseen") > 0), rmse()
        ).first()
        return name, versions[name], model.n_ratings, model.mu, *metrics

    def compare_models() -> DataFrame:
        training_sets = {
            "current": history,
            "retrained": history.unionByName(new_train),
        }
        rows = run_concurrently(
            spark, [partial(fit_and_evaluate, *item) for item in training_sets.items()]
        )
        old_rmse, new_rmse = (row[-1] for row in rows)
        winner = (
            "retrained"
            if None not in (old_rmse, new_rmse) and new_rmse < old_rmse
            else "current"
        )
        table = create_local_df(spark, rows, TRIAL_SCHEMA)
        return table.withColumn("published", F.col("model") == winner)

    comparison_id = f"{base_digest}-{delta_digest}-{content_digest(holdout)}"
    comparison = stored_table(output / "comparisons", comparison_id, compare_models)
    registry.publish(comparison.where("published").first().version)
    return comparison.drop("version")


def _bootstrap_from_history(
    output: OutputFolder, data_dir: str, n_buckets: int
) -> UpsertTable:
    table = UpsertTable(
        output / "current_ratings", LATEST_RATINGS_SCHEMA, USER_MOVIE_KEYS, n_buckets
    )
    history = get_latest_ratings(read_valid_ratings(output.spark, data_dir))
    table.write(0, history.selectExpr("*", "'kept' AS outcome", "0 AS delivery_no"))
    return table


def _compute_changes(table: UpsertTable, events: DataFrame) -> DataFrame:
    changes = get_rating_upserts(table.read(), materialize(get_latest_ratings(events)))
    return changes.withColumn("delivery_no", F.lit(table.next_batch()))


def _upsert_batch(table: AppendTable | UpsertTable, rows: DataFrame) -> None:
    changes = materialize(rows)
    if not changes.isEmpty():
        table.write(table.next_batch(), changes)
