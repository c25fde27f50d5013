"""Streaming jobs over the files in the service's tables.

Each call processes the files added since the last call with the same ``output_dir`` and returns
the current table. With a trigger ``interval`` such as '1 minute', the stream keeps running instead.
A backlog is processed in micro-batches of ``batch_mb`` megabytes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import STUDY_LAMBDA, Shrinkage
from halfstar.plans.common import fit_movie_user_model, serving_model, get_or_fit_model
from halfstar.sources.folder import OutputFolder
from halfstar.sources.replay import restore_text_files
from halfstar.sources.tables import read_table, read_valid_ratings, get_table_path
from halfstar.sources.workspace import resolve_output_folder
from halfstar.streaming import activity, effects, loading, scoring
from halfstar.streaming.runner import BATCH_MEGABYTES, FileStream


def watch_rating_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Ingest rating files from a landing directory, processing each line exactly once.

    Maintains the ``ratings`` and ``quarantine`` tables.
    """
    output = resolve_output_folder(spark, output_dir, "watch_rating_files", input_dir)
    return loading.load_rating_lines(
        FileStream(input_dir, output, interval, _megabytes_to_bytes(batch_mb))
    )


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Replay the archived rating files through the streaming loader."""
    output = resolve_output_folder(spark, output_dir)
    landing_dir = restore_text_files(data_dir, "rating_lines", output)
    return watch_rating_files(spark, landing_dir, output.path, batch_mb=batch_mb)


def stream_rating_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Deduplicate incoming events and transform them into model features."""
    output = resolve_output_folder(
        spark, output_dir, "stream_rating_features", data_dir
    )
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    return loading.load_event_features(feed, read_table(spark, data_dir, "movies"))


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and out-of-order events."""
    output = resolve_output_folder(spark, output_dir, "stream_latest_ratings", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    return loading.maintain_latest_ratings(feed)


def stream_weekly_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain the rating count and mean per review week, updating past weeks for late events."""
    output = resolve_output_folder(spark, output_dir, "stream_weekly_ratings", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    return activity.maintain_weekly_ratings(feed)


def stream_top_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Maintain a ranking of the feed's top ten titles by rating count."""
    output = resolve_output_folder(spark, output_dir, "stream_top_titles", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    return activity.maintain_top_titles(feed, read_table(spark, data_dir, "movies"))


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Incrementally update the global mean and regularized movie effects without refitting."""
    output = resolve_output_folder(spark, output_dir, "stream_movie_effects", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    history = read_valid_ratings(spark, data_dir)
    return effects.maintain_movie_effects(feed, history, Shrinkage(STUDY_LAMBDA))


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Update user effects as ratings arrive, so that new users get personalized predictions."""
    output = resolve_output_folder(spark, output_dir, "stream_user_effects", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    history = read_valid_ratings(spark, data_dir)
    model = get_or_fit_model(output, lambda: fit_movie_user_model(history))
    return effects.maintain_user_effects(feed, model)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Score each incoming prediction request exactly once with the serving model."""
    output = resolve_output_folder(spark, output_dir, "stream_score_requests", data_dir)
    requests = FileStream(
        _stream_source_glob(data_dir, "score_requests"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    model_loader = _make_model_loader(data_dir, output, model_dir)
    return scoring.score_request_stream(
        requests, model_loader, read_table(spark, data_dir, "movies")
    )


def stream_rmse_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    batch_mb: float = BATCH_MEGABYTES,
) -> DataFrame:
    """Monitor the serving model's daily RMSE on the feed and flag days that miss the objective."""
    output = resolve_output_folder(spark, output_dir, "stream_rmse_monitor", data_dir)
    feed = FileStream(
        _stream_source_glob(data_dir, "rating_feed"),
        output,
        interval,
        _megabytes_to_bytes(batch_mb),
    )
    model_loader = _make_model_loader(data_dir, output, model_dir)
    return scoring.monitor_daily_error(
        feed, model_loader, read_table(spark, data_dir, "movies")
    )


def _make_model_loader(
    data_dir: str, output: OutputFolder, model_dir: str | None
) -> scoring.ModelSource:
    """Return a serving model loader, eagerly fitting or loading the model before streaming."""
    load_model = partial(serving_model, data_dir, output, model_dir)
    load_model()
    return load_model


def _megabytes_to_bytes(megabytes: float) -> int:
    return round(megabytes * 2**20)


def _stream_source_glob(data_dir: str, table: str) -> str:
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    return get_table_path(data_dir, f"{{{table}}}")
