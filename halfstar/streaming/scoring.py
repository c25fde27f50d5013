"""Streaming jobs that score requests with a saved model and monitor its error.

The model is fetched in every micro-batch, so a running stream picks up each new release.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.weeks import utc_date
from halfstar.models.bias import BiasModel
from halfstar.models.evaluation import OBJECTIVE_RMSE
from halfstar.operators.deliveries import get_valid_events
from halfstar.operators.features import with_model_keys
from halfstar.sources.incremental import AppendTable, VersionedTable
from halfstar.sources.tables import FEED_SCHEMA, REQUEST_SCHEMA
from halfstar.streaming.runner import FileStream

type ModelSource = Callable[[], BiasModel]


def score_request_stream(
    stream: FileStream, get_model: ModelSource, movies: DataFrame
) -> DataFrame:
    """Append one prediction per incoming request to ``predictions``."""
    predictions_table = AppendTable(
        stream.output / "predictions",
        "request_id BIGINT, user_id BIGINT, movie_id BIGINT, prediction DOUBLE",
    )

    def write_batch(batch_id: int, requests_df: DataFrame) -> None:
        scored_df = get_model().predict(with_model_keys(requests_df, movies))
        predictions_table.write(
            batch_id,
            scored_df.select("request_id", "user_id", "movie_id", "prediction"),
        )

    stream.run(stream.read(REQUEST_SCHEMA), write_batch)
    return predictions_table.read()


def monitor_daily_error(
    stream: FileStream,
    get_model: ModelSource,
    movies: DataFrame,
    objective_rmse: float = OBJECTIVE_RMSE,
) -> DataFrame:
    """Maintain the model's daily and cumulative RMSE by received date in ``daily_errors``.

    The table has one row per calendar day, so rewriting it in every batch is cheap.
    """
    errors_table = VersionedTable(
        stream.output / "daily_errors",
        "received_date DATE, n_events BIGINT, squares DOUBLE,"
        " rmse DOUBLE, running_rmse DOUBLE, misses_objective BOOLEAN",
    )
    date_window = Window.orderBy("received_date")
    daily_rmse = F.expr("sqrt(squares / n_events)")
    running_rmse = F.sqrt(
        F.sum("squares").over(date_window) / F.sum("n_events").over(date_window)
    )
    metrics = {
        "rmse": daily_rmse,
        "running_rmse": running_rmse,
        "misses_objective": daily_rmse > objective_rmse,
    }

    def write_batch(batch_id: int, events_df: DataFrame) -> None:
        batch_errors_df = (
            get_model()
            .with_residual(events_df, movies)
            .select(
                utc_date("received_ts").alias("received_date"),
                F.expr("1L AS n_events"),
                F.expr("residual * residual AS squares"),
            )
        )
        totals_df = (
            batch_errors_df.unionByName(
                errors_table.read().select(*batch_errors_df.columns)
            )
            .groupBy("received_date")
            .agg(F.sum("n_events").alias("n_events"), F.sum("squares").alias("squares"))
        )
        errors_table.write(batch_id, totals_df.withColumns(metrics))

    stream.run(get_valid_events(stream.read(FEED_SCHEMA)), write_batch)
    return errors_table.read().drop("squares")
