"""Streaming jobs that update movie and user effects between model refits.

Running totals are held in streaming state, and each micro-batch upserts only the changed keys.
Effects are computed from the stored totals at read time, so they are current after every batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel, Shrinkage
from halfstar.operators.deliveries import get_valid_events
from halfstar.operators.profile import rating_totals
from halfstar.sources.folder import OutputFolder
from halfstar.sources.incremental import UpsertTable
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.runner import FileStream, cache_for_join


def maintain_movie_effects(
    stream: FileStream, history_df: DataFrame, shrinkage: Shrinkage
) -> DataFrame:
    """Aggregate valid history once into ``history_totals``, then upsert into ``feed_totals``."""
    stream.output.write("history_totals", rating_totals(history_df, "movie_id"))
    updates_df = rating_totals(get_valid_events(stream.read(FEED_SCHEMA)), "movie_id")
    stream.run(updates_df, _get_movie_totals_table(stream.output).write, "update")
    return read_movie_effects(stream.output, shrinkage)


def read_movie_effects(output: OutputFolder, shrinkage: Shrinkage) -> DataFrame:
    """Return each movie's effect relative to the global mean of all ratings stored so far."""
    feed_df = (
        _get_movie_totals_table(output).read().selectExpr("*", "n_ratings AS n_new")
    )
    union_df = (
        output.read("history_totals")
        .selectExpr("*", "0L AS n_new")
        .unionByName(feed_df)
    )
    totals_df = union_df.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in union_df.columns[1:])
    )
    global_mean = union_df.selectExpr("sum(rating_sum) / sum(n_ratings)").scalar()
    n = F.col("n_ratings")
    rating_sum = F.col("rating_sum")
    effect = shrinkage.effect("movie_id", rating_sum - n * global_mean, n).alias(
        "shrunk_effect"
    )
    return totals_df.select(
        "movie_id", n, "n_new", (rating_sum / n).alias("mean_rating"), effect
    )


def maintain_user_effects(stream: FileStream, model: BiasModel) -> DataFrame:
    """Upsert residual totals into ``feed_totals`` for users with new events.

    ``model`` must have movie and user effects. Its global mean and movie effects stay fixed.
    """
    residual = F.col("rating") - model.intercept - F.zeroifnull("effect")
    with cache_for_join(
        model.effects["movie_id"].drop("n_ratings"), "movie_id"
    ) as movie_effects_df:
        events_df = get_valid_events(stream.read(FEED_SCHEMA)).join(
            movie_effects_df, "movie_id", "left"
        )
        by_user = events_df.groupBy("user_id")
        updates_df = by_user.agg(
            F.count("*").alias("n_new"), F.sum(residual).alias("total")
        )
        stream.run(updates_df, _get_user_totals_table(stream.output).write, "update")
    return read_user_effects(stream.output, model)


def read_user_effects(output: OutputFolder, model: BiasModel) -> DataFrame:
    """Return updated effects for users with new events, including their history in ``model``."""
    n_history = F.zeroifnull("n_ratings")
    residual_sum = F.col("total") + F.zeroifnull("effect") * (
        n_history + model.shrinkage.penalty
    )
    effect = model.shrinkage.effect("user_id", residual_sum, n_history + F.col("n_new"))
    users_df = (
        _get_user_totals_table(output)
        .read()
        .join(model.effects["user_id"], "user_id", "left")
    )
    return users_df.select(
        "user_id", n_history.alias("n_history"), "n_new", effect.alias("shrunk_effect")
    )


def _get_movie_totals_table(output: OutputFolder) -> UpsertTable:
    schema = "movie_id BIGINT, n_ratings BIGINT, rating_sum DOUBLE"
    return UpsertTable(output / "feed_totals", schema, ["movie_id"])


def _get_user_totals_table(output: OutputFolder) -> UpsertTable:
    schema = "user_id BIGINT, n_new BIGINT, total DOUBLE"
    return UpsertTable(output / "feed_totals", schema, ["user_id"])
