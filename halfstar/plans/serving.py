"""Serving jobs for the bias model: batch scoring, recommendations and per-genre rankings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import STUDY_LAMBDA, Shrinkage, effect_column, fit_effects
from halfstar.models.recommend import best_per_genre, recommend_by_effects
from halfstar.plans.common import serving_model, stored_table
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a rating for every request, including those with unseen users or movies.

    Writes ``predictions``. Also writes ``model`` unless ``model_dir`` points to a saved model.
    """
    output = resolve_output_folder(
        spark, output_dir, "score_request_batch", data_dir, model_dir
    )
    model = serving_model(data_dir, output, model_dir)
    requests = read_table(spark, data_dir, "score_requests")
    predictions = model.predict(requests, movies=read_table(spark, data_dir, "movies"))
    return output.write(
        "predictions", predictions.select("request_id", "prediction", "n_unseen")
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each request's prediction into the global mean and the five effects.

    Effects for keys not seen in training are null and contribute zero to the prediction.
    """
    model = serving_model(data_dir, resolve_output_folder(spark, None), model_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return model.with_effects(requests, read_table(spark, data_dir, "movies")).select(
        "request_id",
        model.intercept.alias("mu"),
        *map(effect_column, model.effects),
        model.prediction(list(model.effects)).alias("prediction"),
    )


def recommend_unrated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend each user's top ten unrated movies, ranked by the bias model's predicted rating.

    Writes ``model`` and ``recommendations``.
    """
    output = resolve_output_folder(
        spark, output_dir, "recommend_unrated_movies", data_dir
    )
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    model = serving_model(data_dir, output)
    return stored_table(
        output, "recommendations", lambda: recommend_by_effects(model, ratings, movies)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten movies by regularized mean, which limits small-sample noise."""
    ratings = read_valid_ratings(spark, data_dir)
    model = fit_effects(ratings, Shrinkage(STUDY_LAMBDA), ["movie_id"])
    return best_per_genre(model, read_table(spark, data_dir, "movies"))
