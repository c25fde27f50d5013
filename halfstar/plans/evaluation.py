"""Jobs that evaluate the bias models, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_FIELDS
from halfstar.models import evaluation
from halfstar.models.bias import (
    ALL_TERMS,
    NO_SHRINKAGE,
    BiasModel,
    Shrinkage,
    fit_bias_models,
    fit_effects,
)
from halfstar.operators.deliveries import get_valid_events
from halfstar.operators.features import with_model_keys
from halfstar.operators.joins import anti_join_on_shared_columns
from halfstar.operators.splits import dev_holdout_split, filter_split, split_by_time
from halfstar.plans.common import serving_model, load_split_ratings
from halfstar.session import run_concurrently
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import materialize, resolve_output_folder

STEP_COLUMNS = ("with_movie", "with_user", "with_genres", "with_year", "with_week")


def baseline_rmse(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the RMSE of two naive baselines: the training mean and a constant 2.5."""
    return evaluation.naive_errors(
        filter_split(load_split_ratings(spark, data_dir, split_dir), "train", "test")
    )


def model_ladder(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute train and test RMSE after adding each of the five unregularized effects."""
    split_ratings = load_split_ratings(spark, data_dir, split_dir)
    movies = read_table(spark, data_dir, "movies")
    return evaluation.errors_by_step(
        fit_effects(filter_split(split_ratings, "train"), movies=movies),
        split_ratings,
        movies,
    )


def predict_test_ratings(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Predict every test rating, adding the five unregularized effects one at a time.

    A key unseen in training yields a null prediction for that step and all later steps.
    """
    (model,), test = _prepare_models_and_test_set(
        spark, data_dir, split_dir, NO_SHRINKAGE
    )
    predictions = [
        model.prediction(ALL_TERMS[:step], strict=True).alias(name)
        for step, name in enumerate(STEP_COLUMNS, 1)
    ]
    return model.with_effects(test).select(*RATING_FIELDS, *predictions)


def error_by_genre(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the regularized model's test RMSE and mean signed error per genre."""
    (model,), test = _prepare_models_and_test_set(
        spark, data_dir, split_dir, Shrinkage.mixed()
    )
    return evaluation.errors_by_genre(model, test)


def error_by_support(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compare test RMSE with and without shrinkage, by user and movie training rating counts."""
    rules = (NO_SHRINKAGE, Shrinkage.mixed())
    (unregularized, regularized), test = _prepare_models_and_test_set(
        spark, data_dir, split_dir, *rules
    )
    return evaluation.errors_by_support(unregularized, regularized, test)


def prediction_calibration(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Measure the regularized model's test calibration and the effect of clipping on RMSE."""
    (model,), test = _prepare_models_and_test_set(
        spark, data_dir, split_dir, Shrinkage.mixed()
    )
    return evaluation.calibration_table(model, test)


def backtest_latest_weeks(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Fit the regularized model on earlier ratings and evaluate it on the latest weeks.

    A random split leaks future data into training and hides cold-start users and movies. Here the
    test set is the latest whole review weeks that together hold at most ``share`` of the ratings.
    ``last_trained_week`` is the cutoff. Ratings with far-future timestamps are excluded.
    """
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    split_ratings, cutoff = split_by_time(ratings, share)
    model = fit_effects(
        filter_split(split_ratings, "train"), Shrinkage.mixed(), movies=movies
    )
    errors = evaluation.errors_by_cold_start(
        model, with_model_keys(filter_split(split_ratings, "test"), movies)
    )
    return errors.withColumn("last_trained_week", F.lit(cutoff).cast("long"))


def evaluate_on_feed(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the serving model on the rating feed, by user and movie cold-start status.

    Events that duplicate a stored rating are excluded, since the model was trained on them.
    """
    events = get_valid_events(read_table(spark, data_dir, "rating_feed"))
    model, new_events = run_concurrently(
        spark,
        [
            lambda: serving_model(
                data_dir, resolve_output_folder(spark, None), model_dir
            ),
            lambda: anti_join_on_shared_columns(
                events, read_valid_ratings(spark, data_dir)
            ),
        ],
    )
    return evaluation.errors_by_cold_start(
        model, new_events, read_table(spark, data_dir, "movies")
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the holdout RMSE.

    The interval shows whether a difference from a target RMSE is statistically significant.
    """
    split_ratings = dev_holdout_split(read_valid_ratings(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    model = fit_effects(
        filter_split(split_ratings, "dev"), Shrinkage.mixed(), movies=movies
    )
    scored = model.predict(
        with_model_keys(filter_split(split_ratings, "holdout"), movies)
    )
    return evaluation.bootstrap_rmse(scored).withColumnRenamed("n_rows", "n_holdout")


def _prepare_models_and_test_set(
    spark: SparkSession, data_dir: str, split_dir: str | None, *rules: Shrinkage
) -> tuple[list[BiasModel], DataFrame]:
    """Fit one model per shrinkage rule, and materialize the test set with its model keys.

    Training keys are added during the fit, which already has to co-locate ratings with movies.
    """
    split_ratings = load_split_ratings(spark, data_dir, split_dir)
    movies = read_table(spark, data_dir, "movies")
    models = fit_bias_models(filter_split(split_ratings, "train"), rules, movies=movies)
    return models, materialize(
        with_model_keys(filter_split(split_ratings, "test"), movies)
    )
