"""Jobs that fit bias effects on all valid ratings, or jointly on the training set."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import (
    ALL_TERMS,
    ID_TERMS,
    NO_SHRINKAGE,
    STUDY_LAMBDA,
    Shrinkage,
    compare_movie_effects,
    compare_user_effects,
)
from halfstar.models.evaluation import model_rmse
from halfstar.models.joint import check_fit, fit_jointly, joint_layout
from halfstar.operators.splits import filter_split
from halfstar.plans.common import (
    get_or_fit_full_model,
    load_split_ratings,
    get_or_fit_model,
)
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder

# A joint fit has converged when no effect would change by more than STEP_TOLERANCE stars, or when
# the relative gap between the loss and its minimum is guaranteed to be within LOSS_GAP_TOLERANCE.
STEP_TOLERANCE = 0.0009
LOSS_GAP_TOLERANCE = 0.0009


def movie_effects(
    spark: SparkSession, data_dir: str, penalty: float = STUDY_LAMBDA
) -> DataFrame:
    """Estimate each movie's bias relative to the global mean, with and without regularization."""
    return compare_movie_effects(read_valid_ratings(spark, data_dir), penalty).drop(
        "mu"
    )


def user_effects(
    spark: SparkSession, data_dir: str, penalty: float = STUDY_LAMBDA
) -> DataFrame:
    """Estimate each user's bias, adjusted for movie effects, with and without regularization."""
    return compare_user_effects(read_valid_ratings(spark, data_dir), penalty)


def fit_bias_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets_dir: str | None = None,
) -> DataFrame:
    """Fit the five unregularized effects on all valid ratings and return them as a table.

    Writes ``model``.
    """
    output = resolve_output_folder(spark, output_dir, "fit_bias_model", data_dir)
    return get_or_fit_full_model(data_dir, output, NO_SHRINKAGE, buckets_dir).to_table()


def fit_regularized_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = STUDY_LAMBDA,
    buckets_dir: str | None = None,
) -> DataFrame:
    """Fit the five regularized effects on all valid ratings and return the stored effects.

    Writes ``model``. The scoring jobs accept this job's output folder as their ``model_dir``.
    """
    output = resolve_output_folder(
        spark, output_dir, "fit_regularized_model", data_dir, penalty
    )
    return get_or_fit_full_model(
        data_dir, output, Shrinkage.mixed(penalty), buckets_dir
    ).to_table()


def joint_movie_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = STUDY_LAMBDA,
) -> DataFrame:
    """Fit movie and user effects jointly until convergence, instead of in one sequential pass.

    Writes ``model``.
    """
    output = resolve_output_folder(
        spark, output_dir, "joint_movie_user_effects", data_dir, penalty
    )
    ratings = read_valid_ratings(spark, data_dir)
    model = get_or_fit_model(
        output,
        lambda: fit_jointly(ratings, ID_TERMS, penalty, max_step=STEP_TOLERANCE),
    )
    effects = model.to_table().where("term != 'mu'")
    return effects.selectExpr("term", "bigint(level) AS id", "n_ratings", "effect")


def joint_regression_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = STUDY_LAMBDA,
    split_dir: str | None = None,
) -> DataFrame:
    """Fit all five terms as one ridge regression on the training set and compute the test RMSE.

    Writes ``model``.
    """
    output = resolve_output_folder(
        spark, output_dir, "joint_regression_rmse", data_dir, penalty
    )
    ratings = load_split_ratings(spark, data_dir, split_dir)
    movies = read_table(spark, data_dir, "movies")
    test = filter_split(ratings, "test")
    with joint_layout(
        filter_split(ratings, "train"), ALL_TERMS, penalty, movies
    ) as train:
        model = get_or_fit_model(
            output,
            lambda: fit_jointly(
                train, ALL_TERMS, penalty, max_loss_gap=LOSS_GAP_TOLERANCE
            ),
        )
        fit_stats, test_rmse = run_concurrently(
            spark,
            [
                partial(check_fit, model, train),
                partial(model_rmse, model, test, movies),
            ],
        )
    row = (fit_stats.n_effects, fit_stats.loss, test_rmse)
    return create_local_df(
        spark, [row], "n_effects BIGINT, loss DOUBLE, test_rmse DOUBLE"
    )
