"""Hyperparameter tuning jobs for the regularization strength (lambda)."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import tuning
from halfstar.models.bias import NO_SHRINKAGE, Shrinkage
from halfstar.models.grid import score_grid
from halfstar.models.user_blocks import Trials, prepare_train_test_trial
from halfstar.operators.features import with_review_week
from halfstar.plans.common import load_split_ratings, stored_table
from halfstar.session import create_local_df
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder

INTEGER_LAMBDAS = range(11)


def lambda_sweep(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute the regularized five-effect model's test RMSE for 101 lambdas and flag the best."""
    trial = _build_study_trial(spark, data_dir, split_dir)
    return tuning.build_tuning_curve(spark, score_grid(trial, tuning.MIXED_GRID))


def approx_best_lambda(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Find the best lambda with about a quarter of the full sweep's fits.

    The RMSE between those fits is interpolated, accurate to about twelve digits. Writes
    ``lambdas_tried`` with each fit's lambda and RMSE, and the ``is_best`` row last.
    """
    output = resolve_output_folder(spark, output_dir, "approx_best_lambda", data_dir)

    def search() -> DataFrame:
        trial = _build_study_trial(spark, data_dir, split_dir)
        scores, best = tuning.search_by_interpolation(trial)
        ordered_scores = [*(score for score in scores if score is not best), best]
        rows = [
            (score.shrinkage.penalty, score.rmse, score is best)
            for score in ordered_scores
        ]
        return create_local_df(
            spark, rows, "lambda_value DOUBLE, rmse DOUBLE, is_best BOOLEAN"
        )

    report = stored_table(output, "lambdas_tried", search)
    return report.where("is_best").drop("is_best")


def compare_shrinkage_rules(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compare no shrinkage, the study's mixed rule, and uniform shrinkage of all five sums.

    Each rule is reported at its own best lambda.
    """
    rules = {
        "none": [NO_SHRINKAGE],
        "mixed": tuning.MIXED_GRID,
        "sum": [Shrinkage(penalty) for penalty in tuning.LAMBDAS],
    }
    trial = _build_study_trial(spark, data_dir, split_dir)
    scores = {
        score.shrinkage: score
        for score in score_grid(trial, [*rules["mixed"], *rules["sum"]])
    }
    best_by_rule = {
        rule: tuning.select_best_score(scores[shrinkage] for shrinkage in grid)
        for rule, grid in rules.items()
    }
    rows = [
        (rule, score.shrinkage.penalty, score.rmse)
        for rule, score in best_by_rule.items()
    ]
    return create_local_df(spark, rows, "rule STRING, lambda_value DOUBLE, rmse DOUBLE")


def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best integer lambda from 0 to 10 by five-fold cross-validation."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    grid = [Shrinkage.mixed(penalty) for penalty in INTEGER_LAMBDAS]
    scores = tuning.cross_validate(with_review_week(ratings), grid, movies=movies)
    best = tuning.select_best_score(scores)
    return create_local_df(
        spark,
        [
            (
                score.shrinkage.penalty,
                score.rmse,
                score.min_rmse,
                score.max_rmse,
                score is best,
            )
            for score in scores
        ],
        "lambda_value INT, mean_rmse DOUBLE, min_rmse DOUBLE, max_rmse DOUBLE, is_best BOOLEAN",
    )


def tune_lambda_per_effect(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Tune separate movie and user lambdas by coordinate descent until convergence."""
    iterations = tuning.tune_by_coordinate_descent(
        prepare_train_test_trial(load_split_ratings(spark, data_dir, split_dir))
    )
    return create_local_df(
        spark,
        [(round_no, *result) for round_no, result in enumerate(iterations, 1)],
        "round_no INT, movie_lambda DOUBLE, user_lambda DOUBLE, rmse DOUBLE",
    )


def _build_study_trial(
    spark: SparkSession, data_dir: str, split_dir: str | None
) -> Trials:
    split_ratings = with_review_week(load_split_ratings(spark, data_dir, split_dir))
    return prepare_train_test_trial(
        split_ratings, movies=read_table(spark, data_dir, "movies")
    )
