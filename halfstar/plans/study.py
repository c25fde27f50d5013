"""The rating study pipeline, from zipped exports to final metrics, and a job for each stage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import NO_SHRINKAGE, BiasModel, Shrinkage, fit_effects
from halfstar.models.evaluation import OBJECTIVE_RMSE, model_rmse, naive_errors, rmse
from halfstar.models.grid import score_grid
from halfstar.models.tuning import MIXED_GRID, select_best_score, build_tuning_curve
from halfstar.models.user_blocks import prepare_train_test_trial
from halfstar.operators.buckets import get_or_create_bucketed_table
from halfstar.operators.features import (
    deduplicate_catalogue,
    with_model_keys,
    with_review_week,
)
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import fits_broadcast, lookup, estimate_task_count
from halfstar.operators.profile import rating_means
from halfstar.operators.splits import dev_holdout_split, filter_split, train_test_split
from halfstar.plans.charts import effect_histogram
from halfstar.plans.common import (
    load_split_ratings,
    get_or_fit_model,
    get_or_create_splits,
    stored_table,
    get_or_create_tables,
    load_study_rows,
)
from halfstar.plans.exploration import write_exploration
from halfstar.plans.profile import FREQUENT_USER_THRESHOLD
from halfstar.plans.settings import StudySettings
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.delimited import (
    get_accepted_ratings,
    validate_rating_lines,
    parse_lines,
    get_rejected_lines,
)
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import list_files
from halfstar.sources.replay import restore_archives
from halfstar.sources.staging import stage_archives
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, read_table
from halfstar.sources.workspace import materialize, resolve_output_folder

# Method labels used in the results table, in step order.
OBJECTIVE_METHOD = "Objective"
MODEL_METHODS = (
    "Movie Effect",
    "Movie + User Effect",
    "Movie, User, Genre Effect",
    "Movie, User, Genre, Year Effect",
    "Movie, User, Genre, Year, Date Review Effect",
    "Regularized Movie, User, Genre, Year, Date Review Effect",
)
FINAL_METHOD = "Final RMSE"
HOLDOUT_METHOD = "Hold-out RMSE"
METHODS = (OBJECTIVE_METHOD, *MODEL_METHODS, FINAL_METHOD, HOLDOUT_METHOD)

REPORTED_DECIMALS = 5

# In much smaller buckets, partial aggregation by genres, year or week barely reduces the row count.
SMALL_BUCKET_ROWS = 50_000

# (method, lambda if applicable, unrounded RMSE)
type Result = tuple[str, float | None, float | None]


def prepare_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Ingest a directory of zipped exports and return the development and hold-out splits.

    Writes ``extracted`` (including lists of corrupt archives), ``catalogue``, ``valid_ratings``,
    ``quarantine``, ``dev`` and ``holdout``.
    """
    archives = list_files(spark, input_dir)
    members = settings.members
    output = resolve_output_folder(
        spark, output_dir, "study", archives.fingerprint, settings
    )
    lines = stage_archives(archives, output / "extracted", members)

    def parse_exports() -> list[DataFrame]:
        validated = validate_rating_lines(
            lines.where(F.col("member").isin(*members.ratings))
        )
        entries = parse_lines(
            lines.where(F.col("member").isin(*members.movies)), MOVIE_SCHEMA
        )
        catalogue = deduplicate_catalogue(entries).drop("n_entries")
        return [
            catalogue,
            get_accepted_ratings(validated),
            get_rejected_lines(validated),
        ]

    table_names = ["catalogue", "valid_ratings", "quarantine"]
    catalogue, ratings, _ = get_or_create_tables(output, table_names, parse_exports)

    def build_splits() -> DataFrame:
        enriched = lookup(
            dev_holdout_split(ratings, settings.holdout), catalogue, "movie_id"
        )
        return enriched.select(*ratings.columns, "title", "genres", "split")

    return get_or_create_splits(output, ["dev", "holdout"], build_splits)


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run the full study on a directory of zipped exports and return its nine result rows.

    Writes ``exploration`` and the outputs of :func:`prepare_exports` and :func:`write_results`.
    A rerun with the same directories and settings computes only the missing outputs.
    """
    output = OutputFolder(spark, output_dir)
    dev = filter_split(prepare_exports(spark, input_dir, output_dir, settings), "dev")
    catalogue = output.read("catalogue", MOVIE_SCHEMA)
    explore = partial(write_exploration, dev, catalogue, output / "exploration")
    results, _ = run_concurrently(
        spark, [partial(write_results, output, settings), explore]
    )
    return results.drop("exact_rmse").orderBy("step")


def write_results(output: OutputFolder, settings: StudySettings) -> DataFrame:
    """Train, tune and evaluate the models on the output of :func:`prepare_exports`.

    Writes ``settings``, ``train``, ``test``, ``baselines``, the training set's
    ``movie_effect_histogram`` and ``frequent_user_histogram``, ``tuning_curve``, ``chosen_lambda``,
    ``leaderboard``, ``final_model``, ``holdout_model`` and ``results``. Returns ``results``.
    """
    spark = output.spark
    catalogue = output.read("catalogue", MOVIE_SCHEMA)
    dev, holdout = (output.read(name, RATING_SCHEMA) for name in ("dev", "holdout"))
    if not (output / "settings").exists():
        with output.publishing("settings") as staging:
            staging.write_json("settings.json", settings.to_dict())

    def build_splits() -> DataFrame:
        return with_model_keys(
            train_test_split(dev, settings.test).drop("returned"), catalogue
        )

    def train_and_evaluate() -> DataFrame:
        leaderboard, shrinkage = _run_model_selection(rows, output, settings)

        def compute_holdout_rmse() -> float | None:
            model = get_or_fit_model(
                output, partial(fit_effects, rows, shrinkage), "holdout_model"
            )
            return model_rmse(model, with_model_keys(holdout, catalogue))

        in_sample_error, holdout_error = run_concurrently(
            spark,
            [
                partial(_compute_in_sample_rmse, rows, shrinkage, output),
                compute_holdout_rmse,
            ],
        )
        errors = {FINAL_METHOD: in_sample_error, HOLDOUT_METHOD: holdout_error}
        final_results = [
            (method, shrinkage.penalty, error) for method, error in errors.items()
        ]
        return leaderboard.unionByName(
            _build_results_table(spark, final_results, settings.objective)
        )

    def build_user_histogram() -> DataFrame:
        user_means = rating_means(filter_split(rows, "train"), "user_id")
        frequent_users = materialize(
            user_means.where(F.col("n_ratings") >= FREQUENT_USER_THRESHOLD)
        )
        return histogram(frequent_users, "mean_rating", "n_users")

    rows = get_or_create_splits(output, ["train", "test"], build_splits)
    builders = {
        "results": train_and_evaluate,
        "baselines": partial(naive_errors, rows),
        "movie_effect_histogram": partial(
            effect_histogram, filter_split(rows, "train")
        ),
        "frequent_user_histogram": build_user_histogram,
    }
    return run_concurrently(
        spark, [partial(stored_table, output, *item) for item in builders.items()]
    )[0]


def prepare_dev_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the development and hold-out splits from the archived downloads."""
    output = resolve_output_folder(spark, output_dir)
    return prepare_exports(spark, restore_archives(data_dir, output), output.path)


def run_full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the archived downloads."""
    output = resolve_output_folder(spark, output_dir)
    return run_study(spark, restore_archives(data_dir, output), output.path)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Add the five effects in turn, tune shrinkage, and compare each test RMSE with the objective.

    Writes ``train``, ``test``, ``tuning_curve``, ``chosen_lambda`` and ``leaderboard``.
    """
    output = resolve_output_folder(spark, output_dir, "model_leaderboard", data_dir)
    rows = get_or_create_splits(
        output, ["train", "test"], lambda: load_study_rows(spark, data_dir, split_dir)
    )
    leaderboard, _ = _run_model_selection(rows, output, StudySettings())
    return leaderboard.drop("lambda_value", "exact_rmse").orderBy("step")


def final_model_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Refit the tuned model on train and test, and compare its test RMSE with the objective.

    The fit includes the test rows, so the RMSE is in-sample; use ``holdout_rmse`` for an
    out-of-sample estimate. Writes ``final_model`` and ``summary``.
    """
    output = resolve_output_folder(spark, output_dir, "final_model_summary", data_dir)

    def build_summary() -> DataFrame:
        movies = read_table(spark, data_dir, "movies")
        dev = _build_development_set(
            load_split_ratings(spark, data_dir, split_dir), movies
        )
        shrinkage = _tune_shrinkage(dev, movies)
        final_result = (
            FINAL_METHOD,
            shrinkage.penalty,
            _compute_in_sample_rmse(dev, shrinkage, output, movies),
        )
        results = [(OBJECTIVE_METHOD, None, OBJECTIVE_RMSE), final_result]
        summary = _build_results_table(spark, results, OBJECTIVE_RMSE).drop(
            "exact_rmse"
        )
        return summary.withColumn("in_sample", F.col("method") == FINAL_METHOD)

    return (
        stored_table(output, "summary", build_summary)
        .orderBy("step")
        .drop("step", "in_sample")
    )


def holdout_rmse(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Refit the tuned model on the development set and evaluate it on the unseen hold-out set."""
    ratings = load_split_ratings(spark, data_dir, split_dir)
    movies = read_table(spark, data_dir, "movies")
    dev = _build_development_set(ratings, movies)
    shrinkage = _tune_shrinkage(dev, movies)
    model = fit_effects(dev, shrinkage, movies=movies)
    return model.predict(filter_split(ratings, "holdout"), movies=movies).agg(
        F.lit(shrinkage.penalty).alias("lambda_value"),
        model.intercept.alias("mu"),
        F.count("*").alias("n_holdout"),
        F.count_if(F.col("n_unseen") > 0).alias("n_unseen"),
        rmse().alias("rmse"),
        (rmse() <= OBJECTIVE_RMSE).alias("meets_objective"),
    )


def _build_development_set(split_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the train and test rows, bucketed by movie if the catalogue is too large to broadcast.

    Tuning and refitting share the bucketed table.
    """
    dev = filter_split(split_ratings, "train", "test")
    if fits_broadcast(movies):
        return dev
    n_rows = dev.count()
    n_buckets = min(estimate_task_count(dev, n_rows), n_rows // SMALL_BUCKET_ROWS + 1)
    return get_or_create_bucketed_table(
        dev, "movie_id", ["user_id"], n_buckets=n_buckets
    )


def _tune_shrinkage(rows: DataFrame, movies: DataFrame | None = None) -> Shrinkage:
    trial = prepare_train_test_trial(with_review_week(rows), movies=movies)
    return select_best_score(score_grid(trial, MIXED_GRID)).shrinkage


def _run_model_selection(
    rows: DataFrame, output: OutputFolder, settings: StudySettings
) -> tuple[DataFrame, Shrinkage]:
    """Evaluate the unregularized models and the full grid together, and persist the results."""
    spark = output.spark
    objective = settings.objective

    def evaluate_grid() -> list[DataFrame]:
        unregularized, *grid_scores = score_grid(
            prepare_train_test_trial(rows), [NO_SHRINKAGE, *settings.grid]
        )
        best = select_best_score(grid_scores)
        steps = [
            (method, None, error)
            for method, error in zip(MODEL_METHODS, unregularized.rmse_by_term)
        ]
        tuned = (MODEL_METHODS[-1], best.shrinkage.penalty, best.rmse)
        curve = build_tuning_curve(spark, grid_scores)
        results = [(OBJECTIVE_METHOD, None, objective), *steps, tuned]
        return [
            curve,
            curve.where("is_best"),
            _build_results_table(spark, results, objective),
        ]

    table_names = ["tuning_curve", "chosen_lambda", "leaderboard"]
    _, best_lambda_df, leaderboard = get_or_create_tables(
        output, table_names, evaluate_grid
    )
    return leaderboard, Shrinkage.mixed(best_lambda_df.first().lambda_value)


def _compute_in_sample_rmse(
    rows: DataFrame,
    shrinkage: Shrinkage,
    output: OutputFolder,
    movies: DataFrame | None = None,
) -> float | None:
    """Refit on train and test, persist the model and return its test RMSE.

    The intercept is fixed at the training set mean.
    """

    def refit() -> BiasModel:
        (train_mean,) = filter_split(rows, "train").agg(F.avg("rating")).first()
        return fit_effects(rows, shrinkage, mu=train_mean, movies=movies)

    test = filter_split(rows, "test")
    test_features = test if movies is None else with_model_keys(test, movies)
    return model_rmse(get_or_fit_model(output, refit, "final_model"), test_features)


def _build_results_table(
    spark: SparkSession, results: Sequence[Result], objective: float
) -> DataFrame:
    """Build the results table with rounded metrics and the unrounded ``exact_rmse``."""
    rows = [(METHODS.index(result[0]), *result) for result in results]
    table = create_local_df(
        spark, rows, "step INT, method STRING, lambda_value DOUBLE, rmse DOUBLE"
    )
    difference = F.when(F.col("method") != OBJECTIVE_METHOD, F.col("rmse") - objective)
    metrics = {"rmse": F.col("rmse"), "difference": difference}
    rounded = {
        name: F.bround(column, REPORTED_DECIMALS) for name, column in metrics.items()
    }
    return table.withColumns(rounded | {"exact_rmse": F.col("rmse")})
