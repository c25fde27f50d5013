"""Prediction error metrics: overall, per term, per slice, and with confidence intervals."""

import math
from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import split_genres
from halfstar.functions.ratings import MAX_RATING, MIN_RATING, RATING_FIELDS
from halfstar.models.bias import BiasModel, effect_column, build_effect_lookup_side
from halfstar.operators.copies import number_duplicates
from halfstar.operators.features import with_model_keys
from halfstar.operators.joins import LookupTable, lookup_all
from halfstar.session import create_local_df, get_shuffle_partitions
from halfstar.sources.workspace import materialize

# The study's target RMSE, and the constant prediction that it compares the mean baseline with.
OBJECTIVE_RMSE = 0.8649
BASELINE_PREDICTION = 2.5

BOOTSTRAP_RESAMPLES = 400
CI_QUANTILES = (0.025, 0.975)

# The probability that a row is drawn more often than this in one resample is below 1e-14.
MAX_POISSON_DRAWS = 16

# A fit that leaves less than this fraction of the squared error unexplained is scored row by row.
NEAR_EXACT_FIT_THRESHOLD = 0.01


def rmse(
    prediction: Column | str = "prediction", where: Column | None = None
) -> Column:
    """Return the RMSE against ``rating``, over all rows or those that match ``where``.

    The result is null if there are no rows, or if a prediction is null, which ``avg`` alone would
    silently skip.
    """
    error = F.try_subtract(prediction, "rating")
    is_included = F.lit(True) if where is None else where
    mse = F.avg(F.when(is_included, error * error))
    return F.when(F.count_if(is_included & error.isNull()) == 0, F.sqrt(mse))


def model_rmse(
    model: BiasModel, ratings: DataFrame, movies: DataFrame | None = None
) -> float | None:
    """Return the model's RMSE on ``ratings``, or None if there are no ratings."""
    return model.predict(ratings, movies=movies).agg(rmse()).first()[0]


def naive_errors(
    labelled: DataFrame, constant: float = BASELINE_PREDICTION
) -> DataFrame:
    """Return the train and test RMSE of two baselines: the training mean and a constant.

    The MSE of a constant prediction is the variance plus its squared distance from the mean, so
    one aggregation covers both baselines.
    """
    moments = labelled.groupBy("split").agg(
        F.count("*"), F.avg("rating"), F.var_pop("rating")
    )
    stats_by_split = {split: tuple(values) for split, *values in moments.collect()}
    n_test, *test_stats = stats_by_split.get("test", (0, None, None))
    _, *train_stats = stats_by_split.get("train", (0, None, None))

    def compute_rmse(
        prediction: float | None, mean: float | None, variance: float | None
    ) -> float | None:
        return (
            None
            if prediction is None or mean is None
            else math.sqrt(variance + (mean - prediction) ** 2)
        )

    baselines = {"mean": train_stats[0], "constant": constant}
    return create_local_df(
        labelled.sparkSession,
        [
            (
                name,
                value,
                n_test,
                compute_rmse(value, *train_stats),
                compute_rmse(value, *test_stats),
            )
            for name, value in baselines.items()
        ],
        "method STRING, prediction DOUBLE, n_test BIGINT, train_rmse DOUBLE, test_rmse DOUBLE",
    )


def errors_by_step(
    model: BiasModel, labelled: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Return train and test RMSE after each term, and its count of test rows with an unseen key.

    ``model`` must be fitted on the 'train' split. If the rows lack the model keys, pass ``movies``
    to join them in.
    """
    terms = list(model.effects)
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    train_errors = _compute_training_errors(model, labelled.where(is_train))

    def build_step_metrics(step: int, term: str) -> Column:
        prediction = model.prediction(terms[:step])
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(term).alias("term"),
            (
                F.lit(train_errors[term])
                if train_errors
                else rmse(prediction, is_train)
            ).alias("train_rmse"),
            rmse(prediction, is_test).alias("test_rmse"),
            F.count_if(is_test & F.isnull(effect_column(term))).alias("n_unseen"),
        )

    steps = F.array(
        *(build_step_metrics(step, term) for step, term in enumerate(terms, 1))
    )
    eval_df = labelled.where(is_test if train_errors else is_train | is_test)
    if movies is not None:
        eval_df = materialize(with_model_keys(eval_df, movies))
    scored_df = model.with_effects(eval_df)
    return scored_df.agg(steps.alias("steps")).select(F.inline("steps"))


def errors_by_genre(model: BiasModel, test: DataFrame) -> DataFrame:
    """Return the mean error, RMSE and global-mean baseline RMSE for each individual genre."""
    return (
        model.predict(test)
        .withColumn("genre", F.explode(split_genres("genres")))
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_test"),
            F.expr("avg(prediction - rating) AS mean_error"),
            rmse().alias("rmse"),
            rmse(model.intercept).alias("baseline_rmse"),
        )
    )


def errors_by_support(
    plain_model: BiasModel, shrunk_model: BiasModel, test: DataFrame
) -> DataFrame:
    """Return both models' RMSE by the order of magnitude of user and movie training row counts."""
    power_of_ten = "bigint(rpad('1', length(string(n_ratings)), '0'))"
    band_cols = {"user_id": "user_band", "movie_id": "movie_band"}
    lookups = []
    # Keep lookups with the same join key adjacent so that they share one shuffle of the ratings.
    for term in dict.fromkeys([*plain_model.effects, *shrunk_model.effects]):
        if term in band_cols:
            band_df = plain_model.effects[term].selectExpr(
                term, f"{power_of_ten} AS {band_cols[term]}"
            )
            lookups.append(LookupTable(band_df, term))
        if term in plain_model.effects:
            lookup = build_effect_lookup_side(term, plain_model.effects[term])
            lookups.append(
                replace(lookup, table=lookup.table.toDF(term, f"plain_{term}"))
            )
        if term in shrunk_model.effects:
            lookups.append(build_effect_lookup_side(term, shrunk_model.effects[term]))
    plain_prediction = sum(
        (F.zeroifnull(f"plain_{term}") for term in plain_model.effects),
        plain_model.intercept,
    )
    return (
        lookup_all(test, lookups)
        .groupBy(*band_cols.values())
        .agg(
            F.count("*").alias("n_test"),
            rmse(plain_prediction).alias("plain_rmse"),
            rmse(shrunk_model.prediction(list(shrunk_model.effects))).alias(
                "shrunk_rmse"
            ),
        )
    )


def calibration_table(model: BiasModel, test: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings, grouped by prediction rounded to the nearest half star.

    ``clipped_rmse`` is the RMSE after clipping predictions to the rating scale.
    """
    clipped = F.expr(f"least(greatest(prediction, {MIN_RATING}D), {MAX_RATING}D)")
    return (
        model.predict(test)
        .groupBy(F.expr("floor(2 * prediction + 0.5D) / 2 AS predicted_stars"))
        .agg(
            F.count("*").alias("n_test"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            rmse().alias("rmse"),
            rmse(clipped).alias("clipped_rmse"),
        )
    )


def errors_by_cold_start(
    model: BiasModel, events: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Return model and mean-baseline RMSE, by whether the user and movie were seen in training."""
    return (
        model.with_effects(events, movies)
        .groupBy(
            F.isnotnull(effect_column("user_id")).alias("known_user"),
            F.isnotnull(effect_column("movie_id")).alias("known_movie"),
        )
        .agg(
            F.count("*").alias("n_events"),
            rmse(model.prediction(list(model.effects))).alias("rmse"),
            rmse(model.intercept).alias("baseline_rmse"),
        )
    )


def bootstrap_rmse(
    scored_df: DataFrame, n_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return ``n_rows``, ``rmse`` and a 95% confidence interval from ``rmse_low`` to ``rmse_high``.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row appears in each resample a
    Poisson(1) number of times, so partitions can be resampled independently. The counts are
    derived from a hash of the row, which makes the result reproducible.
    """
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_DRAWS)
    )
    when_clauses = (
        f"WHEN hash < {int((2 * p - 1) * 2**63)}L THEN {n}"
        for n, p in enumerate(poisson_cdf)
    )
    squared_errors = number_duplicates(
        scored_df.select(*RATING_FIELDS, "prediction")
    ).select(
        F.xxhash64(F.lit(seed), *RATING_FIELDS, "copy_no").alias("row"),
        F.expr("pow(prediction - rating, 2) AS square"),
    )
    # Resample 0 includes every row once, so it gives the exact row count and RMSE.
    resample_errors = (
        squared_errors.repartition(
            get_shuffle_partitions(scored_df.sparkSession), "row"
        )
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(row, resample) AS hash")
        .selectExpr(
            "*",
            f"CASE WHEN resample = 0 THEN 1 {' '.join(when_clauses)} ELSE {MAX_POISSON_DRAWS} END n",
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sqrt(try_divide(sum(n * square), sum(n))) AS error"),
        )
    )
    low, high = (
        f"percentile(error, {quantile}) FILTER (WHERE resample > 0)"
        for quantile in CI_QUANTILES
    )
    return resample_errors.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample = 0), 0) AS n_rows",
        "max(error) FILTER (WHERE resample = 0) AS rmse",
        f"{low} AS rmse_low",
        f"{high} AS rmse_high",
    )


def _compute_training_errors(
    model: BiasModel, train: DataFrame
) -> dict[str, float] | None:
    """Compute the training RMSE after each term in closed form from the model's effects.

    Subtracting e from n residuals that sum to t reduces their sum of squares by
    e * (2 * t - n * e). Returns None for a near-exact fit, where cancellation would lose precision.
    """
    n, effect = F.col("n_ratings"), F.col("effect")
    squared_error = F.pow(F.col("rating") - model.intercept, 2)
    sse_parts = [train.select(F.lit("").alias("term"), squared_error.alias("squares"))]
    for term, effects in model.effects.items():
        total = effect / model.shrinkage.effect(term, F.lit(1.0), n)
        sse_parts.append(effects.select(F.lit(term), effect * (n * effect - 2 * total)))
    sums = dict(
        reduce(DataFrame.union, sse_parts).groupBy("term").sum("squares").collect()
    )
    baseline_sse, *sse_by_step = accumulate(
        sums.get(term) or 0.0 for term in ("", *model.effects)
    )
    if min(sse_by_step) <= NEAR_EXACT_FIT_THRESHOLD * baseline_sse:
        return None
    return {
        term: math.sqrt(sse / model.n_ratings)
        for term, sse in zip(model.effects, sse_by_step)
    }
