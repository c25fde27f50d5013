"""DuckDB reference queries for the study's evaluation metrics on the stored ratings."""

from halfstar.plans.common_sql import (
    PLAIN_MODEL_CTE,
    STUDY_ROWS_CTE,
    LAMBDA_SWEEP_CTE,
    fit_model_cte,
    round_half_even_sql,
    single_trial_sql,
)

_REPORTED_COLUMNS = f"""{round_half_even_sql("error * 100000", 100000)} AS rmse,
    if(method = 'Objective', NULL, {round_half_even_sql("(error - 0.8649) * 100000", 100000)}) AS difference
"""

_BEST_LAMBDA = "SELECT lambda_value FROM sweep WHERE is_best"

_DEVELOPMENT_TRIAL = single_trial_sql("study", "split != 'holdout'", lam=_BEST_LAMBDA)

LEADERBOARD = f"""
WITH {STUDY_ROWS_CTE}, {PLAIN_MODEL_CTE}, {LAMBDA_SWEEP_CTE},
tested AS MATERIALIZED (SELECT * FROM plain WHERE split = 'test'),
results(step, method, error) AS (
    SELECT 0, 'Objective', 0.8649::DOUBLE
    UNION ALL SELECT 1, 'Movie Effect', sqrt(avg(r1 * r1)) FROM tested
    UNION ALL SELECT 2, 'Movie + User Effect', sqrt(avg(r2 * r2)) FROM tested
    UNION ALL SELECT 3, 'Movie, User, Genre Effect', sqrt(avg(r3 * r3)) FROM tested
    UNION ALL SELECT 4, 'Movie, User, Genre, Year Effect', sqrt(avg(r4 * r4)) FROM tested
    UNION ALL SELECT 5, 'Movie, User, Genre, Year, Date Review Effect', sqrt(avg(r5 * r5))
    FROM tested
    UNION ALL SELECT 6, 'Regularized Movie, User, Genre, Year, Date Review Effect', min(rmse)
    FROM sweep)
SELECT step, method, {_REPORTED_COLUMNS} FROM results"""

IN_SAMPLE_SUMMARY = f"""
WITH {STUDY_ROWS_CTE}, {LAMBDA_SWEEP_CTE},
{fit_model_cte("refitted", _DEVELOPMENT_TRIAL, mu="avg(rating) FILTER (split = 'train')")},
results(method, lambda_value, error) AS (
    SELECT 'Objective', NULL::DOUBLE, 0.8649::DOUBLE
    UNION ALL SELECT 'Final RMSE', ({_BEST_LAMBDA}), sqrt(avg(r5 * r5))
    FROM refitted WHERE split = 'test')
SELECT method, lambda_value, {_REPORTED_COLUMNS} FROM results"""

HOLDOUT_ERROR = f"""
WITH {STUDY_ROWS_CTE}, {LAMBDA_SWEEP_CTE}, {fit_model_cte("refitted", _DEVELOPMENT_TRIAL)}
SELECT ({_BEST_LAMBDA}) AS lambda_value, (SELECT avg(rating) FROM dev) AS mu, count(*) AS n_holdout,
    count(*) FILTER (b1 + b2 + b3 + b4 + b5 IS NULL) AS n_unseen, sqrt(avg(r5 * r5)) AS rmse,
    sqrt(avg(r5 * r5)) <= 0.8649 AS meets_objective
FROM refitted WHERE split = 'holdout'"""
