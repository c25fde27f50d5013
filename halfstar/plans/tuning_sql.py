"""DuckDB reference queries for the lambda tuning jobs."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    PLAIN_MODEL_CTE,
    STUDY_ROWS_CTE,
    LAMBDA_SWEEP_CTE,
    VALID_RATINGS_CTE,
    fit_model_cte,
    lambda_sweep_cte,
    with_model_keys_sql,
)

ERROR_BY_LAMBDA = f"WITH {STUDY_ROWS_CTE}, {LAMBDA_SWEEP_CTE} SELECT * FROM sweep"

BEST_LAMBDA_BY_RULE = f"""
WITH {STUDY_ROWS_CTE}, {PLAIN_MODEL_CTE}, {LAMBDA_SWEEP_CTE}, {lambda_sweep_cte("sums", mixed=False)}
SELECT 'none' AS rule, 0::DOUBLE AS lambda_value, sqrt(avg(r5 * r5)) AS rmse
FROM plain WHERE split = 'test'
UNION ALL SELECT 'mixed', lambda_value, rmse FROM sweep WHERE is_best
UNION ALL SELECT 'sum', lambda_value, rmse FROM sums WHERE is_best"""

_FOLD_TRIALS = """
    SELECT *, (trial // 5)::DOUBLE AS lam, true AS mixed, fold != trial % 5 AS is_train
    FROM (SELECT *, unnest(range(55)) AS trial FROM folded)"""

CROSS_VALIDATED_ERRORS = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE},
folded AS MATERIALIZED (
    SELECT *, ('0x' || md5('2024:' || user_id || ':' || movie_id)[:8])::BIGINT % 5 AS fold
    FROM ({with_model_keys_sql("valid")})),
{fit_model_cte("model", _FOLD_TRIALS)},
errors AS (
    SELECT trial // 5 AS lam, sqrt(avg(r5 * r5) FILTER (NOT is_train)) AS rmse
    FROM range(55) AS grid(trial) LEFT JOIN model USING (trial) GROUP BY trial)
SELECT lam::INTEGER AS lambda_value, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse,
    max(rmse) AS max_rmse, row_number() OVER (ORDER BY avg(rmse), lam) = 1 AS is_best
FROM errors GROUP BY lam"""
