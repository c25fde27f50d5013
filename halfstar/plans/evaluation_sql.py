"""DuckDB reference queries for the models' error metrics and test predictions."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    VALID_EVENTS_CTE,
    EXPLODE_GENRES,
    NESTED_SPLIT_CTE,
    PLAIN_MODEL_CTE,
    SHRUNK_MODEL_CTE,
    STUDY_ROWS_CTE,
    TERMS,
    VALID_RATINGS_CTE,
    fit_model_cte,
    single_trial_sql,
    predictions_cte,
    with_model_keys_sql,
)

NAIVE_ERRORS = f"WITH {NESTED_SPLIT_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{method}' AS method, {prediction} AS prediction, count(*) FILTER (split = 'test') AS n_test,
    sqrt(avg((rating - {prediction}) ^ 2) FILTER (split = 'train')) AS train_rmse,
    sqrt(avg((rating - {prediction}) ^ 2) FILTER (split = 'test')) AS test_rmse
FROM nested"""
    for method, prediction in (
        ("mean", "(SELECT avg(rating) FROM nested WHERE split = 'train')"),
        ("constant", "2.5::DOUBLE"),
    )
)

ERRORS_BY_STEP = f"WITH {STUDY_ROWS_CTE}, {PLAIN_MODEL_CTE}" + " UNION ALL ".join(f"""
SELECT {k} AS step, '{term}' AS term,
    sqrt(avg(r{k} * r{k}) FILTER (split = 'train')) AS train_rmse,
    sqrt(avg(r{k} * r{k}) FILTER (split = 'test')) AS test_rmse,
    count(*) FILTER (split = 'test' AND b{k} IS NULL) AS n_unseen
FROM plain""" for k, term in enumerate(TERMS, 1))

TEST_PREDICTIONS = f"""
WITH {STUDY_ROWS_CTE}, {PLAIN_MODEL_CTE}
SELECT user_id, movie_id, rating, ts, mu + b1 AS with_movie, with_movie + b2 AS with_user,
    with_user + b3 AS with_genres, with_genres + b4 AS with_year, with_year + b5 AS with_week
FROM plain WHERE split = 'test'"""

ERRORS_BY_GENRE = f"""
WITH {STUDY_ROWS_CTE}, {SHRUNK_MODEL_CTE}
SELECT genre, count(*) AS n_test, avg(-r5) AS mean_error, sqrt(avg(r5 * r5)) AS rmse,
    sqrt(avg(r0 * r0)) AS baseline_rmse
FROM (SELECT r0, r5, {EXPLODE_GENRES} AS genre FROM shrunk WHERE split = 'test') GROUP BY genre"""

ERRORS_BY_SUPPORT = f"""
WITH {STUDY_ROWS_CTE}, {PLAIN_MODEL_CTE}, {SHRUNK_MODEL_CTE},
errors AS (
    SELECT user_id, movie_id, r5 AS plain_error, NULL AS shrunk_error
    FROM plain WHERE split = 'test'
    UNION ALL SELECT user_id, movie_id, NULL, r5 FROM shrunk WHERE split = 'test')
SELECT (10 ^ floor(log10(by_user.n + 0.5)))::BIGINT AS user_band,
    (10 ^ floor(log10(by_movie.n + 0.5)))::BIGINT AS movie_band, count(plain_error) AS n_test,
    sqrt(avg(plain_error ^ 2)) AS plain_rmse, sqrt(avg(shrunk_error ^ 2)) AS shrunk_rmse
FROM errors
JOIN plain_effects_1 AS by_movie ON by_movie.level = movie_id
JOIN plain_effects_2 AS by_user ON by_user.level = user_id
GROUP BY user_band, movie_band"""

CALIBRATION = f"""
WITH {STUDY_ROWS_CTE}, {SHRUNK_MODEL_CTE}
SELECT floor(2 * prediction + 0.5) / 2 AS predicted_stars, count(*) AS n_test,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(r5 * r5)) AS rmse,
    sqrt(avg((least(greatest(prediction, 0.5), 5) - rating) ^ 2)) AS clipped_rmse
FROM shrunk WHERE split = 'test' GROUP BY predicted_stars"""

_ERRORS_BY_COLD_START = """
SELECT b2 IS NOT NULL AS known_user, b1 IS NOT NULL AS known_movie, count(*) AS n_events,
    sqrt(avg(r5 * r5)) AS rmse, sqrt(avg(r0 * r0)) AS baseline_rmse
FROM scored GROUP BY known_user, known_movie"""

ERRORS_ON_LATEST_WEEKS = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE},
counted AS (
    SELECT *, 100 * count(*) OVER (ORDER BY review_week) >= 99 * count(*) OVER () AS is_last_percent
    FROM ({with_model_keys_sql("valid")})),
horizon AS (SELECT min(review_week) + 365 * 86400 FROM counted WHERE is_last_percent),
dated AS (
    SELECT *, 10 * count(*) OVER (ORDER BY review_week DESC) <= count(*) OVER () AS is_latest
    FROM counted WHERE review_week <= (SELECT * FROM horizon)),
{fit_model_cte("model", single_trial_sql("dated", "NOT is_latest"))},
scored AS (SELECT * FROM model WHERE is_latest)
SELECT *, (SELECT max(review_week) FROM dated WHERE NOT is_latest) AS last_trained_week
FROM ({_ERRORS_BY_COLD_START})"""

ERRORS_ON_FEED = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}, {VALID_EVENTS_CTE},
fresh AS (SELECT * FROM valid_events ANTI JOIN ratings USING (user_id, movie_id, rating, ts)),
{predictions_cte("scored", "fresh", "event_id")}
{_ERRORS_BY_COLD_START}"""
