"""DuckDB SQL for predictions, recommendations and per-genre rankings."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    VALID_RATINGS_CTE,
    fit_model_cte,
    single_trial_sql,
    predictions_cte,
    with_model_keys_sql,
)

REQUEST_PREDICTIONS_CTE = f"""{VALID_RATINGS_CTE}, {ATTRIBUTES_CTE},
requests AS (SELECT *, NULL::DOUBLE AS rating FROM score_requests),
{predictions_cte("answers", "requests", "request_id")}"""

REQUEST_PREDICTIONS = f"""
WITH {REQUEST_PREDICTIONS_CTE}
SELECT request_id, prediction, (5 - list_count([b1, b2, b3, b4, b5]))::INTEGER AS n_unseen
FROM answers"""

PREDICTION_PARTS = f"""
WITH {REQUEST_PREDICTIONS_CTE}
SELECT request_id, mu, b1 AS movie_id_effect, b2 AS user_id_effect, b3 AS genres_effect,
    b4 AS release_year_effect, b5 AS review_week_effect, prediction
FROM answers"""

# Rank on scores rounded to 12 decimals so floating-point summation order cannot break a true tie.
RECOMMENDATIONS = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}, features AS ({with_model_keys_sql("valid")}),
{fit_model_cte("model", single_trial_sql("features", "true"))},
offers AS (
    SELECT movie_id, min(mu + b1 + b3 + b4) AS movie_score
    FROM model SEMI JOIN movies USING (movie_id) GROUP BY movie_id),
chart AS (
    SELECT *, row_number() OVER (ORDER BY round(movie_score, 12) DESC, movie_id) AS place
    FROM offers),
candidates AS (
    SELECT level AS user_id, movie_id, place, movie_score + effect AS score
    FROM model_effects_2 JOIN chart ON place <= n + 10)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS rank,
    movie_id, score
FROM candidates ANTI JOIN valid USING (user_id, movie_id) QUALIFY rank <= 10"""

GENRE_CHARTS = f"""
WITH {VALID_RATINGS_CTE},
scores AS (
    SELECT movie_id, count(*) AS n_ratings,
        mu + (sum(rating) - count(*) * mu) / (count(*) + 4.7) AS score
    FROM valid, (SELECT avg(rating) AS mu FROM valid) GROUP BY movie_id, mu),
labelled AS (
    SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, movie_id, title, n_ratings, score,
    rank() OVER (PARTITION BY genre ORDER BY score DESC)::INTEGER AS rank
FROM scores JOIN labelled USING (movie_id) WHERE genre != '' QUALIFY rank <= 10"""
