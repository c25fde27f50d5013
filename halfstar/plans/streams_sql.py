"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    VALID_EVENTS_CTE,
    REVIEW_WEEK,
    VALID_RATINGS_CTE,
    predictions_cte,
    with_model_keys_sql,
)
from halfstar.plans.fitting_sql import CENTRED_RATINGS_CTE
from halfstar.plans.serving_sql import REQUEST_PREDICTIONS_CTE

EVENT_FEATURES = f"""
WITH {ATTRIBUTES_CTE}, {VALID_EVENTS_CTE}
SELECT * EXCLUDE (received_ts) FROM ({with_model_keys_sql("valid_events")})"""

LATEST_RATINGS = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, movie_id, rating, ts FROM valid_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1"""

WEEKLY_RATINGS = f"""
WITH {VALID_EVENTS_CTE}
SELECT review_week, count(*) AS n_ratings, avg(rating) AS mean_rating,
    count(*) FILTER (received_ts >= review_week + 302400) AS n_late
FROM (SELECT *, {REVIEW_WEEK} AS review_week FROM valid_events) GROUP BY review_week"""

FEED_TOP_TITLES = f"""
WITH {VALID_EVENTS_CTE}
SELECT title, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS rank
FROM valid_events LEFT JOIN movies USING (movie_id) GROUP BY title QUALIFY rank <= 10"""

CURRENT_MOVIE_EFFECTS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE},
pooled AS (
    SELECT movie_id, rating, false AS is_new FROM valid
    UNION ALL SELECT movie_id, rating, true FROM valid_events)
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (is_new) AS n_new,
    avg(rating) AS mean_rating,
    sum(rating - (SELECT avg(rating) FROM pooled)) / (count(*) + 4.7) AS shrunk_effect
FROM pooled GROUP BY movie_id"""

CURRENT_USER_EFFECTS = f"""
WITH {CENTRED_RATINGS_CTE}, {VALID_EVENTS_CTE},
pooled AS (
    SELECT user_id, movie_id, rating, false AS is_new FROM valid
    UNION ALL SELECT user_id, movie_id, rating, true FROM valid_events)
SELECT user_id, count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_new,
    sum(rating - (SELECT avg(rating) FROM valid) - coalesce(by_movie.shrunk_effect, 0))
        / (count(*) + 4.7) AS shrunk_effect
FROM pooled LEFT JOIN by_movie USING (movie_id) GROUP BY user_id HAVING bool_or(is_new)"""

SCORED_REQUESTS = f"WITH {REQUEST_PREDICTIONS_CTE} SELECT request_id, user_id, movie_id, prediction FROM answers"

DAILY_ERRORS = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}, {VALID_EVENTS_CTE}, {predictions_cte("scored", "valid_events", "event_id")},
days AS (
    SELECT DATE '1970-01-01' + floor(received_ts / 86400)::INTEGER AS received_date,
        count(*) AS n_events, sum(r5 * r5) AS squares
    FROM scored JOIN valid_events USING (event_id) GROUP BY received_date)
SELECT received_date, n_events, sqrt(squares / n_events) AS rmse,
    sqrt(sum(squares) OVER to_date / sum(n_events) OVER to_date) AS running_rmse,
    sqrt(squares / n_events) > 0.8649 AS misses_objective
FROM days WINDOW to_date AS (ORDER BY received_date)"""
