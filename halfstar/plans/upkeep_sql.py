"""DuckDB reference queries for the integrity check, append and merge jobs."""

from halfstar.plans.common_sql import VALID_EVENTS_CTE, VALID_RATINGS_CTE

VIOLATION_COUNTS = """
SELECT 'null_field' AS check_name, count(*) AS n_found FROM ratings
WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating < 0.5 OR rating > 5
UNION ALL SELECT 'between_steps', count(*) FROM ratings
WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 != floor(rating * 2)
UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row',
    (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_pair', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'shared_title', count(*) FROM movies
WHERE title IN (SELECT title FROM movies GROUP BY title HAVING count(*) > 1)"""

APPENDED_RATINGS = """
SELECT user_id, movie_id, rating, ts, 'history' AS origin FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, 'feed' FROM (SELECT DISTINCT * FROM rating_feed) AS event
WHERE NOT EXISTS (
    SELECT 1 FROM ratings
    WHERE ratings.user_id IS NOT DISTINCT FROM event.user_id
        AND ratings.movie_id IS NOT DISTINCT FROM event.movie_id
        AND ratings.rating IS NOT DISTINCT FROM event.rating
        AND ratings.ts IS NOT DISTINCT FROM event.ts)"""

MERGED_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE},
versions AS (
    SELECT *, true AS is_stored FROM valid
    UNION ALL SELECT user_id, movie_id, rating, ts, false FROM valid_events)
SELECT user_id, movie_id, rating, ts,
    CASE WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, is_stored DESC) = 1"""

CHANGED_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE},
stored AS (SELECT user_id, movie_id, max(struct_pack(ts, rating)) AS was FROM valid GROUP BY ALL),
delivered AS (
    SELECT user_id, movie_id, max(struct_pack(ts, rating)) AS came FROM valid_events GROUP BY ALL)
SELECT user_id, movie_id,
    was.rating AS old_rating, was.ts AS old_ts, came.rating AS new_rating, came.ts AS new_ts
FROM delivered LEFT JOIN stored USING (user_id, movie_id)
WHERE was IS NULL OR came > was"""

DENSE_CORE = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
peeled AS (
    SELECT 0 AS step, user_id, movie_id, NULL::BIGINT AS n_before FROM valid
    UNION ALL
    SELECT step + 1, user_id, movie_id, count(*) OVER () FROM peeled
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
        AND count(*) OVER (PARTITION BY movie_id) >= 2
        AND count(*) OVER () IS DISTINCT FROM n_before),
settled AS (SELECT * FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = n_before)
SELECT *, (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM settled) AS in_core FROM valid"""

RATINGS_WITH_MOVIE_MEANS = f"""
WITH {VALID_RATINGS_CTE}
SELECT valid.*, title, genres, count(*) OVER movie AS n_ratings, avg(rating) OVER movie mean_rating
FROM valid LEFT JOIN movies USING (movie_id) WINDOW movie AS (PARTITION BY movie_id)"""

EVENT_NOVELTY = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE}
SELECT event_id, user_id, movie_id, rating, ts,
    CASE WHEN (user_id, movie_id, rating, ts) IN (SELECT (user_id, movie_id, rating, ts) FROM valid)
            THEN 'resent'
        WHEN (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM valid) THEN 'rerated'
        WHEN user_id IN (SELECT user_id FROM valid)
            THEN if(movie_id IN (SELECT movie_id FROM valid), 'new_pair', 'new_movie')
        ELSE if(movie_id IN (SELECT movie_id FROM valid), 'new_user', 'new_both') END AS novelty
FROM valid_events"""

BACKFILLED_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE},
starts AS (
    SELECT min(received_ts) + (max(received_ts) + 1 - min(received_ts)) * no // 10 AS start
    FROM valid_events, range(10) AS spans(no) GROUP BY no),
versions AS (
    SELECT *, 0 AS delivery_no FROM valid
    UNION ALL
    SELECT user_id, movie_id, rating, ts,
        (SELECT count(*)::INTEGER FROM starts WHERE start <= received_ts)
    FROM valid_events)
SELECT user_id, movie_id, rating, ts,
    CASE WHEN delivery_no = 0 THEN 'kept'
        WHEN delivery_no > min(delivery_no) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    delivery_no
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, delivery_no) = 1"""
