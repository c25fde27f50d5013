"""DuckDB SQL equivalents of the sampling and splitting jobs."""

from halfstar.plans.common_sql import (
    VALID_EVENTS_CTE,
    NESTED_SPLIT_CTE,
    OUTER_SPLIT_CTE,
    REVIEW_WEEK,
    VALID_RATINGS_CTE,
    drawn,
)

STRATIFIED_SAMPLE = f"""
WITH {VALID_RATINGS_CTE}, {drawn("fifth", "valid", 5, 2024)}
SELECT user_id, movie_id, rating, ts, stratum FROM fifth WHERE candidate"""

DEV_AND_HOLDOUT = f"""
WITH {OUTER_SPLIT_CTE}
SELECT user_id, movie_id, rating, ts, if(held_out, 'holdout', 'dev') AS split,
    candidate AND NOT held_out AS returned
FROM outer_split"""

TRAIN_TEST_AND_HOLDOUT = f"WITH {NESTED_SPLIT_CTE} SELECT * FROM nested"

SPLIT_COVERAGE = f"""
WITH {NESTED_SPLIT_CTE},
keyed AS (SELECT *, {REVIEW_WEEK} AS week, user_id || ':' || movie_id AS pair FROM nested),
train AS (SELECT * FROM keyed WHERE split = 'train')
SELECT split, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)) AS n_unseen_user,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM train)) AS n_unseen_movie,
    count(*) FILTER (week NOT IN (SELECT week FROM train)) AS n_unseen_week,
    count(*) FILTER (pair IN (SELECT pair FROM train)) AS n_pair_in_train
FROM keyed GROUP BY split"""

FEED_TEST_SET = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE}
SELECT *, if(known_user AND known_movie, 'test', 'train') AS split
FROM (
    SELECT event_id, user_id, movie_id, rating, ts,
        user_id IN (SELECT user_id FROM valid) AS known_user,
        movie_id IN (SELECT movie_id FROM valid) AS known_movie
    FROM valid_events)"""
