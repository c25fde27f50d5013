"""DuckDB SQL equivalents of the data profiling jobs."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    EXPLODE_GENRES,
    REVIEW_WEEK,
    VALID_RATINGS_CTE,
    round_half_even_sql,
)

OVERVIEW = """
SELECT count(*) AS n_rows, 4 AS n_columns,
    (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_users,
    (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings)) AS n_movies,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings"""

NULL_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows
FROM ratings LEFT JOIN movies USING (movie_id)"""
    for name in ("user_id", "movie_id", "rating", "ts", "title", "genres")
)

VALUE_SHARES = """
WITH counts AS (SELECT rating, count(*) AS n_ratings FROM ratings GROUP BY rating)
SELECT *, n_ratings / (SELECT count(*) FROM ratings) AS share,
    rating IS NOT NULL
        AND n_ratings = (SELECT max(n_ratings) FROM counts WHERE rating IS NOT NULL) AS is_most_used
FROM counts"""

STAR_SHARES = """
WITH rated AS (
    SELECT CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole'
        WHEN rating IN (0.5, 1.5, 2.5, 3.5, 4.5) THEN 'half' ELSE 'other' END AS kind
    FROM ratings)
SELECT kinds.kind, count(rated.kind) AS n_ratings,
    count(rated.kind) / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM (VALUES ('whole'), ('half'), ('other')) AS kinds(kind)
LEFT JOIN rated ON rated.kind = kinds.kind GROUP BY kinds.kind"""

TOP_TITLES = """
SELECT title, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS rank
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY title QUALIFY rank <= 10"""

MOST_ACTIVE_USERS = """
SELECT user_id, count(*) AS n_ratings FROM ratings WHERE user_id IS NOT NULL
GROUP BY user_id QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1"""

LOW_ACTIVITY = f"WITH {VALID_RATINGS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{entity}' AS entity, count(*) AS n_entities, count(*) FILTER ({predicate}) AS n_low,
    coalesce(sum(n) FILTER ({predicate}), 0)::BIGINT AS n_low_ratings
FROM (SELECT count(*) AS n FROM valid GROUP BY {entity}_id)"""
    for entity, predicate in (("movie", "n = 1"), ("user", "n < 10"))
)

MOVIE_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
    rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM valid LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""

USER_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating
FROM valid GROUP BY user_id"""

FREQUENT_USER_MEANS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid GROUP BY user_id HAVING count(*) >= 100"""

GENRE_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT genre, count(*) AS n_ratings,
    {round_half_even_sql("round(100 * sum(rating) / count(*), 10)", 100)} AS mean_rating
FROM (SELECT rating, {EXPLODE_GENRES} AS genre FROM valid LEFT JOIN movies USING (movie_id))
GROUP BY genre"""

RELEASE_YEAR_STATS = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}
SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid LEFT JOIN attributes USING (movie_id) GROUP BY release_year"""

REVIEW_WEEK_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT review_week, DATE '1970-01-01' + (review_week // 86400)::INTEGER AS week_date,
    count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT rating, {REVIEW_WEEK} AS review_week FROM valid) GROUP BY review_week"""
