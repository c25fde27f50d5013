"""DuckDB reference queries for the catalogue jobs."""

from halfstar.plans.common_sql import ATTRIBUTES_CTE, REVIEW_WEEK, VALID_RATINGS_CTE

NAMES_AND_YEARS = (
    f"WITH {ATTRIBUTES_CTE} SELECT movie_id, name, release_year FROM attributes"
)

GENRE_ROWS = """
SELECT movie_id, unnest(range(1, len(pieces) + 1))::INTEGER AS genre_no, unnest(pieces) AS genre
FROM (SELECT movie_id, coalesce(string_split(genres, '|'), [NULL]) AS pieces FROM movies)"""

RATING_FEATURES = f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}
SELECT valid.*, name, genres, release_year, {REVIEW_WEEK} AS review_week
FROM valid LEFT JOIN attributes USING (movie_id)"""
