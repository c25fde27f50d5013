"""DuckDB SQL equivalents of the text ingestion jobs."""

from halfstar.plans.common_sql import IS_VALID


def _field_sql(position: int) -> str:
    return f"trim(string_split(line, '::')[{position}], ' ' || chr(9))"


def _integer_field_sql(position: int) -> str:
    field = _field_sql(position)
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_RATINGS_CTE = f"""
parsed AS (
    SELECT line_id, file_name, line, {_integer_field_sql(1)} AS user_id, {_integer_field_sql(2)} AS movie_id,
        CASE WHEN regexp_full_match({_field_sql(3)}, '{_DECIMAL_PATTERN}')
            AND isfinite(try_cast({_field_sql(3)} AS DOUBLE))
            THEN try_cast({_field_sql(3)} AS DOUBLE) END AS rating,
        {_integer_field_sql(4)} AS ts
    FROM rating_lines)"""

TYPED_RATINGS = (
    f"WITH {PARSED_RATINGS_CTE} SELECT user_id, movie_id, rating, ts FROM parsed"
)

VALID_TYPED_RATINGS = f"{TYPED_RATINGS} WHERE {IS_VALID}"

TYPED_MOVIES = f"""
SELECT {_integer_field_sql(1)} AS movie_id,
    string_split(line, '::')[2] AS title, string_split(line, '::')[3] AS genres
FROM movie_lines"""

RATING_FACTS = f"""
WITH {PARSED_RATINGS_CTE},
catalogue AS (
    SELECT * FROM ({TYPED_MOVIES})
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1)
SELECT user_id, movie_id, rating, ts, title, genres
FROM parsed LEFT JOIN catalogue USING (movie_id)"""

FILE_SUMMARIES = f"""
WITH {PARSED_RATINGS_CTE}
SELECT file_name, count(*) AS n_rows, count(*) FILTER ({IS_VALID}) AS n_valid,
    coalesce(sum(rating) FILTER ({IS_VALID}), 0) AS rating_sum
FROM parsed GROUP BY file_name"""

REJECTED_LINES = f"""
WITH {PARSED_RATINGS_CTE}
SELECT line_id, file_name, line,
    CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN len(string_split(line, '::')) < 4 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN movie_id IS NULL THEN 'bad_movie_id'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN ts IS NULL THEN 'bad_ts'
        ELSE 'off_scale' END AS reason
FROM parsed WHERE NOT ({IS_VALID})"""
