"""DuckDB SQL for the exploration report's summary metrics."""

from halfstar.plans.common_sql import DEV_CTE, round_half_even_sql


def _count(name: str, query: str) -> str:
    return f"SELECT '{name}', n::DOUBLE, format('{{:,}}', n::BIGINT) FROM ({query}) AS found(n)"


def _rating_metric_sql(name: str, query: str) -> str:
    return f"SELECT '{name}', x, rtrim(rtrim(x::VARCHAR, '0'), '.') FROM (SELECT ({query}) AS x)"


def _percent_metric_sql(name: str, query: str, decimals: int) -> str:
    percent = round_half_even_sql(f"{100 * 10**decimals} * n / total", 10**decimals)
    return f"""
    SELECT '{name}', n / total, format('{{:.{decimals}f}}%', {percent})
    FROM (SELECT ({query}) AS n, (SELECT nullif(count(*), 0) FROM dev) AS total)"""


_WHOLE_STAR_COUNT = "SELECT count(*) FROM dev WHERE rating IN (1, 2, 3, 4, 5)"
_HALF_STAR_COUNT = "SELECT count(*) FROM dev WHERE rating IN (0.5, 1.5, 2.5, 3.5, 4.5)"
_METRICS_UNION = " UNION ALL ".join(
    [
        _count("n_ratings", "SELECT count(*) FROM dev"),
        _count("n_users", "SELECT count(*) FROM by_user"),
        _count("n_movies", "SELECT count(*) FROM by_movie"),
        _rating_metric_sql("min_rating", "SELECT min(rating) FROM dev"),
        _rating_metric_sql("max_rating", "SELECT max(rating) FROM dev"),
        _rating_metric_sql(
            "top_rating", "SELECT rating FROM by_value ORDER BY n DESC, rating LIMIT 1"
        ),
        _percent_metric_sql("top_share", "SELECT max(n) FROM by_value", 2),
        _count("n_whole", _WHOLE_STAR_COUNT),
        _percent_metric_sql("whole_share", _WHOLE_STAR_COUNT, 1),
        _count("n_half", _HALF_STAR_COUNT),
        _percent_metric_sql("half_share", _HALF_STAR_COUNT, 1),
        _count("movies_rated_once", "SELECT count(*) FROM by_movie WHERE n = 1"),
        _count("users_under_ten", "SELECT count(*) FROM by_user WHERE n < 10"),
        _count("most_by_one_user", "SELECT coalesce(max(n), 0) FROM by_user"),
    ]
)

HEADLINE_FIGURES = f"""
WITH {DEV_CTE},
by_user AS (SELECT count(*) AS n FROM dev GROUP BY user_id),
by_movie AS (SELECT count(*) AS n FROM dev GROUP BY movie_id),
by_value AS (SELECT rating, count(*) AS n FROM dev GROUP BY rating)
SELECT * FROM ({_METRICS_UNION}) AS figures(figure, amount, shown)"""
