"""DuckDB reference queries for the chart jobs."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE
from halfstar.plans.profile_sql import RELEASE_YEAR_STATS


def _histogram_sql(values_sql: str, count_col: str, edge: str = "{}") -> str:
    return f"""
WITH {VALID_RATINGS_CTE},
points AS MATERIALIZED ({values_sql}),
scale AS (
    SELECT (max(x) - min(x)) / 29 AS w,
        if(w = 0, min(x), (floor(round(min(x) / w - 0.5, 11)) + 0.5) * w) AS origin
    FROM points),
counts AS (
    SELECT if(w = 0, 0, greatest(ceil((x - origin) / w - 1e-8) - 1, 0))::INTEGER AS bin,
        count(*) AS n
    FROM points, scale GROUP BY bin),
bins AS (SELECT unnest(range(max(bin) + 1))::INTEGER AS bin FROM counts)
SELECT bin, {edge.format("origin + bin * w")} AS lower_edge,
    {edge.format("origin + (bin + 1) * w")} AS upper_edge, coalesce(n, 0) AS {count_col}
FROM scale, bins LEFT JOIN counts USING (bin)"""


RATING_HISTOGRAM = f"""
WITH {VALID_RATINGS_CTE},
scale AS (SELECT 2 * floor((round(min(rating) * 10, 11) - 1) / 2) + 1 AS tenths FROM valid),
counts AS (
    SELECT greatest(ceil((round(rating * 10, 11) - tenths) / 2) - 1, 0)::INTEGER AS bin,
        count(*) AS n
    FROM valid, scale GROUP BY bin),
bins AS (SELECT unnest(range(max(bin) + 1))::INTEGER AS bin FROM counts)
SELECT bin, (tenths + 2 * bin) / 10 AS lower_edge, (tenths + 2 * bin + 2) / 10 AS upper_edge,
    coalesce(n, 0) AS n_ratings
FROM scale, bins LEFT JOIN counts USING (bin)"""

MOVIE_MEAN_HISTOGRAM = _histogram_sql(
    "SELECT avg(rating) AS x FROM valid GROUP BY movie_id", "n_movies"
)

USER_MEAN_HISTOGRAM = _histogram_sql(
    "SELECT avg(rating) AS x FROM valid GROUP BY user_id", "n_users"
)

USER_ACTIVITY_HISTOGRAM = _histogram_sql(
    "SELECT log10(count(*)) AS x FROM valid GROUP BY user_id",
    "n_users",
    edge="pow(10, {})",
)

MOVIE_EFFECT_HISTOGRAM = _histogram_sql(
    "SELECT avg(rating) - (SELECT avg(rating) FROM valid) AS x FROM valid GROUP BY movie_id",
    "n_movies",
)

RELEASE_YEAR_TREND = f"""
WITH years AS (SELECT * FROM ({RELEASE_YEAR_STATS}) WHERE release_year IS NOT NULL),
extent AS (SELECT min(release_year) AS low, max(release_year) AS high, count(*) AS n FROM years),
offsets AS (
    SELECT point_no, low + point_no * (high - low) / 79::DOUBLE AS year_at,
        release_year - year_at AS d, mean_rating AS y, n
    FROM years, extent, range(80) AS points(point_no)),
reaches AS (
    SELECT point_no, list(abs(d) ORDER BY abs(d))[3 * n // 4] AS h
    FROM offsets GROUP BY point_no, n),
moments AS (
    SELECT point_no, year_at, count(*) FILTER (w > 0) AS n_weighted,
        sum(w) AS s0, sum(w * d) AS s1, sum(w * d ^ 2) AS s2, sum(w * d ^ 3) AS s3,
        sum(w * d ^ 4) AS s4, sum(w * y) AS t0, sum(w * d * y) AS t1, sum(w * d ^ 2 * y) AS t2
    FROM (
        SELECT *, if(abs(d) < h, (1 - (abs(d) / h) ^ 3) ^ 3, 0) AS w
        FROM offsets JOIN reaches USING (point_no))
    GROUP BY point_no, year_at)
SELECT point_no::INTEGER AS point_no, year_at,
    CASE WHEN n_weighted >= 3 THEN
        (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
        / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2))
    END AS trend
FROM moments"""

RELEASE_YEAR_RESIDUALS = f"""
WITH years AS (SELECT * FROM ({RELEASE_YEAR_STATS}) WHERE release_year IS NOT NULL),
offsets AS (
    SELECT own.release_year, other.release_year::DOUBLE - own.release_year AS d,
        other.mean_rating AS y
    FROM years AS own, years AS other),
reaches AS (
    SELECT release_year, list(abs(d) ORDER BY abs(d))[3 * count(*) // 4] AS h
    FROM offsets GROUP BY release_year),
weighted AS (
    SELECT *, if(abs(d) < h, (1 - (abs(d) / h) ^ 3) ^ 3, 0) AS w
    FROM offsets JOIN reaches USING (release_year)),
minors AS (
    SELECT release_year, count(*) FILTER (w > 0) AS n_weighted, sum(w) AS s0, sum(w * d) AS s1,
        sum(w * d ^ 2) AS s2, sum(w * d ^ 3) AS s3, sum(w * d ^ 4) AS s4,
        s2 * s4 - s3 * s3 AS a, s2 * s3 - s1 * s4 AS b, s1 * s3 - s2 * s2 AS c
    FROM weighted GROUP BY release_year),
fits AS (
    SELECT release_year, max(y) FILTER (d = 0) AS mean_rating, sum(k * y) AS trend,
        mean_rating - trend AS residual, max(k) FILTER (d = 0) AS leverage,
        sum(((d = 0)::INTEGER - k) ^ 2) AS freedom
    FROM (
        SELECT *,
            if(n_weighted >= 3, w * (a + b * d + c * d * d) / (a * s0 + b * s1 + c * s2), NULL) AS k
        FROM weighted JOIN minors USING (release_year))
    GROUP BY release_year)
SELECT * EXCLUDE (freedom),
    CASE WHEN freedom >= 1e-9 AND count(trend) OVER () = count(*) OVER ()
        THEN residual / nullif(sqrt(freedom * sum(residual ^ 2) OVER () / sum(freedom) OVER ()), 0)
    END AS std_residual
FROM fits"""
