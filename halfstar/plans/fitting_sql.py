"""DuckDB SQL for the fitted effects."""

from halfstar.plans.common_sql import (
    ATTRIBUTES_CTE,
    TERMS,
    VALID_RATINGS_CTE,
    fit_model_cte,
    single_trial_sql,
    with_model_keys_sql,
)

CENTRED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
centred AS (SELECT *, rating - (SELECT avg(rating) FROM valid) AS r FROM valid),
by_movie AS (
    SELECT movie_id, count(*) AS n_ratings, avg(r) AS effect,
        sum(r) / (count(*) + 4.7) AS shrunk_effect
    FROM centred GROUP BY movie_id)"""

MOVIE_EFFECTS = f"WITH {CENTRED_RATINGS_CTE} SELECT * FROM by_movie"

USER_EFFECTS = f"""
WITH {CENTRED_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(r - by_movie.effect) AS effect,
    sum(r - by_movie.shrunk_effect) / (count(*) + 4.7) AS shrunk_effect
FROM centred JOIN by_movie USING (movie_id) GROUP BY user_id"""


def _all_effects_sql(penalty: str, mixed: bool) -> str:
    term_unions = "".join(
        f"\nUNION ALL SELECT '{term}', level::VARCHAR, n, effect FROM model_effects_{k}"
        for k, term in enumerate(TERMS, 1)
    )
    return f"""
WITH {VALID_RATINGS_CTE}, {ATTRIBUTES_CTE}, features AS ({with_model_keys_sql("valid")}),
{fit_model_cte("model", single_trial_sql("features", "true", penalty, mixed))}
SELECT 'mu' AS term, NULL::VARCHAR AS level, count(*) AS n_ratings, avg(rating) AS effect
FROM valid {term_unions}"""


UNSHRUNK_EFFECTS = _all_effects_sql("0", mixed=False)

SHRUNK_EFFECTS = _all_effects_sql("4.7", mixed=True)
