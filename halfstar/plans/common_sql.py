"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These implement each rule as simply as possible, ignoring scalability, to provide an independent
check on the Spark jobs. Constants ending in ``_CTE`` are common table expressions.
"""

IS_VALID = """
    user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5"""

VALID_RATINGS_CTE = (
    f"valid AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE {IS_VALID})"
)

VALID_EVENTS_CTE = (
    f"valid_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"
)

REVIEW_WEEK = "(floor((ts + 43200) / 604800.0::DOUBLE)::BIGINT * 604800 + 259200)"

EXPLODE_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"

ATTRIBUTES_CTE = r"""
attributes AS (
    SELECT movie_id, genres,
        regexp_replace(stripped, ' \([0-9 -]*\)$', '') AS name,
        CASE WHEN regexp_full_match(first_year, ' *-?[0-9]+ *')
            THEN try_cast(trim(first_year) AS INTEGER) END AS release_year
    FROM (
        SELECT *,
            regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
            regexp_extract(stripped, ' \(([0-9 -]*)\)$', 1) AS years,
            if(length(years) > 4, split_part(years, '-', 1), years) AS first_year
        FROM movies))"""

TERMS = ("movie_id", "user_id", "genres", "release_year", "review_week")


def round_half_even_sql(scaled: str, scale: int) -> str:
    """Build SQL that rounds ``scaled`` to an integer (half to even) and divides by ``scale``."""
    rounded = f"if(({scaled}) - floor({scaled}) = 0.5, 2 * round(({scaled}) / 2), round({scaled}))"
    return f"({rounded} / {scale})"


def with_model_keys_sql(source: str) -> str:
    """Build a query that adds genres, release year and review week to ``source``."""
    return f"""
    SELECT {source}.*, genres, release_year, {REVIEW_WEEK} AS review_week
    FROM {source} LEFT JOIN attributes USING (movie_id)"""


def drawn(name: str, source: str, denominator: int, seed: int) -> str:
    """Build split CTE ``name``: ``source`` with ``stratum``, ``candidate`` and ``held_out``."""
    return f"""
{name}_strata AS (
    SELECT user_id, movie_id, rating, ts,
        greatest(1, (SELECT count(DISTINCT q) FROM (
            SELECT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS q FROM {source})
            WHERE q < rows.rating))::INTEGER AS stratum
    FROM {source} AS rows),
{name}_marked AS MATERIALIZED (
    SELECT *, row_number() OVER (
            PARTITION BY stratum ORDER BY md5('{seed}:' || user_id || ':' || movie_id), ts, rating
        ) <= (count(*) OVER (PARTITION BY stratum) + {denominator - 1}) // {denominator} AS candidate
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *, candidate
        AND user_id IN (SELECT user_id FROM {name}_marked WHERE NOT candidate)
        AND movie_id IN (SELECT movie_id FROM {name}_marked WHERE NOT candidate) AS held_out
    FROM {name}_marked)"""


def fit_model_cte(
    name: str, source: str, mu: str = "avg(rating) FILTER (is_train)"
) -> str:
    """Build CTEs that fit the five effects per ``trial`` on the ``is_train`` rows of ``source``.

    ``source`` must also provide each trial's ``lam`` and ``mixed`` shrinkage flag. Defines
    ``<name>_effects_<k>`` per term, and ``name``: every row with ``mu``, the effects ``b1`` to
    ``b5`` (null for unseen keys), and the residuals ``r0`` to ``r5``.
    """
    ctes = [
        f"{name}_rows AS NOT MATERIALIZED ({source})",
        f"{name}_means AS (SELECT trial, {mu} AS mu FROM {name}_rows GROUP BY trial)",
        f"{name}_0 AS NOT MATERIALIZED (SELECT *, rating - mu AS r0"
        f" FROM {name}_rows JOIN {name}_means USING (trial))",
    ]
    for k, term in enumerate(TERMS, 1):
        numerator = (
            f"if(mixed, avg(r{k - 1}), sum(r{k - 1}))" if k > 3 else f"sum(r{k - 1})"
        )
        ctes.append(f"""
{name}_effects_{k} AS MATERIALIZED (
    SELECT trial, {term} AS level, count(*) AS n, {numerator} / (count(*) + lam) AS effect
    FROM {name}_{k - 1} WHERE is_train GROUP BY trial, lam, mixed, {term}),
{name}_{k} AS NOT MATERIALIZED (
    SELECT rows.*, effect AS b{k}, r{k - 1} - coalesce(effect, 0) AS r{k}
    FROM {name}_{k - 1} AS rows LEFT JOIN {name}_effects_{k} AS known
        ON known.trial = rows.trial AND level IS NOT DISTINCT FROM {term})""")
    effects = " + ".join(f"coalesce(b{k}, 0)" for k in range(1, 6))
    return ",\n".join(
        [*ctes, f"{name} AS (SELECT *, mu + {effects} AS prediction FROM {name}_5)"]
    )


def single_trial_sql(
    source: str, is_train: str, lam: str = "4.7", mixed: bool = True
) -> str:
    """Build a query that turns ``source`` into a single-trial input for :func:`fit_model_cte`."""
    return f"""
    SELECT *, 0 AS trial, ({lam})::DOUBLE AS lam, {mixed} AS mixed, {is_train} AS is_train
    FROM {source}"""


def predictions_cte(name: str, source: str, id_col: str) -> str:
    """Build CTE ``name``: ``source`` scored by the regularized model fit on all valid ratings."""
    return f"""
{name}_union AS (
    SELECT NULL::BIGINT AS row_id, * FROM valid
    UNION ALL SELECT {id_col}, user_id, movie_id, rating, ts FROM {source}),
{name}_keyed AS ({with_model_keys_sql(f"{name}_union")}),
{fit_model_cte(f"{name}_model", single_trial_sql(f"{name}_keyed", "row_id IS NULL"))},
{name} AS (SELECT *, row_id AS {id_col} FROM {name}_model WHERE NOT is_train)"""


OUTER_SPLIT_CTE = f"{VALID_RATINGS_CTE}, {drawn('outer_split', 'valid', 10, 1)}"

DEV_CTE = f"{OUTER_SPLIT_CTE}, dev AS (SELECT * FROM outer_split WHERE NOT held_out)"

NESTED_SPLIT_CTE = f"""{DEV_CTE}, {drawn("inner_split", "dev", 5, 2024)},
nested AS (
    SELECT user_id, movie_id, rating, ts, if(held_out, 'test', 'train') AS split FROM inner_split
    UNION ALL SELECT user_id, movie_id, rating, ts, 'holdout' FROM outer_split WHERE held_out)"""

STUDY_ROWS_CTE = f"{NESTED_SPLIT_CTE}, {ATTRIBUTES_CTE}, study AS MATERIALIZED ({with_model_keys_sql('nested')})"

IS_TRAIN = "split = 'train'"

PLAIN_MODEL_CTE = fit_model_cte(
    "plain", single_trial_sql("study", IS_TRAIN, lam="0", mixed=False)
)

SHRUNK_MODEL_CTE = fit_model_cte("shrunk", single_trial_sql("study", IS_TRAIN))


def lambda_sweep_cte(name: str, mixed: bool) -> str:
    """Build CTE ``name``: the test RMSE for each of the 101 lambdas, with the best one flagged."""
    trials = f"""
    SELECT *, trial / 10::DOUBLE AS lam, {mixed} AS mixed, {IS_TRAIN} AS is_train
    FROM study, range(101) AS grid(trial) WHERE split != 'holdout'"""
    return f"""{fit_model_cte(f"{name}_model", trials)},
{name} AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY rmse, lambda_no) = 1 AS is_best
    FROM (
        SELECT trial::INTEGER AS lambda_no, trial / 10::DOUBLE AS lambda_value,
            sqrt(avg(r5 * r5) FILTER (NOT is_train)) AS rmse
        FROM range(101) AS grid(trial) LEFT JOIN {name}_model USING (trial) GROUP BY trial))"""


LAMBDA_SWEEP_CTE = lambda_sweep_cte("sweep", mixed=True)
