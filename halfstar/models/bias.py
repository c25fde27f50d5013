"""Additive bias model: a rating is the global mean plus one effect per term.

Terms are fitted sequentially, once each, on the residuals of the preceding terms.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.buckets import bucket_columns
from halfstar.operators.features import (
    parse_movie_attributes,
    with_model_keys,
    with_review_week,
)
from halfstar.operators.joins import (
    SALT_COLUMN,
    SaltingSpec,
    LookupTable,
    fits_broadcast,
    laid_out,
    lookup_all,
    estimate_task_count,
)
from halfstar.operators.key_blocks import KeyBlocks, estimate_block_count, key_blocks
from halfstar.operators.profile import rating_totals
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.folder import OutputFolder
from halfstar.sources.workspace import materialize, materialize_with_metrics

ID_TERMS = ("movie_id", "user_id")
CONTEXT_TERMS = ("genres", "release_year", "review_week")
ALL_TERMS = ID_TERMS + CONTEXT_TERMS

# A missing value is informative for these terms, so null is a level with its own effect.
NULLABLE_TERMS = ("genres", "release_year")

# The study's lambda, and the terms for which it divides the mean (not the sum) by n + lambda.
STUDY_LAMBDA = 4.7
STUDY_DAMPED_TERMS = ("release_year", "review_week")

# Replaces a null review week where keys must be numeric; no week starts at this timestamp.
NULL_WEEK_SENTINEL = 1


@dataclass(frozen=True)
class Shrinkage:
    """Regularization settings that shrink effects with few ratings towards zero.

    The effect of a key with n rows is the sum of their residuals divided by n + ``penalty``. For
    the ``damped`` terms their mean is divided instead, which effectively disables the term.
    """

    penalty: float = 0.0
    damped: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.penalty >= 0:
            raise ValueError(
                f"the penalty must not be negative, but it is {self.penalty}"
            )

    @classmethod
    def mixed(cls, penalty: float = STUDY_LAMBDA) -> Self:
        """Return the study's shrinkage, which damps the release year and review week terms."""
        return cls(penalty, STUDY_DAMPED_TERMS)

    def effect(self, term: str, total: Column, n: Column) -> Column:
        return (total / n if term in self.damped else total) / (n + self.penalty)


NO_SHRINKAGE = Shrinkage()


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model: the global mean ``mu`` and one effects table per term.

    Each table has the term's key, ``n_ratings`` and ``effect``. ``mu`` is None if the training
    set was empty.
    """

    mu: float | None
    n_ratings: int
    shrinkage: Shrinkage
    effects: Mapping[str, DataFrame]

    @property
    def intercept(self) -> Column:
        return F.lit(self.mu).cast("double")

    def only(self, *terms: str) -> Self:
        """Return a copy of the model restricted to the given terms."""
        return replace(self, effects={term: self.effects[term] for term in terms})

    def with_effects(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add a ``<term>_effect`` column for every term, null for keys unseen in training.

        If ``df`` lacks the model keys, pass ``movies`` to join them in along with the movie effect.
        """
        lookups = [
            build_effect_lookup_side(term, table)
            for term, table in self.effects.items()
        ]
        return (
            lookup_all(df, lookups)
            if movies is None
            else with_model_keys(df, movies, lookups)
        )

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        movies: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unclipped prediction and ``n_unseen``, the number of terms with an unseen key.

        Unseen keys contribute 0, so every row gets a prediction.
        """
        effect_cols = [effect_column(term) for term in self.effects]
        unseen_sql = " + ".join(f"int({col} IS NULL)" for col in effect_cols)
        return (
            self.with_effects(df, movies)
            .withColumns(
                {
                    output_col: self.prediction(list(self.effects)),
                    "n_unseen": F.expr(unseen_sql),
                }
            )
            .drop(*effect_cols)
        )

    def prediction(self, terms: Sequence[str], *, strict: bool = False) -> Column:
        """Return ``mu`` plus the effect columns that :meth:`with_effects` adds for ``terms``.

        A missing effect is treated as 0, or makes the prediction null if ``strict`` is set.
        """
        template = "{}" if strict else "coalesce({}, 0D)"
        effects = (F.expr(template.format(effect_column(term))) for term in terms)
        return sum(effects, self.intercept)

    def with_residual(
        self, ratings: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``residual`` column: the rating minus its prediction."""
        residual = F.expr("rating - prediction AS residual")
        return self.predict(ratings, movies=movies).select(*ratings.columns, residual)

    def to_table(self) -> DataFrame:
        """Return all effects as rows of ``term``, ``level`` (key as a string), count and effect."""
        schema = "term STRING, level STRING, n_ratings BIGINT, effect DOUBLE"
        tables = [
            table.selectExpr(
                f"'{term}' AS term", f"string({term}) AS level", "n_ratings", "effect"
            )
            for term, table in self.effects.items()
        ]
        mean_df = create_local_df(
            tables[0].sparkSession, [("mu", None, self.n_ratings, self.mu)], schema
        )
        return reduce(DataFrame.unionByName, tables, mean_df)

    def save(self, folder: OutputFolder, name: str = "model") -> Self:
        """Publish the model atomically and return it reloaded from storage."""
        with folder.publishing(name) as staging:
            staging.write_all(self.effects)
            staging.write_json(
                "model.json",
                {
                    "mu": self.mu,
                    "n_ratings": self.n_ratings,
                    "lambda": self.shrinkage.penalty,
                    "damped_terms": self.shrinkage.damped,
                    "terms": {
                        term: table.schema.toDDL()
                        for term, table in self.effects.items()
                    },
                },
            )
        return self.load(folder, name)

    @classmethod
    def load(cls, folder: OutputFolder, name: str = "model") -> Self:
        model_dir = folder / name
        metadata = model_dir.read_json("model.json")
        shrinkage = Shrinkage(metadata["lambda"], tuple(metadata["damped_terms"]))
        effects = {
            term: model_dir.read(term, schema)
            for term, schema in metadata["terms"].items()
        }
        return cls(metadata["mu"], metadata["n_ratings"], shrinkage, effects)


def fit_effects(
    train: DataFrame,
    shrinkage: Shrinkage = NO_SHRINKAGE,
    terms: Sequence[str] = ALL_TERMS,
    mu: float | None = None,
    movies: DataFrame | None = None,
) -> BiasModel:
    """Fit the terms sequentially on valid ratings; see :func:`fit_bias_models`."""
    return fit_bias_models(train, [shrinkage], terms, mu, movies)[0]


def fit_bias_models(
    train: DataFrame,
    shrinkages: Sequence[Shrinkage],
    terms: Sequence[str] = ALL_TERMS,
    mu: float | None = None,
    movies: DataFrame | None = None,
) -> list[BiasModel]:
    """Fit one model per shrinkage setting on valid ratings; ``mu`` defaults to their mean.

    Each term takes one scan. Regardless of the number of terms and models, the ratings are shuffled
    at most twice: to join the first term's totals, and to repartition by the second term's key.
    If the ratings lack the model keys, pass ``movies`` to join them in along with those totals. The
    five terms in default order then need only the second shuffle; see :func:`_fit_in_blocks`.
    """
    first_term = terms[0]
    totals, n_ratings, mean = materialize_rating_totals(train, first_term)
    mu = mean if mu is None else mu
    intercept = F.lit(mu).cast("double")
    centered_sum = F.col("rating_sum") - F.col("n_ratings") * intercept

    if movies is not None and tuple(terms) == ALL_TERMS:
        movie_lookup = LookupTable(
            parse_movie_attributes(movies).drop("name"), "movie_id"
        )
        rated = totals.select("movie_id", "n_ratings", centered_sum.alias("total"))
        rated = materialize(lookup_all(rated, [movie_lookup]))
        week = F.coalesce("review_week", F.lit(NULL_WEEK_SENTINEL))
        centered_df = with_review_week(train).withColumns(
            {
                "review_week": week,
                "value": F.col("rating") - intercept,
                "weight": F.lit(1.0),
            }
        )
        with key_blocks(
            centered_df,
            [*ID_TERMS, "review_week"],
            estimate_block_count(train, n_ratings),
        ) as blocks:
            fit_tasks = [
                partial(_fit_in_blocks, blocks, rated, shrinkage)
                for shrinkage in shrinkages
            ]
            fitted_effects = run_concurrently(train.sparkSession, fit_tasks)
        return [
            BiasModel(mu, n_ratings, *pair) for pair in zip(shrinkages, fitted_effects)
        ]

    def fit_model(
        shrinkage: Shrinkage, join: Callable[[Sequence[LookupTable]], DataFrame]
    ) -> BiasModel:
        effects = {
            first_term: solve_term(
                totals.withColumn("total", centered_sum), first_term, shrinkage
            )
        }
        first_effect = shrinkage.effect(first_term, centered_sum, F.col("n_ratings"))

        def sum_residuals(n_terms: int, keys: Sequence[str]) -> DataFrame:
            joined_df = join(
                [
                    build_effect_lookup_side(name, effects[name])
                    for name in terms[1:n_terms]
                ]
            )
            residual = (
                F.col("rating") - intercept - F.expr(_sum_effects_sql(terms[:n_terms]))
            )
            grouped = joined_df.withColumn(
                effect_column(first_term), first_effect
            ).groupBy(*keys)
            return grouped.agg(
                F.count("*").alias("n_ratings"), F.sum(residual).alias("total")
            )

        get_context_sums = cache(lambda: materialize(sum_residuals(2, terms[2:])))
        for position, term in enumerate(terms[1:], 1):
            context_effects = {name: effects[name] for name in terms[2:position]}
            if all(map(fits_broadcast, context_effects.values())):
                residual_sums = sum_residuals(position, [term])
            else:
                # Pre-aggregate by all later keys, so the sums are shuffled instead of the ratings.
                residual_sums = aggregate_residuals(
                    get_context_sums(), context_effects, [term]
                )
            effects[term] = materialize(solve_term(residual_sums, term, shrinkage))
        return BiasModel(mu, n_ratings, shrinkage, effects)

    with _joiner_with_totals(
        train, totals, terms, movies, estimate_task_count(train, n_ratings)
    ) as join:
        return run_concurrently(
            train.sparkSession,
            [partial(fit_model, shrinkage, join) for shrinkage in shrinkages],
        )


def compare_movie_effects(ratings: DataFrame, penalty: float) -> DataFrame:
    """Return each movie's ``effect`` and ``shrunk_effect``, with the global mean ``mu``."""
    totals = rating_totals(ratings, "movie_id")
    mu = totals.selectExpr("sum(rating_sum) / sum(n_ratings)").scalar()
    total = F.expr("rating_sum - n_ratings * mu")
    n = F.col("n_ratings")
    effects = [
        shrinkage.effect("movie_id", total, n).alias(name)
        for name, shrinkage in _shrinkage_variants(penalty)
    ]
    return totals.withColumn("mu", mu).select("movie_id", n, *effects, "mu")


def compare_user_effects(ratings: DataFrame, penalty: float) -> DataFrame:
    """Return each user's ``effect`` and ``shrunk_effect``, net of the matching movie effects."""
    movie_effects, metrics = materialize_with_metrics(
        compare_movie_effects(ratings, penalty), n_rows="coalesce(sum(n_ratings), 0)"
    )
    movie_lookup = LookupTable(movie_effects.drop("n_ratings"), "movie_id")
    effects = [
        shrinkage.effect(
            "user_id", F.expr(f"sum(rating - mu - {name})"), F.count("*")
        ).alias(name)
        for name, shrinkage in _shrinkage_variants(penalty)
    ]
    by_user = lookup_all(
        ratings, [movie_lookup], estimate_task_count(ratings, **metrics)
    ).groupBy("user_id")
    return by_user.agg(F.count("*").alias("n_ratings"), *effects)


def materialize_rating_totals(
    ratings: DataFrame, key: str
) -> tuple[DataFrame, int, float | None]:
    """Materialize the rating totals per key and return them with the global count and mean."""
    totals, metrics = materialize_with_metrics(
        rating_totals(ratings, key),
        n="sum(n_ratings)",
        mean="sum(rating_sum) / sum(n_ratings)",
    )
    return totals, metrics["n"] or 0, metrics["mean"]


def effect_column(term: str) -> str:
    return f"{term}_effect"


def build_effect_lookup_side(term: str, effects: DataFrame) -> LookupTable:
    """Wrap a term's effects in a lookup table that adds ``<term>_effect`` when joined."""
    table = effects.selectExpr(term, f"effect AS {effect_column(term)}")
    return LookupTable(table, term, match_nulls=term in NULLABLE_TERMS)


def aggregate_residuals(
    partial_sums: DataFrame, effects: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Aggregate partial residual sums by key, subtracting each given effect once per rating."""
    total = F.expr(f"sum(total - n_ratings * ({_sum_effects_sql(effects)})) AS total")
    return (
        lookup_all(
            partial_sums,
            [build_effect_lookup_side(term, table) for term, table in effects.items()],
        )
        .groupBy(*keys)
        .agg(F.sum("n_ratings").alias("n_ratings"), total)
    )


def solve_term(totals: DataFrame, term: str, shrinkage: Shrinkage) -> DataFrame:
    """Compute a term's effects table from its residual totals per key."""
    effect = shrinkage.effect(term, F.col("total"), F.col("n_ratings"))
    return totals.select(term, "n_ratings", effect.alias("effect"))


def _fit_in_blocks(
    blocks: KeyBlocks, rated: DataFrame, shrinkage: Shrinkage
) -> dict[str, DataFrame]:
    """Fit the five terms without joining anything to the ratings.

    Genres and release year are the same for all ratings of a movie, so they are fitted on the
    per-movie totals of the ``rated`` movies.
    """
    effects = {}

    def fit_term(term: str, totals: DataFrame) -> None:
        effects[term] = materialize(solve_term(totals, term, shrinkage))

    def sum_residuals(fitted_effects: Mapping[str, DataFrame], term: str) -> DataFrame:
        key_sql = (
            f"nullif(key, {NULL_WEEK_SENTINEL})" if term == "review_week" else "key"
        )
        totals = blocks.totals(fitted_effects, [term])
        return totals.selectExpr(
            f"{key_sql} AS {term}", "bigint(weight) AS n_ratings", "total"
        )

    fit_term("movie_id", rated)
    fit_term("user_id", sum_residuals(effects, "user_id"))
    movie_effect = shrinkage.effect("movie_id", F.col("total"), F.col("n_ratings"))
    movie_attributes = rated.select(
        "movie_id", *NULLABLE_TERMS, movie_effect.alias(effect_column("movie_id"))
    )
    movie_totals = materialize(
        sum_residuals(effects, "movie_id").join(movie_attributes, "movie_id")
    )
    fit_term("genres", aggregate_residuals(movie_totals, {}, ["genres"]))
    fit_term(
        "release_year",
        aggregate_residuals(
            movie_totals, {"genres": effects["genres"]}, ["release_year"]
        ),
    )
    combined_effects = lookup_all(
        movie_totals,
        [build_effect_lookup_side(term, effects[term]) for term in NULLABLE_TERMS],
    ).select(
        "movie_id",
        F.expr(_sum_effects_sql(["movie_id", *NULLABLE_TERMS])).alias("effect"),
    )
    preceding_effects = {"movie_id": combined_effects, "user_id": effects["user_id"]}
    fit_term("review_week", sum_residuals(preceding_effects, "review_week"))
    return effects


@contextmanager
def _joiner_with_totals(
    train: DataFrame,
    totals: DataFrame,
    terms: Sequence[str],
    movies: DataFrame | None,
    n_tasks: int,
) -> Iterator[Callable[[Sequence[LookupTable]], DataFrame]]:
    """Yield a function that joins lookups to the ratings enriched with the first term's ``totals``.

    The first lookup table passed to that function must use the second term as its join key.
    """
    lookups = [LookupTable(totals, terms[0], match_nulls=terms[0] in NULLABLE_TERMS)]
    if movies is not None and terms[2:]:
        train = with_review_week(train)
        lookups.append(
            LookupTable(parse_movie_attributes(movies).drop("name"), "movie_id")
        )
    required_cols = {"movie_id", *terms, "rating", *bucket_columns(train)}
    ratings = train.select(*(name for name in train.columns if name in required_cols))
    if not terms[2:]:
        yield lambda extra_lookups: lookup_all(
            ratings, [*lookups, *extra_lookups], n_tasks
        )
        return
    # Detect hot keys before the joins, because sampling their output would recompute them.
    salting = SaltingSpec.of(ratings, terms[1:2], n_tasks)
    salted_df = salting.salted(lookup_all(ratings, lookups, n_tasks))
    projected_df = salted_df.select(
        *terms[1:], "n_ratings", "rating_sum", "rating", SALT_COLUMN
    )
    with laid_out(projected_df, n_tasks, terms[1], SALT_COLUMN) as cached_df:

        def join(extra_lookups: Sequence[LookupTable]) -> DataFrame:
            if not extra_lookups or fits_broadcast(extra_lookups[0].table):
                return lookup_all(cached_df, extra_lookups)
            return lookup_all(
                salting.join(cached_df, extra_lookups[0]), extra_lookups[1:]
            )

        yield join


def _sum_effects_sql(terms: Iterable[str]) -> str:
    return " + ".join(f"coalesce({effect_column(term)}, 0D)" for term in terms) or "0D"


def _shrinkage_variants(penalty: float) -> list[tuple[str, Shrinkage]]:
    return [("effect", NO_SHRINKAGE), ("shrunk_effect", Shrinkage(penalty))]
