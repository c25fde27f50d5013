"""Joint ridge regression on all terms of the bias model.

The effects minimise the squared error plus the penalty times the sum of all squared effects. The
ratings are shuffled once, and each sweep over them is one step of :mod:`halfstar.models.descent`.

Each rating uses a single combined effect for its movie and that movie's attributes. The attributes
enter through one synthetic row per movie, weighted by the penalty. That row adds the negated
attribute effects to the combined effect, so its squared error is the penalty on the movie's own
effect.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import (
    ID_TERMS,
    NULLABLE_TERMS,
    BiasModel,
    Shrinkage,
    effect_column,
    build_effect_lookup_side,
    solve_term,
)
from halfstar.models.descent import descend
from halfstar.operators.features import parse_movie_attributes, with_review_week
from halfstar.operators.joins import LookupTable, fits_broadcast, hot_keys, lookup_all
from halfstar.operators.key_blocks import KeyBlocks, estimate_block_count, key_blocks
from halfstar.session import run_concurrently
from halfstar.sources.workspace import materialize, materialize_with_metrics

# Terms that are the same for all ratings of a movie.
MOVIE_ATTRIBUTE_TERMS = ("release_year", "genres")

# Users with too many ratings for one block are salted across all blocks and optimised as a
# separate term.
SALTED_USER_KEY = "spread_user_id"

MAX_SWEEPS = 300

# The convergence check costs a join, so skip it while effects still change by more than this.
UNCONVERGED_CHANGE_THRESHOLD = 0.008


@dataclass(frozen=True)
class ConvergenceCheck:
    """Metrics for how close a model is to the minimum loss.

    ``loss`` is the penalised squared error per rating, and ``loss_gap`` is an upper bound on the
    fraction of it that further sweeps could remove. ``largest_step`` is the largest change in any
    single effect if it were refitted with all others fixed.
    """

    n_effects: int
    loss: float | None
    loss_gap: float
    largest_step: float


@dataclass(frozen=True)
class JointLayout:
    """Ratings partitioned for a joint fit, so fitting and convergence checks share one shuffle.

    ``levels`` maps the keys of each non-ID term to integer codes, and ``rated`` holds each movie's
    attribute codes. ``traits`` lists the movie attribute terms.
    """

    blocks: KeyBlocks
    penalty: float
    mu: float | None
    n_ratings: int
    traits: Sequence[str]
    rated: DataFrame
    levels: Mapping[str, DataFrame]
    hot_users: list[int]

    @property
    def penalties(self) -> dict[str, float]:
        """The penalty for each optimised term, excluding what the synthetic movie rows impose."""
        term_penalties = {
            term: self.penalty for term in self.blocks.terms if term != "user_id"
        }
        return term_penalties | {"movie_id": 0.0}

    def model(self, solution: DataFrame, terms: Sequence[str]) -> BiasModel:
        """Build a model from a materialized solution, deriving the user effects from it."""
        solved = {term: _select_term(solution, term) for term in self.penalties}
        shrinkage = Shrinkage(self.penalty)
        totals = _select_term(self.blocks.totals(solved, ["user_id"]), "user_id")
        users = solve_term(totals, "user_id", shrinkage)
        if self.hot_users:
            users = users.union(
                solved[SALTED_USER_KEY].select(SALTED_USER_KEY, "n_ratings", "effect")
            )
        effects = {"user_id": users, "movie_id": self._shifted_movies(solved, 1)}
        for term, levels in self.levels.items():
            encoded = solved[term].selectExpr(f"{term} AS code", self._signed(term))
            effects[term] = (
                _left_join_one_to_one(levels, encoded, "code")
                .drop("code")
                .fillna(0.0, "effect")
            )
        jobs = [partial(materialize, effects[term]) for term in terms]
        materialized = dict(zip(terms, run_concurrently(solution.sparkSession, jobs)))
        return BiasModel(self.mu, self.n_ratings, shrinkage, materialized)

    def effects_of(self, model: BiasModel) -> dict[str, DataFrame]:
        """Convert a model's effects to the encoding used by the blocks."""
        effects = {term: model.effects[term] for term in ID_TERMS}
        if self.hot_users:
            hot_user_effects = effects["user_id"].where(
                F.xxhash64("user_id").isin(self.hot_users)
            )
            effects[SALTED_USER_KEY] = hot_user_effects.withColumnRenamed(
                "user_id", SALTED_USER_KEY
            )
        for term, levels in self.levels.items():
            encoded = _encode_keys(model.effects[term], {term: levels})
            effects[term] = encoded.selectExpr(term, self._signed(term))
        return effects | {"movie_id": materialize(self._shifted_movies(effects, -1))}

    def judge(self, solution: DataFrame, loss: float) -> ConvergenceCheck:
        """Compute convergence metrics from the materialized gradients (``slope``).

        The curvature of the penalty turns the gradients into a bound on the loss gap.
        """
        movies = _select_term(solution, "movie_id").select("movie_id", "slope")
        movies = _left_join_one_to_one(self.rated, movies, "movie_id")
        users = solution.where(F.col("term").isin("user_id", SALTED_USER_KEY))
        gradients = [
            movies.select("n_ratings", "slope"),
            users.select("weight", "slope"),
        ]
        for term, levels in self.levels.items():
            gradient = _select_term(solution, term).selectExpr(
                term, self._signed(term, "slope")
            )
            if term in self.traits:
                # Changing an attribute's effect also shifts the combined effects of its movies.
                gradient = gradient.union(movies.select(term, "slope"))
                gradient = gradient.groupBy(term).agg(F.sum("slope").alias("slope"))
            gradient = _left_join_one_to_one(
                levels, gradient.withColumnRenamed(term, "code"), "code"
            )
            gradients.append(gradient.select("n_ratings", "slope"))
        n_effects, gap_bound, largest_step = (
            reduce(DataFrame.union, gradients)
            .selectExpr(
                "count(*)",
                f"sum(slope * slope) / {self.penalty}D",
                f"coalesce(max(abs(slope) / (n_ratings + {self.penalty}D)), 0D)",
            )
            .first()
        )
        mean_loss = loss / self.n_ratings if self.n_ratings else None
        return ConvergenceCheck(
            n_effects, mean_loss, self.share_of(gap_bound, loss), largest_step
        )

    def share_of(self, gap_bound: float, loss: float) -> float:
        return gap_bound / loss if loss > 1e-20 * self.n_ratings else 0.0

    def _signed(self, term: str, column: str = "effect") -> str:
        return f"0D - {column} AS {column}" if term in self.traits else column

    def _shifted_movies(self, effects: Mapping[str, DataFrame], sign: int) -> DataFrame:
        """Return the movie effects plus ``sign`` times the effects of their encoded attributes."""
        rated = lookup_all(
            self.rated,
            [build_effect_lookup_side(term, effects[term]) for term in self.traits],
        )
        shift = sum(
            (F.zeroifnull(effect_column(term)) for term in self.traits), F.lit(0.0)
        )
        effect = F.zeroifnull("effect") + sign * shift
        movies = _left_join_one_to_one(
            rated, effects["movie_id"].select("movie_id", "effect"), "movie_id"
        )
        return movies.select("movie_id", "n_ratings", effect.alias("effect"))


@contextmanager
def joint_layout(
    train: DataFrame | JointLayout,
    terms: Sequence[str],
    penalty: float,
    movies: DataFrame | None = None,
    mu: float | None = None,
) -> Iterator[JointLayout]:
    """Partition materialized ratings for a joint fit, or reuse an existing layout.

    ``mu`` defaults to the mean rating. If the ratings lack the model's key columns, pass ``movies``
    to supply them; it is not joined to the individual ratings.
    """
    if penalty <= 0 or not set(ID_TERMS) <= set(terms):
        raise ValueError(
            "a joint fit needs a positive penalty and the movie and user terms"
        )
    if isinstance(train, JointLayout):
        if (train.penalty, {*ID_TERMS, *train.levels}) != (penalty, set(terms)):
            raise ValueError(
                "the ratings were laid out for other terms or another penalty"
            )
        yield train
        return
    attribute_terms = [term for term in MOVIE_ATTRIBUTE_TERMS if term in terms]
    other_terms = [term for term in terms if term not in (*ID_TERMS, *attribute_terms)]
    aggregates = F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    if movies is None:
        movie_stats = train.groupBy("movie_id", *attribute_terms).agg(*aggregates)
    else:
        attributes = parse_movie_attributes(movies).select("movie_id", *attribute_terms)
        movie_stats = (
            train.groupBy("movie_id")
            .agg(*aggregates)
            .join(attributes, "movie_id", "left")
        )
        train = with_review_week(train)
    movie_stats, metrics = materialize_with_metrics(
        movie_stats,
        n="coalesce(sum(n_ratings), 0)",
        mean="sum(rating_sum) / sum(n_ratings)",
    )
    mu = metrics["mean"] if mu is None else mu
    n_blocks = estimate_block_count(train, metrics["n"])

    # BIGINT keys serve as their own codes, which avoids a lookup join on the ratings.
    bigint_terms = {term for term in other_terms if (term, "bigint") in train.dtypes}

    def build_levels(term: str) -> DataFrame:
        source, n = (
            (movie_stats, F.sum("n_ratings"))
            if term in attribute_terms
            else (train, F.count("*"))
        )
        counts = source.groupBy(term).agg(n.alias("n_ratings"))
        code = F.col(term) if term in bigint_terms else F.monotonically_increasing_id()
        return materialize(counts.withColumn("code", code))

    jobs = [partial(build_levels, term) for term in attribute_terms + other_terms]
    jobs.append(partial(hot_keys, train, ["user_id"], n_blocks))
    *level_tables, hot_users = run_concurrently(train.sparkSession, jobs)
    levels = dict(zip(attribute_terms + other_terms, level_tables))
    movie_stats = _encode_keys(
        movie_stats.drop("rating_sum"), {term: levels[term] for term in attribute_terms}
    )

    value = (F.col("rating") - F.lit(mu).cast("double")).alias("value")
    rows = train.select(*ID_TERMS, *other_terms, value, F.lit(1.0).alias("weight"))
    rows = _encode_keys(
        rows, {term: levels[term] for term in other_terms if term not in bigint_terms}
    )
    keys = list(terms)
    if hot_users:
        user = F.col("user_id")
        is_hot = F.xxhash64("user_id").isin(hot_users)
        user_columns = {
            SALTED_USER_KEY: F.when(is_hot, user),
            "user_id": F.when(~is_hot, user),
        }
        rows = rows.withColumns(user_columns)
        keys = [*terms, SALTED_USER_KEY]
    penalty_rows = movie_stats.selectExpr(
        "movie_id", *attribute_terms, "0D AS value", f"{penalty}D AS weight"
    )
    rows = rows.unionByName(penalty_rows, allowMissingColumns=True)
    with key_blocks(rows, keys, n_blocks, whole_users=True) as blocks:
        yield JointLayout(
            blocks,
            penalty,
            mu,
            metrics["n"],
            attribute_terms,
            movie_stats,
            levels,
            hot_users,
        )


def fit_jointly(
    train: DataFrame | JointLayout,
    terms: Sequence[str],
    penalty: float,
    *,
    max_step: float = math.inf,
    max_loss_gap: float = math.inf,
) -> BiasModel:
    """Sweep over materialized ratings until both tolerances are met, keeping the mean fixed."""
    with (
        joint_layout(train, terms, penalty) as layout,
        closing(descend(layout.blocks, layout.penalties, penalty)) as sweeps,
    ):
        for sweep in islice(sweeps, MAX_SWEEPS):
            estimated_gap = layout.share_of(sweep.squared_slopes / penalty, sweep.loss)
            if (
                sweep.largest_change > min(UNCONVERGED_CHANGE_THRESHOLD, max_step)
                or estimated_gap > max_loss_gap
            ):
                continue
            solution = materialize(sweep.solution())
            convergence = layout.judge(solution, sweep.loss)
            if (
                convergence.largest_step <= max_step
                and convergence.loss_gap <= max_loss_gap
            ):
                return layout.model(solution, terms)
    raise RuntimeError(f"the joint fit did not converge in {MAX_SWEEPS} sweeps")


def check_fit(model: BiasModel, train: DataFrame | JointLayout) -> ConvergenceCheck:
    """Measure a model's loss and its gradient on the ratings, in double precision."""
    penalty = model.shrinkage.penalty
    with joint_layout(train, list(model.effects), penalty, mu=model.mu) as layout:
        errors = layout.blocks.errors(layout.effects_of(model))
        # The synthetic movie rows already account for the penalty on movie effects.
        penalty_gradient = f"IF(term = 'movie_id', 0D, {penalty}D * effect)"
        solution, metrics = materialize_with_metrics(
            errors.withColumn("slope", F.expr(f"total - {penalty_gradient}")),
            store=lambda table: materialize(
                table.select("term", "key", "weight", "slope")
            ),
            loss=f"coalesce(sum(squares + {penalty_gradient} * effect), 0D)",
        )
    return layout.judge(solution, **metrics)


def _select_term(table: DataFrame, term: str) -> DataFrame:
    term_rows = table.where(F.col("term") == term)
    return term_rows.selectExpr("*", f"key AS {term}", "bigint(weight) AS n_ratings")


def _encode_keys(rows: DataFrame, levels: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the keys of each term in ``levels`` with their integer codes."""
    lookup_tables = [
        LookupTable(
            table.selectExpr(term, f"code AS {term}_code"), term, term in NULLABLE_TERMS
        )
        for term, table in levels.items()
    ]
    renames = {f"{term}_code": term for term in levels}
    return lookup_all(rows, lookup_tables).drop(*levels).withColumnsRenamed(renames)


def _left_join_one_to_one(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left-join two tables that are unique on ``key`` and so need no skew handling."""
    return table.join(
        F.broadcast(other) if fits_broadcast(other) else other, key, "left"
    )
