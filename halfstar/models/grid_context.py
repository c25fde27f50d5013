"""Fit the genres, year and week effects for a whole parameter grid from pre-aggregated totals.

Fitting a term requires the residual total of each of its keys. An earlier term reduces that total
by its effects, weighted by how often their keys co-occur with the current key. This is a join and
a sum, so each term costs one aggregation for all settings and runs entirely in the JVM.

Each row holds a band of sixteen settings in array columns. This keeps the number of aggregates
small enough to be compiled into one loop, and lets the same code handle a grid of any size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_array
from halfstar.models.bias import ID_TERMS, Shrinkage
from halfstar.operators.joins import fits_broadcast
from halfstar.operators.vectors import elementwise
from halfstar.sources.workspace import materialize

BAND = 16


def count_key_pairs(ratings: DataFrame, context: Sequence[str]) -> DataFrame:
    """Count ratings per ``fold`` and key pair for every pair of ``context`` terms, in one scan."""
    grouping_sets = [["fold", *pair] for pair in combinations(context, 2)] or [
        ["fold", *context]
    ]
    grouped_terms = (F.when(F.grouping(term) == 0, term) for term in context)
    return ratings.groupingSets(grouping_sets, "fold", *context).agg(
        F.concat_ws(" ", *grouped_terms).alias("pair"), F.count("*").alias("n_ratings")
    )


@dataclass(frozen=True)
class ContextProblem:
    """Residual aggregates for a parameter grid after removing the movie and user effects.

    ``totals`` has one row per ``term``, ``fold`` and key. Its ``sums`` array holds the key's
    training row count and residual total for each setting, followed by the same for its test rows.
    The movie and user terms have one row each, whose test totals hold their change to the squared
    test error. ``pair_counts`` comes from :func:`count_key_pairs`. Both tables are materialized.
    """

    totals: DataFrame
    pair_counts: DataFrame
    context: Sequence[str]
    settings: Sequence[Shrinkage]
    folds: int

    @property
    def n_bands(self) -> int:
        return math.ceil(len(self.settings) / BAND)

    def error_changes(self) -> np.ndarray:
        """Return the change in squared test error, indexed by fold, setting and term."""
        terms = [*ID_TERMS, *self.context]
        changes = np.zeros((self.folds, self.n_bands, BAND, len(terms)))
        for fold, band, term, by_setting in self.changes_by_band().collect():
            changes[fold, band, :, terms.index(term)] = by_setting
        return changes.reshape(self.folds, -1, len(terms))[:, : len(self.settings)]

    def changes_by_band(self) -> DataFrame:
        """Return the ``change`` in squared test error per ``fold``, ``band`` and ``term``."""
        # Subtracting e from n residuals with sum t changes their sum of squares by
        # e * (n * e - 2 * t).
        change_expr = "zip_with(effect, test, (e, t) -> e * (n_test * e - 2 * t))"
        changes = [
            self._own_totals(*ID_TERMS).selectExpr(
                "fold", "band", "term", "test AS change"
            )
        ]
        effects: dict[str, DataFrame] = {}
        for term in self.context:
            totals = self._own_totals(term)
            if effects:
                adjustments = (
                    self._taken_off(term, *earlier) for earlier in effects.items()
                )
                totals = _aggregate_term_totals(term, totals, *adjustments)
            fitted = totals.withColumn("effect", self._effect(term))
            is_aggregated_and_reused = effects and term != self.context[-1]
            effects[term] = materialize(fitted) if is_aggregated_and_reused else fitted
            changes.append(
                effects[term].selectExpr("fold", "band", f"'{term}'", change_expr)
            )
        by_term = reduce(DataFrame.union, changes).groupBy("fold", "band", "term")
        return by_term.agg(elementwise("sum(change[{i}])", BAND).alias("change"))

    def _own_totals(self, *terms: str) -> DataFrame:
        """Return row counts and zero-padded ``train`` and ``test`` totals per key and ``band``."""
        n_settings = len(self.settings)

        def slice_band(start: int) -> str:
            unpadded = f"slice(sums, {start} + band * {BAND}, least({BAND}, {n_settings} - band * {BAND}))"
            return f"slice(concat({unpadded}, array_repeat(0D, {BAND})), 1, {BAND})"

        return (
            self.totals.where(F.col("term").isin(*terms))
            .selectExpr("*", f"explode(sequence(0, {self.n_bands - 1})) AS band")
            .selectExpr(
                *("term", "fold", "band", *self.context),
                *("sums[0] AS n_train", f"sums[{n_settings + 1}] AS n_test"),
                *(f"{slice_band(2)} AS train", f"{slice_band(n_settings + 3)} AS test"),
            )
        )

    def _taken_off(self, term: str, earlier_term: str, effects: DataFrame) -> DataFrame:
        """Return an earlier term's effects for each key, weighted by negated co-occurrence counts.

        The join has no hot keys: a key pairs with each key of the other term at most once per fold.
        """
        cooccurrences = self.pair_counts.where(
            F.col("pair") == f"{earlier_term} {term}"
        ).selectExpr(
            term,
            f"{earlier_term} AS met",
            "fold AS own_fold",
            "double(-n_ratings) AS times",
        )
        effect_lookup = effects.select("fold", "band", earlier_term, "effect")
        effect_lookup = (
            F.broadcast(effect_lookup)
            if fits_broadcast(self.totals)
            else effect_lookup.hint("merge")
        )
        return cooccurrences.join(
            effect_lookup, F.expr(f"met <=> {earlier_term}")
        ).selectExpr(
            *("fold", "band", term, "0D", "0D", "effect", "effect"),
            *("IF(own_fold = fold, 0D, times)", "IF(own_fold = fold, times, 0D)"),
        )

    def _effect(self, term: str) -> Column:
        penalties = double_array(setting.penalty for setting in self.settings)
        is_damped = double_array(term in setting.damped for setting in self.settings)
        n_train = F.col("n_train")

        def apply_shrinkage(total: Column, offset: Column) -> Column:
            index = F.col("band") * BAND + offset
            divisor = (n_train + F.get(penalties, index)) * F.pow(
                n_train, F.get(is_damped, index)
            )
            return F.zeroifnull(F.try_divide(total, divisor))

        return F.transform("train", apply_shrinkage)


def _aggregate_term_totals(
    term: str, totals: DataFrame, *adjustments: DataFrame
) -> DataFrame:
    """Return each key's residual totals after subtracting the effects of earlier terms."""
    keys = ["fold", "band", term]
    measures = ["n_train", "n_test", "train", "test"]
    weighted = totals.selectExpr(
        *keys, *measures, "1D AS train_weight", "1D AS test_weight"
    )
    return (
        reduce(DataFrame.union, adjustments, weighted)
        .groupBy(*keys)
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            elementwise("sum(train_weight * train[{i}])", BAND).alias("train"),
            elementwise("sum(test_weight * test[{i}])", BAND).alias("test"),
        )
    )
