"""Preconditioned conjugate gradient solver for ridge regression on rows partitioned by user.

A block holds all rows of its users, so it solves for their effects locally, given the other
effects. The solver iterates only over those other effects, so no per-user data is shuffled or
stored in a step. The state is four float32 values per effect, giving a precision of about 1e-6.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.key_blocks import MESSAGE_SCHEMA, RowBlock, KeyShard, KeyBlocks
from halfstar.session import create_local_df
from halfstar.sources.workspace import materialize_with_metrics, scratch_shelf

# "slopes" is the negative gradient of half the loss. "response" is the Hessian-vector product:
# the decrease in the slopes for a unit step along the search direction.
VECTOR_NAMES = ("effects", "slopes", "direction", "response")
SUM_COLUMNS = (
    "gain",
    "curvature",
    "scaled_0",
    "scaled_1",
    "scaled_2",
    "plain_0",
    "plain_1",
    "plain_2",
)
STATE_SCHEMA = ", ".join(
    [
        "sent_to BIGINT",
        *(f"{name} BINARY" for name in VECTOR_NAMES),
        *(f"{name} DOUBLE" for name in SUM_COLUMNS),
    ]
    + ["change DOUBLE"]
)
SOLUTION_SCHEMA = "term STRING, key BIGINT, weight DOUBLE, effect DOUBLE, slope DOUBLE"


class DescentResult(NamedTuple):
    """The result of one step. ``solution`` returns effects and slopes, valid until the next step.

    ``largest_change`` is the largest absolute update that a plain refit would have made to any
    effect before the step.
    """

    loss: float
    squared_slopes: float
    largest_change: float
    solution: Callable[[], DataFrame]


@dataclass(frozen=True)
class _StepCoefficients:
    """The step size (``length``) and the previous search direction's weight (``momentum``).

    Both are known only after a full pass, so shards apply them when they next read their state.
    """

    penalties: Mapping[str, float]
    user_penalty: float
    length: float = 0.0
    momentum: float = 0.0

    def first_totals(self, block: RowBlock, _: pa.Table) -> pa.Table:
        return block.parcels(
            self._after_users(block, block.values), list(self.penalties)
        )

    def first_loss(self, block: RowBlock, _: pa.Table) -> pa.Table:
        residuals = self._after_users(block, block.values)
        return pa.table({"loss": [(block.weights * block.values * residuals).sum()]})

    def first_state(self, shard: KeyShard, messages: pa.Table) -> pa.Table:
        zeros = np.zeros(len(shard.keys))
        return self._state(shard, zeros, shard.totals(messages), zeros, zeros)

    def send(self, shard: KeyShard, state: pa.Table) -> pa.Table:
        return shard.parcels(self._direction(shard, state))

    def respond(self, block: RowBlock, messages: pa.Table) -> pa.Table:
        residuals = self._after_users(block, block.explained(messages, np.float32))
        return block.parcels(residuals, list(self.penalties), np.float32)

    def next_state(self, shard: KeyShard, messages: pa.Table) -> pa.Table:
        state = messages.select(VECTOR_NAMES).drop_null()
        direction = self._direction(shard, state)
        hessian_product = (
            shard.totals(messages, np.float32) + self.penalties[shard.term] * direction
        )
        return self._state(
            shard, self._effects(state), self._slopes(state), direction, hessian_product
        )

    def solution(self, shard: KeyShard, state: pa.Table) -> pa.Table:
        return shard.rows(effect=self._effects(state), slope=self._slopes(state))

    def _after_users(self, block: RowBlock, residuals: np.ndarray) -> np.ndarray:
        user_indices = block.places["user_id"]
        denominators = np.bincount(user_indices, block.weights) + self.user_penalty
        user_effects = (
            np.bincount(user_indices, block.weights * residuals) / denominators
        )
        user_effects[0] = 0.0
        return residuals - user_effects.take(user_indices)

    def _effects(self, state: pa.Table) -> np.ndarray:
        return _vector(state, "effects") + self.length * _vector(state, "direction")

    def _slopes(self, state: pa.Table) -> np.ndarray:
        return _vector(state, "slopes") - self.length * _vector(state, "response")

    def _direction(self, shard: KeyShard, state: pa.Table) -> np.ndarray:
        preconditioned_slopes = self._slopes(state) * self._scale(shard)
        return (
            preconditioned_slopes + self.momentum * _vector(state, "direction")
        ).astype(np.float32)

    def _scale(self, shard: KeyShard) -> np.ndarray:
        return 1 / (shard.weights + self.penalties[shard.term])

    def _state(self, shard: KeyShard, *vectors: np.ndarray) -> pa.Table:
        vectors_f32 = np.array(vectors, np.float32)
        _, slopes, direction, hessian_product = vectors_f32.astype(np.float64)
        # Coefficients of the next step's squared slopes, as a polynomial in the step size.
        coefficients = np.array(
            [slopes**2, -2 * slopes * hessian_product, hessian_product**2]
        )
        sums = [(direction * slopes).sum(), (direction * hessian_product).sum()]
        sums += [
            *(coefficients * self._scale(shard)).sum(axis=1),
            *coefficients.sum(axis=1),
        ]
        max_change = np.abs(slopes * self._scale(shard)).max()
        row = [
            shard.number,
            *(vector.tobytes() for vector in vectors_f32),
            *sums,
            max_change,
        ]
        return pa.table(
            [[value] for value in row],
            ["sent_to", *VECTOR_NAMES, *SUM_COLUMNS, "change"],
        )


def descend(
    blocks: KeyBlocks, penalties: Mapping[str, float], user_penalty: float
) -> Iterator[DescentResult]:
    """Yield conjugate gradient steps for the terms in ``penalties`` until the generator is closed.

    Effects are initialized to 0, and each step takes one pass over the data.
    """
    spark = blocks.blocks.sparkSession
    terms = list(penalties)
    step = _StepCoefficients(penalties, user_penalty)
    empty_messages = create_local_df(spark, [], MESSAGE_SCHEMA)
    block_losses = blocks.at_blocks(empty_messages, step.first_loss, "loss DOUBLE")
    loss = block_losses.agg(F.sum("loss")).first()[0] or 0.0
    metric_exprs = {name: f"coalesce(sum({name}), 0D)" for name in SUM_COLUMNS}
    metric_exprs["change"] = "coalesce(max(change), 0D)"
    with ExitStack() as stack:
        block_messages = blocks.at_blocks(empty_messages, step.first_totals)
        store = stack.enter_context(scratch_shelf(spark))
        state = store(
            blocks.at_homes(terms, block_messages, step.first_state, STATE_SCHEMA)
        )
        while True:
            state_vectors = state.select("sent_to", *VECTOR_NAMES)
            shard_messages = blocks.at_homes(
                terms, state_vectors.drop("effects"), step.send
            )
            block_messages = blocks.at_blocks(shard_messages, step.respond)
            block_messages = block_messages.unionByName(
                state_vectors, allowMissingColumns=True
            )
            with stack.pop_all():
                state, metrics = materialize_with_metrics(
                    blocks.at_homes(
                        terms, block_messages, step.next_state, STATE_SCHEMA
                    ),
                    store=stack.enter_context(scratch_shelf(spark)),
                    **metric_exprs,
                )
            step_size = (
                metrics["gain"] / metrics["curvature"]
                if metrics["curvature"] > 0
                else 0.0
            )
            preconditioned_sq_norm, sq_norm = (
                max(
                    0.0,
                    sum(
                        metrics[f"{prefix}_{power}"] * step_size**power
                        for power in range(3)
                    ),
                )
                for prefix in ("scaled", "plain")
            )
            step = _StepCoefficients(
                penalties,
                user_penalty,
                step_size,
                preconditioned_sq_norm / (metrics["scaled_0"] or 1.0),
            )
            loss -= step_size * metrics["gain"]
            solution = partial(
                blocks.at_homes, terms, state, step.solution, SOLUTION_SCHEMA
            )
            yield DescentResult(loss, sq_norm, metrics["change"], solution)


def _vector(state: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(state[name][0].as_buffer(), np.float32).astype(np.float64)
