"""Compute per-key residual totals repeatedly, for any effects, while shuffling the rows only once.

The rows are partitioned into blocks by user, unsorted, and cached in serialized form. Every key
belongs to a shard (the ``home`` column), which tracks the blocks that contain it. In each pass, a
shard sends its effects to those blocks and receives their totals, as plain numeric arrays in an
order known to both sides. A pass therefore shuffles at most one number in each direction per row
and term, regardless of the size of the effect tables.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import SALT_COLUMN, hot_keys, laid_out
from halfstar.session import get_shuffle_partitions

ROWS_PER_BLOCK = 4_000_000
# Blocks may be underfilled to keep all cores busy, but not below this fraction of ROWS_PER_BLOCK.
MIN_BLOCK_FILL_RATIO = 0.0125
# Ids are first taken modulo this prime, so that evenly spaced ids do not map to the same shard.
HASH_MULTIPLIER = 1_000_003

BLOCK_SCHEMA = """
    block BIGINT, cells BINARY, sizes BINARY, needs ARRAY<STRUCT<home: BIGINT, wanted: BINARY>>"""
KEY_SHARD_SCHEMA = "home BIGINT, keys BINARY, visits BINARY, places BINARY"
MESSAGE_SCHEMA = "sent_to BIGINT, sent_from BIGINT, parcel BINARY"
TOTAL_SCHEMA = "term STRING, key BIGINT, weight DOUBLE, total DOUBLE"


class KeyShard:
    """Task-local view of a shard: sorted ``keys`` of one ``term`` and their rows' ``weights``."""

    def __init__(self, row: pa.Table, terms: Sequence[str]) -> None:
        self.number = row["home"][0].as_py()
        self.term = terms[self.number % len(terms)]
        self.keys, self.weights = _deserialize_columns(row["keys"][0]).values()
        self._blocks, sizes = _deserialize_columns(row["visits"][0]).values()
        self._places = np.split(
            _deserialize_columns(row["places"][0])["place"], np.cumsum(sizes)[:-1]
        )

    def effects(self, effect_rows: pa.Table) -> np.ndarray:
        """Look up each key's ``effect`` in ``effect_rows``, defaulting to 0."""
        return (
            effect_rows["effect"]
            .take(pc.index_in(self.keys, effect_rows["key"]))
            .fill_null(0.0)
            .to_numpy()
        )

    def parcels(self, effects: np.ndarray) -> pa.Table:
        return _build_messages(
            self.number, dict(zip(self._blocks, map(effects.take, self._places)))
        )

    def totals(self, messages: pa.Table, dtype: type = np.float64) -> np.ndarray:
        totals = np.zeros(len(self.keys))
        payloads = _opened(messages, dtype)
        for block_id, key_indices in zip(self._blocks, self._places):
            totals[key_indices] += payloads[block_id]
        return totals

    def rows(self, **columns: np.ndarray) -> pa.Table:
        term = pa.repeat(self.term, len(self.keys))
        return pa.table(
            {"term": term, "key": self.keys, "weight": self.weights, **columns}
        )


class RowBlock:
    """Task-local view of a block: its rows' ``values``, ``weights`` and key indices (``places``).

    Key indices start at 1 and are ordered by shard and then by key. Index 0 means that the row has
    no key for that term.
    """

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.places = _deserialize_columns(row["cells"][0])
        self.values, self.weights = self.places.pop("value"), self.places.pop("weight")
        self._sizes = _deserialize_columns(row["sizes"][0])

    def explained(self, messages: pa.Table, dtype: type = np.float64) -> np.ndarray:
        """Return each row's fitted value, the sum of the effects received in ``messages``."""
        fitted = np.zeros(len(self.values))
        payloads = _opened(messages, dtype)
        for term, key_indices in self.places.items():
            effects = np.zeros(1 + self._sizes[term].sum())
            for shard_id, span in self._spans(term):
                effects[span] = payloads.get(shard_id, 0.0)
            if effects.any():
                fitted += effects.take(key_indices)
        return fitted

    def parcels(
        self, residuals: np.ndarray, terms: Sequence[str], dtype: type = np.float64
    ) -> pa.Table:
        """Build messages with the weighted residual totals for the shards of ``terms``."""
        payloads = {}
        weighted_residuals = residuals * self.weights
        for term in terms:
            totals = np.bincount(self.places[term], weighted_residuals).astype(dtype)
            payloads |= {shard_id: totals[span] for shard_id, span in self._spans(term)}
        return _build_messages(self.number, payloads)

    def _spans(self, term: str) -> Iterator[tuple[int, slice]]:
        return _spans(
            self._sizes[term], list(self.places).index(term), len(self.places)
        )


@dataclass(frozen=True)
class KeyBlocks:
    """Cached ``blocks`` and shards (``homes``), one row each, with ``n_groups`` shards per term."""

    terms: Sequence[str]
    blocks: DataFrame
    homes: DataFrame
    n_groups: int

    def totals(
        self, effects: Mapping[str, DataFrame], terms: Sequence[str]
    ) -> DataFrame:
        """Return each ``key`` of ``terms`` with its ``weight`` and residual ``total`` after effects."""

        def aggregate_block(block: RowBlock, messages: pa.Table) -> pa.Table:
            return block.parcels(block.values - block.explained(messages), terms)

        def aggregate_shard(shard: KeyShard, messages: pa.Table) -> pa.Table:
            return shard.rows(total=shard.totals(messages))

        partial_totals_df = self.at_blocks(self._sent(effects), aggregate_block)
        return self.at_homes(terms, partial_totals_df, aggregate_shard, TOTAL_SCHEMA)

    def errors(self, effects: Mapping[str, DataFrame]) -> DataFrame:
        """Return the :meth:`totals` of all terms, along with each key's ``effect``.

        Summing the ``squares`` column gives the weighted sum of all squared residuals.
        """
        terms = self.terms

        def aggregate_block(block: RowBlock, messages: pa.Table) -> pa.Table:
            residuals = block.values - block.explained(messages)
            replies = block.parcels(residuals, terms)
            squared_error = (block.weights * residuals**2).sum()
            return replies.append_column(
                "squares", [_split_evenly(squared_error, len(replies))]
            )

        def aggregate_shard(shard: KeyShard, messages: pa.Table) -> pa.Table:
            shard_effects = shard.effects(messages)
            totals = shard.totals(messages)
            squares = _split_evenly(
                pc.sum(messages["squares"]).as_py(), len(shard_effects)
            )
            return shard.rows(total=totals, effect=shard_effects, squares=squares)

        messages_df = self.at_blocks(
            self._sent(effects), aggregate_block, f"{MESSAGE_SCHEMA}, squares DOUBLE"
        )
        messages_df = messages_df.unionByName(
            self._addressed(effects), allowMissingColumns=True
        )
        schema = f"{TOTAL_SCHEMA}, effect DOUBLE, squares DOUBLE"
        return self.at_homes(terms, messages_df, aggregate_shard, schema)

    def at_blocks(
        self,
        messages_df: DataFrame,
        func: Callable[[RowBlock, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to every block and the messages that are ``sent_to`` it."""
        cogrouped = self.blocks.groupBy("block").cogroup(messages_df.groupBy("sent_to"))
        return cogrouped.applyInArrow(
            lambda row, messages: func(RowBlock(row), messages), schema
        )

    def at_homes(
        self,
        terms: Sequence[str],
        messages_df: DataFrame,
        func: Callable[[KeyShard, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to every shard of ``terms`` and the messages that are ``sent_to`` it."""
        all_terms = self.terms

        def process_shard(row: pa.Table, messages: pa.Table) -> pa.Table:
            return (
                func(KeyShard(row, all_terms), messages) if len(row) else pa.table({})
            )

        is_selected_term = (F.col("home") % len(all_terms)).isin(
            [all_terms.index(term) for term in terms]
        )
        shards_df = self.homes.where(is_selected_term).toDF(*self.homes.columns)
        return (
            shards_df.groupBy("home")
            .cogroup(messages_df.groupBy("sent_to"))
            .applyInArrow(process_shard, schema)
        )

    def _addressed(self, effects: Mapping[str, DataFrame]) -> DataFrame:
        def route_to_shards(term: str) -> DataFrame:
            group_expr = f"pmod(bigint({term}), {HASH_MULTIPLIER}) % {self.n_groups}"
            shard_expr = f"{group_expr} * {len(self.terms)} + {self.terms.index(term)} AS sent_to"
            return effects[term].selectExpr(
                shard_expr, f"bigint({term}) AS key", "effect"
            )

        return reduce(DataFrame.union, map(route_to_shards, effects))

    def _sent(self, effects: Mapping[str, DataFrame]) -> DataFrame:
        def send_effects(shard: KeyShard, effect_rows: pa.Table) -> pa.Table:
            return shard.parcels(shard.effects(effect_rows))

        return self.at_homes(list(effects), self._addressed(effects), send_effects)


def estimate_block_count(rows: DataFrame, n_rows: int) -> int:
    """Return a block count for ``n_rows`` that keeps the cores busy and bounds the rows per block."""
    spark = rows.sparkSession
    n_full_blocks = max(n_rows, 1) / ROWS_PER_BLOCK
    n_cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return math.ceil(
        max(n_full_blocks, min(n_cores, n_full_blocks / MIN_BLOCK_FILL_RATIO))
    )


@contextmanager
def key_blocks(
    rows: DataFrame, terms: Sequence[str], n_blocks: int, *, whole_users: bool = False
) -> Iterator[KeyBlocks]:
    """Partition rows into blocks, build their key shards, and cache both.

    Each row needs a ``value``, a ``weight``, and a nullable integer key for each term. One term
    must be ``user_id``. Rows with a null user are salted across all blocks, as are the rows of very
    active users unless ``whole_users`` is set.
    """
    hot_user_hashes = (
        [] if whole_users or n_blocks == 1 else hot_keys(rows, ["user_id"], n_blocks)
    )
    needs_salt = F.isnull("user_id") | F.xxhash64("user_id").isin(hot_user_hashes)
    salt = F.when(needs_salt, F.hash(F.spark_partition_id(), *terms)).alias(SALT_COLUMN)
    projected_df = rows.select(
        *(F.col(term).cast("bigint") for term in terms), "value", "weight", salt
    )
    partitioned_df = projected_df.repartition(n_blocks, "user_id", SALT_COLUMN).drop(
        SALT_COLUMN
    )
    serialized_df = partitioned_df.mapInArrow(
        partial(_build_block_row, terms=terms, n_groups=n_blocks), BLOCK_SCHEMA
    )
    with laid_out(serialized_df, n_blocks, "block") as blocks_df:
        key_requests_df = blocks_df.selectExpr("block AS needed_in", "inline(needs)")
        by_shard = key_requests_df.repartition(n_blocks, "home").groupBy("home")
        with laid_out(
            by_shard.applyInArrow(_build_shard_row, KEY_SHARD_SCHEMA), n_blocks, "home"
        ) as shards_df:
            yield KeyBlocks(list(terms), blocks_df.drop("needs"), shards_df, n_blocks)


def _build_block_row(
    batches: Iterator[pa.RecordBatch], terms: Sequence[str], n_groups: int
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    rows = pa.Table.from_batches(non_empty_batches)
    columns = {name: rows[name].to_numpy() for name in ("value", "weight")}
    sizes, key_requests = {}, []
    for term_index, term in enumerate(terms):
        keys = rows[term].unique().drop_null().to_numpy()
        groups = keys % HASH_MULTIPLIER % n_groups
        keys = keys[np.lexsort((keys, groups))]
        columns[term] = (
            pc.index_in(rows[term], pa.array(keys)).fill_null(-1).to_numpy() + 1
        )
        sizes[term] = np.bincount(groups, minlength=n_groups)
        keys_by_index = np.append(0, keys)
        weights = np.bincount(columns[term], columns["weight"])
        for shard_id, span in _spans(sizes[term], term_index, len(terms)):
            key_requests.append(
                {
                    "home": shard_id,
                    "wanted": _serialize_columns(
                        key=keys_by_index[span], weight=weights[span]
                    ),
                }
            )
    fields = {
        "cells": _serialize_columns(**columns),
        "sizes": _serialize_columns(**sizes),
        "needs": key_requests,
    }
    yield pa.RecordBatch.from_pylist(
        [{"block": TaskContext.get().partitionId(), **fields}]
    )


def _build_shard_row(needs: pa.Table) -> pa.Table:
    needs = needs.sort_by("needed_in")
    block_keys, weights = zip(
        *(_deserialize_columns(serialized).values() for serialized in needs["wanted"])
    )
    keys, key_indices = np.unique_inverse(np.concatenate(block_keys))
    fields = {
        "keys": _serialize_columns(
            key=keys, weight=np.bincount(key_indices, np.concatenate(weights))
        ),
        "visits": _serialize_columns(
            block=needs["needed_in"].to_numpy(), size=np.array([*map(len, block_keys)])
        ),
        "places": _serialize_columns(place=key_indices.astype(np.int32)),
    }
    return pa.Table.from_pylist([{"home": needs["home"][0].as_py(), **fields}])


def _spans(
    sizes: np.ndarray, term_index: int, n_terms: int
) -> Iterator[tuple[int, slice]]:
    """Yield the id and key index range of each shard that holds a block's keys for one term."""
    for group, (size, last_index) in enumerate(zip(sizes, np.cumsum(sizes))):
        if size:
            yield group * n_terms + term_index, slice(
                last_index + 1 - size, last_index + 1
            )


def _build_messages(
    sender: int, arrays_by_recipient: Mapping[int, np.ndarray]
) -> pa.Table:
    payloads = pa.array(
        [array.tobytes() for array in arrays_by_recipient.values()], pa.binary()
    )
    columns = [
        pa.array(list(arrays_by_recipient), pa.int64()),
        np.full(len(arrays_by_recipient), sender),
        payloads,
    ]
    return pa.table(columns, ["sent_to", "sent_from", "parcel"])


def _opened(messages: pa.Table, dtype: type) -> dict[int, np.ndarray]:
    senders, payloads = messages.select(["sent_from", "parcel"]).drop_null().columns
    arrays = (np.frombuffer(payload.as_buffer(), dtype) for payload in payloads)
    return dict(zip(senders.to_pylist(), arrays))


def _split_evenly(total: float, n: int) -> np.ndarray:
    return np.full(n, total / n)


def _serialize_columns(**columns: np.ndarray) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(serialized: pa.BinaryScalar) -> dict[str, np.ndarray]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    table = pa.ipc.open_stream(serialized.as_buffer(), options=options).read_all()
    return {name: table[name].to_numpy() for name in table.column_names}
