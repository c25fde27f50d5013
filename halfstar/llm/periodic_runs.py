"""Detect and collapse periodic runs in text: word sequences that repeat with a fixed period."""

import re
from functools import partial
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.square_catchers import find_runs
from halfstar.llm.texts import unpack_struct_fields, map_text_blocks

MIN_REPEATS = 4
MIN_WORDS = 6

# Splitting and joining use about 100 bytes per word, so long texts are processed in chunks.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
JOIN_BATCH_SIZE = 1 << 14

RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(RUN_TYPE), "collapsed": pa.utf8()}
)


def with_periodic_runs(
    docs: DataFrame,
    min_repeats: float = MIN_REPEATS,
    min_words: int = MIN_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, the ``runs`` in the full text, and the ``collapsed`` text without repeats.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of repeating words, and its ``period`` is the smallest distance at which they repeat. A run
    is reported, with its ``start`` and ``length``, if it covers at least ``min_repeats`` periods
    and ``min_words`` words. Periods of any length are detected, and runs may overlap or nest; they
    are sorted by start, then period. ``collapsed`` drops the words after the first period of each
    reported run and joins the remaining words with single spaces.

    A text that is null or has no words has no runs and collapses to an empty string. Duplicate rows
    get the same result, empty input gives empty output, and existing columns with the output names
    are overwritten. On very long texts a task uses about 30 bytes of memory per word, or about 70
    if all words are distinct.
    """
    if min_repeats < 2:
        raise ValueError(f"a run spans at least two periods, not {min_repeats}")
    analyze_text = partial(_analyze_runs, min_repeats=min_repeats, min_words=min_words)

    def analyze_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(analyze_text, texts.cast(pa.large_binary()).to_pylist()), RESULT_TYPE
        )

    return docs.withColumns(
        unpack_struct_fields(
            map_text_blocks(analyze_block, RESULT_TYPE, text), RESULT_TYPE
        )
    )


def summarize_runs(docs_with_runs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Summarize each output row of :func:`with_periodic_runs` for reports and comparisons.

    Returns ``n_runs``; the ``start``, ``length`` and ``period`` of the run with the most repeats
    (the first on ties) and its repeat count in thousandths as ``exponent_milli``, all null if there
    are no runs; and SHA-256 digests of the runs (one per line) and of the collapsed text.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def to_csv_line(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[field.name] for field in RUN_TYPE)), F.lit("\n")
        )

    best = F.aggregate("runs", F.get("runs", 0), max_by_repeats).alias("best")
    return docs_with_runs.select(doc_id, "runs", "collapsed", best).select(
        doc_id,
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", to_csv_line), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _analyze_runs(
    text: bytes, min_repeats: float, min_words: int
) -> tuple[int, list[tuple], bytes]:
    words = _words(text)
    runs = [
        run
        for run in find_runs(words)
        if run.length >= max(min_words, min_repeats * run.period)
    ]
    runs.sort(key=lambda run: (run.start, run.period))
    keep_mask = bytearray([True]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    chunks = map(b" ".join, batched(compress(words, keep_mask), JOIN_BATCH_SIZE))
    return len(words), runs, b" ".join(chunks)


def _words(text: bytes) -> list[bytes]:
    """Split a text into words, interning equal words within each chunk except the last."""
    words = []
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].split()
        words += (
            chunk_words
            if chunk.end() == len(text)
            else map({}.setdefault, chunk_words, chunk_words)
        )
    return words
