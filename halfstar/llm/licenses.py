"""License detection using a positional inverted index of rare words.

Only the license words with the highest inverse document frequency (IDF) are indexed, along with
their positions in the templates. When a file contains such a word, each posting votes for the start
position of its template. Candidates supported by two postings are then verified: every key phrase
of the template must match exactly, and enough of its other words must appear nearby.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.license_templates import TEMPLATES, LicenseTemplate
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.texts import (
    to_valid_utf8,
    iter_block_slices,
    build_byte_class_table,
    unpack_struct_fields,
    map_text_blocks,
    hash_words,
)

WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(MATCH_TYPE)})

MIN_SCORE = 0.7
# Position shifts tolerated for inserted or deleted words in a notice, nearest first.
POSITION_OFFSETS = sorted(range(-6, 7), key=abs)
UNKNOWN_WORD_ID = -1


class Vocabulary:
    """Maps the words in the templates to integer IDs."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        template_texts = pa.array(
            [template.wording for template in templates], pa.string()
        )
        self.hashes = np.unique(hash_words(template_texts, WORD_BYTES).values)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as word IDs, using ``UNKNOWN_WORD_ID`` for out-of-vocabulary words."""
        word_hashes = hash_words(texts, WORD_BYTES)
        word_ids = pc.index_in(word_hashes.values, pa.array(self.hashes)).fill_null(
            UNKNOWN_WORD_ID
        )
        return RaggedArray(word_ids.to_numpy(), word_hashes.offsets)


@dataclass(frozen=True)
class IndexedTemplate:
    """A template's word IDs, their normalized IDF weights, and its key phrases with positions."""

    label: str
    words: list[int]
    weights: list[float]
    key_phrases: list[tuple[int, list[int]]]

    def rare_places(self, min_score: float) -> list[int]:
        """Return the positions of the rarest words, enough that any match contains at least two."""
        by_rarity = np.argsort(np.negative(self.weights), kind="stable")
        missing_weight = np.cumsum(np.take(self.weights, by_rarity[1:]))
        return by_rarity[
            : np.searchsorted(missing_weight, 1 - min_score, "right") + 2
        ].tolist()

    def locate(self, words: list[int], candidate_start: int) -> int | None:
        """Return the template's start near ``candidate_start``, or None if a key phrase is missing."""
        starts = [
            next(
                (
                    pos - offset
                    for pos in _iter_nearby_positions(candidate_start + offset)
                    if _has_phrase_at(words, pos, phrase)
                ),
                None,
            )
            for offset, phrase in self.key_phrases
        ]
        return None if None in starts else starts[0]

    def score(self, words: list[int], start: int) -> float:
        """Return the total weight of the template words found near their expected positions."""
        matched_weights = (
            weight
            for expected_pos, (word, weight) in enumerate(
                zip(self.words, self.weights), start
            )
            if any(
                _has_phrase_at(words, pos, [word])
                for pos in _iter_nearby_positions(expected_pos)
            )
        )
        return round(sum(matched_weights), 9)


class LicenseIndex:
    """Positional inverted index of the templates' rarest words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: np.ndarray, min_score: float
    ) -> None:
        self.vocabulary = Vocabulary(templates)
        self.min_score = min_score
        self.templates = [self._prepare(template, idf) for template in templates]
        self.postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            for offset in template.rare_places(min_score):
                self.postings[template.words[offset]].append((template_id, offset))

    def scan(self, texts: pa.Array) -> pa.Array:
        words = self.vocabulary.encode(texts)
        is_rare = RaggedArray(np.isin(words.values, list(self.postings)), words.offsets)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_rare.reduce(np.logical_or, False)):
            rare_positions = np.flatnonzero(is_rare.row(row)).tolist()
            matches[row] = sorted(
                set(self._matches(words.row(row).tolist(), rare_positions))
            )
        columns = [words.lengths, pa.array(matches, pa.list_(MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(SCAN_RESULT_TYPE))

    def _matches(self, words: list[int], rare_positions: list[int]) -> Iterator[tuple]:
        votes = Counter(
            (template_id, pos - offset)
            for pos in rare_positions
            for template_id, offset in self.postings[words[pos]]
        )
        for template_id, candidate_start in votes:
            template = self.templates[template_id]
            n_votes = sum(
                votes.get((template_id, candidate_start + shift), 0)
                for shift in POSITION_OFFSETS
            )
            if n_votes < min(2, len(template.words)):
                continue
            start = template.locate(words, candidate_start)
            if (
                start is not None
                and (score := template.score(words, start)) >= self.min_score
            ):
                end = min(len(words), start + len(template.words))
                yield max(0, start), end, template_id, template.label, score

    def _prepare(self, template: LicenseTemplate, idf: np.ndarray) -> IndexedTemplate:
        parts = self.vocabulary.encode(pa.array(re.split(r"[][]", template.wording)))
        key_phrases = [
            (int(offset), part.tolist()) for offset, part in zip(parts.starts, parts)
        ][1::2]
        if not key_phrases:
            raise ValueError(f"the template of {template.label} marks no key phrase")
        weights = idf[parts.values] / idf[parts.values].sum()
        return IndexedTemplate(
            template.label, parts.values.tolist(), weights.tolist(), key_phrases
        )


def build_license_index(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> LicenseIndex:
    """Index the templates using IDF weights computed over all of ``docs``.

    Only one count per template word is collected to the driver. If ``docs`` is empty, all words
    have the same IDF.
    """
    vocabulary = Vocabulary(templates)
    vocab_size = len(vocabulary.hashes)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            counts[vocab_size] += len(batch)
            for block_slice in iter_block_slices(batch[0]):
                words = vocabulary.encode(batch[0][block_slice])
                doc_word_keys = (words.owners() * vocab_size + words.values)[
                    words.values != UNKNOWN_WORD_ID
                ]
                counts += np.bincount(
                    np.unique(doc_word_keys) % vocab_size, minlength=vocab_size + 1
                )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    texts = docs.select(to_valid_utf8(text))
    totals = (
        texts.mapInArrow(count_doc_frequencies, "word BIGINT, n BIGINT")
        .groupBy("word")
        .sum("n")
    )
    counts = np.zeros(vocab_size + 1)
    for word_id, total in totals.collect():
        counts[word_id] = total
    return LicenseIndex(
        templates,
        1 + np.log((1 + counts[vocab_size]) / (1 + counts[:vocab_size])),
        min_score,
    )


def with_licenses(
    docs: DataFrame, index: LicenseIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full text.

    Each match has a ``start`` and exclusive ``end`` (zero-based word positions), the ``template``
    index, its ``label`` and a ``score`` of at most 1. Matches are sorted by those fields in order.
    Words are runs of digits, letters A-Z in either case and non-ASCII characters. A null text has
    no words and no matches.
    """
    return docs.withColumns(
        unpack_struct_fields(
            map_text_blocks(index.scan, SCAN_RESULT_TYPE, text), SCAN_RESULT_TYPE
        )
    )


def _iter_nearby_positions(position: int) -> Iterator[int]:
    return (position + shift for shift in POSITION_OFFSETS if position + shift >= 0)


def _has_phrase_at(words: list[int], at: int, phrase: list[int]) -> bool:
    return words[at : at + len(phrase)] == phrase
