"""Feature extraction for the classifier that separates real secrets from false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np

# Words commonly found in placeholders and code identifiers.
CODE_WORDS = """
    access account admin api app auth change client config data default demo dummy enter env environ
    example fake file get here hidden insert key name none null pass password placeholder private
    public redacted replace sample secret service set settings string test the this todo token user
    value your
""".split()

DICTIONARY_SIZE = 5_000
MIN_WORD_LENGTH = 3
# Additive smoothing pseudocount per label, which keeps the log-odds of rare cue words near zero.
CUE_SMOOTHING = 10
NEIGHBOUR_WORDS = 2
WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Character class of each byte: lowercase, uppercase, digit or other.
N_CLASSES = 4
BYTE_CLASSES = np.array(
    [
        [byte.islower(), byte.isupper(), byte.isdigit(), True].index(True)
        for byte in map(int.to_bytes, range(256))
    ]
)


class Finding(NamedTuple):
    path: str
    before: str
    value: str
    after: str

    def cues(self) -> tuple[set[str], ...]:
        """Return the cue word sets from the path, just before the value and just after it."""
        path, before, after = map(_words, (self.path, self.before, self.after))
        return set(path), set(before[-NEIGHBOUR_WORDS:]), set(after[:NEIGHBOUR_WORDS])


class FindingFeaturizer:
    """Learns a dictionary, character bigram model and cue words from the context of findings."""

    def __init__(self, findings: Sequence[Finding], labels: Sequence[int]) -> None:
        context_words = (
            _words(f"{finding.before} {finding.after}") for finding in findings
        )
        words = CODE_WORDS + _most_common(context_words, DICTIONARY_SIZE)
        self.dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            if len(word) >= MIN_WORD_LENGTH:
                self.dictionary.add_word(word)
        self.dictionary.make_automaton()

        corpus = _to_byte_array(" ".join(words))
        counts = np.full((256, 256), 0.1, np.float32)
        np.add.at(counts, (corpus[:-1], corpus[1:]), 1)
        self.surprise = -np.log2(counts / counts.sum(axis=1, keepdims=True))
        self.cues = [
            _compute_log_odds(words, labels)
            for words in zip(*map(Finding.cues, findings))
        ]

    def of(self, finding: Finding) -> list[float]:
        """Return length, character statistics, coverage and the min/max log-odds per cue set."""
        value = finding.value
        features = [len(value), *self.transitions(value), self.coverage(value)]
        for log_odds, words in zip(self.cues, finding.cues()):
            scores = [0.0, *(log_odds.get(word, 0.0) for word in words)]
            features += [min(scores), max(scores)]
        return features

    def transitions(self, value: str) -> list[float]:
        """Return entropy, mean bigram surprisal and character class transition frequencies."""
        data = _to_byte_array(f" {value} ")
        lowered = _to_byte_array(f" {value.lower()} ")
        frequencies = np.unique_counts(data).counts / len(data)
        class_bigrams = N_CLASSES * BYTE_CLASSES[data[:-1]] + BYTE_CLASSES[data[1:]]
        return [
            -frequencies @ np.log2(frequencies),
            self.surprise[lowered[:-1], lowered[1:]].mean(),
            *np.bincount(class_bigrams, minlength=N_CLASSES**2) / len(class_bigrams),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowered = value.lower()
        is_covered = np.zeros(max(1, len(lowered)), bool)
        for end_index, length in self.dictionary.iter(lowered):
            is_covered[end_index + 1 - length : end_index + 1] = True
        return is_covered.mean()


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def _to_byte_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def _compute_log_odds(
    word_sets: Iterable[set[str]], labels: Sequence[int]
) -> dict[str, int]:
    """Return each word's smoothed log-odds of occurring with a secret versus a false positive.

    Values are rounded to integers so that the random forest cannot overfit to the small
    contributions of individual findings.
    """
    counts = Counter(
        (word, label) for words, label in zip(word_sets, labels) for word in words
    )
    return {
        word: round(
            math.log(
                (counts[word, 1] + CUE_SMOOTHING) / (counts[word, 0] + CUE_SMOOTHING)
            )
        )
        for word, _ in counts
    }


def _most_common(groups: Iterable[Iterable[str]], n: int) -> list[str]:
    counts = Counter(word for group in groups for word in group)
    return sorted(counts, key=lambda word: (-counts[word], word))[:n]
