"""Naive reference implementations of shingling, similarity clustering and repetition detection."""

from collections.abc import Sequence
from itertools import combinations, groupby


def shingles(text: str | None, size: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_similarity_clusters(
    rows: Sequence[tuple], threshold_percent: int
) -> list[tuple]:
    """Compare all pairs; return each row's id, shingle count and its component's minimum id."""
    docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in docs
        if shingle_set and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2):
        n_shared = len(left_set & right_set)
        if 100 * n_shared >= threshold_percent * (
            len(left_set) + len(right_set) - n_shared
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in docs
    ]


def brute_force_repeated_runs(
    words: Sequence, min_repeats: int = 2, min_words: int = 2
) -> list[tuple]:
    """Return (start, length, period) for each repeated run, trying every period at every word."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            n_compared = len(list(group))
            if is_match and n_compared + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, n_compared + period), period)
            start += n_compared
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_runs(words: Sequence[bytes], runs: Sequence[tuple]) -> bytes:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in drop_indices)
