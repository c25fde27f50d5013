"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state with a self-loop for every byte and applies one gadget per
merge ``(left, right)``, in priority order:

* every ``left``, ``right`` path gets an arc for the merged token with the same target state;
* ``left`` is redirected to a new copy of its old target state without the arc for ``right``.

All arcs with the same label share a target, so the transition table stores only that target and
each state's forbidden arcs. A state that forbids ``right`` also forbids any token later built by
appending to ``right``. Labels are ranked so that those tokens form a contiguous range, which keeps
the table to a few megabytes.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

from halfstar.llm.ragged import RaggedArray

NO_TOKEN = -1
START_STATE = 0
WALK_CHUNK_BYTES = 1 << 14
# Below this many words, a vectorized step is slower than processing each word separately.
MIN_VECTORIZED_BATCH_SIZE = 24

Merge = tuple[int, int, int]


class LabelTrie:
    """Trie for matching arc labels against the input at each position."""

    def __init__(self, tokens: Mapping[bytes, int]) -> None:
        prefixes = {
            label[:length] for label in tokens for length in range(len(label) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.tokens = np.array(
            [tokens.get(prefix, NO_TOKEN) for prefix in prefixes], np.int32
        )
        # Edges are stored in one bitmap. With this node order, the n-th set bit leads to node n.
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]], np.uint64
        )
        self.bitmap = np.zeros(4 * len(prefixes), np.uint64)
        np.bitwise_or.at(self.bitmap, edges >> 6, 1 << (63 - (edges & 63)))
        counts = np.bitwise_count(self.bitmap)
        self.edges_before = np.cumsum(counts, dtype=np.int64) - counts

    def longest(self, words: RaggedArray) -> np.ndarray:
        """Return the longest token starting at each byte, without crossing a word boundary."""
        chunk_matches = map(self._walk, words.chunks(WALK_CHUNK_BYTES))
        return np.concatenate([np.empty(0, np.int32), *chunk_matches])

    def _walk(self, words: RaggedArray) -> np.ndarray:
        matches = np.full(len(words.values), NO_TOKEN, np.int32)
        has_next = np.ones(len(matches) + 1, bool)
        has_next[words.offsets] = False
        pos = np.arange(len(matches))
        nodes = np.zeros(len(matches), np.int64)
        depth = 0
        while len(pos):
            byte = words.values[pos]
            slots = 4 * nodes + (byte >> 6)
            bits = self.bitmap[slots] >> (63 - (byte & 63))
            active = np.flatnonzero(bits & 1 == 1)
            pos = pos[active]
            nodes = (self.edges_before[slots] + np.bitwise_count(bits))[active]
            tokens = self.tokens[nodes]
            terminal = np.flatnonzero(tokens != NO_TOKEN)
            matches[pos[terminal] - depth] = tokens[terminal]
            active = np.flatnonzero(has_next[pos + 1])
            pos = pos[active] + 1
            nodes = nodes[active]
            depth = depth + 1
        return matches


class TokenAutomaton:
    """Tokenization DFA built from ``merges``: ``(left, right, merged)`` triples in priority order.

    ``labels`` holds the bytes of every token. ``atoms`` are the base tokens that no merge produces:
    single bytes, and tokens that only ever match a whole word.
    """

    def __init__(
        self, labels: Sequence[bytes], atoms: Sequence[int], merges: Sequence[Merge]
    ):
        _validate_merge_order(atoms, merges)
        self.lengths = np.array([len(label) for label in labels])
        self.labels = RaggedArray.of_lengths(
            np.frombuffer(b"".join(labels), np.uint8), self.lengths
        )
        vocabulary = {
            labels[token]: token for token in [*atoms, *(merge[2] for merge in merges)]
        }
        self.trie = LabelTrie(vocabulary)
        self.shorter = np.array(
            [_longest_prefix(label, vocabulary) for label in labels], np.int32
        )
        self.ranks, subtree_ends = _rank_labels(len(labels), atoms, merges)
        self.targets, forbidden_ranges = _apply_gadgets(
            merges, self.ranks.tolist(), subtree_ends
        )
        self.gap_bounds = _compute_gap_bounds(forbidden_ranges, len(labels))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = (states * len(self.ranks) + self.ranks[tokens]).astype(
            self.gap_bounds.dtype
        )
        return np.searchsorted(self.gap_bounds, flat_indices, "right") & 1 == 0

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Tokenize non-empty words by finding each word's unique path through the automaton.

        All words advance in one vectorized loop, trying the longest label first and backtracking
        at dead ends. Only one path reaches any position, so no position is entered twice. The last
        few long words are finished one at a time.
        """
        longest = self.trie.longest(words)
        path = np.full(len(longest), NO_TOKEN, np.int32)
        states = np.full(len(longest), START_STATE)
        backpointers = np.zeros(len(longest), np.int64)
        pos, ends = words.starts, words.offsets[1:]
        path[pos] = longest[pos]
        while len(pos) >= MIN_VECTORIZED_BATCH_SIZE:
            tokens = path[pos]
            is_allowed = self.has_arc(states[pos], tokens)
            token_ends = pos + self.lengths[tokens]

            advancing = np.flatnonzero(is_allowed & (token_ends < ends))
            next_pos = token_ends[advancing]
            path[next_pos] = longest[next_pos]
            states[next_pos], backpointers[next_pos] = (
                self.targets[tokens[advancing]],
                pos[advancing],
            )

            rejected = np.flatnonzero(~is_allowed)
            retry_pos = self._next_choice(path, backpointers, pos[rejected])
            pos = np.concatenate([next_pos, retry_pos])
            ends = ends[np.concatenate([advancing, rejected])]
        for start, end in zip(pos.tolist(), ends.tolist()):
            self._walk_alone(start, end, longest, path, states, backpointers)
        token_starts = np.flatnonzero(path != NO_TOKEN)
        return RaggedArray(
            path[token_starts], np.searchsorted(token_starts, words.offsets)
        )

    def decode(self, tokens: RaggedArray) -> RaggedArray:
        """Decode each row of tokens to bytes by concatenating their labels."""
        token_bytes = self.labels.take(tokens.values)
        return RaggedArray(token_bytes.values, token_bytes.offsets[tokens.offsets])

    def _walk_alone(self, at: int, end: int, *buffers: np.ndarray) -> None:
        """Encode one word from position ``at`` to ``end``; the scalar version of :meth:`encode`."""
        longest, path, states, backpointers = map(memoryview, buffers)
        tables = self.gap_bounds, self.ranks, self.lengths, self.targets, self.shorter
        gap_bounds, ranks, lengths, targets, shorter = map(memoryview, tables)
        while True:
            token = path[at]
            if token == NO_TOKEN:
                at = backpointers[at]
                path[at] = shorter[path[at]]
            elif bisect_right(gap_bounds, states[at] * len(ranks) + ranks[token]) & 1:
                path[at] = shorter[token]
            elif (next_pos := at + lengths[token]) < end:
                path[next_pos], states[next_pos], backpointers[next_pos] = (
                    longest[next_pos],
                    targets[token],
                    at,
                )
                at = next_pos
            else:
                return

    def _next_choice(
        self, path: np.ndarray, backpointers: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Try the next shorter label at each position, backtracking where none remains."""
        pending = np.arange(len(at))
        while len(pending):
            path[at[pending]] = candidates = self.shorter[path[at[pending]]]
            pending = pending[candidates == NO_TOKEN]
            at[pending] = backpointers[at[pending]]
        return at


def _validate_merge_order(atoms: Sequence[int], merges: Sequence[Merge]) -> None:
    defined = set(atoms)
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError(
                f"token {merged} must be made once, of tokens made before it"
            )
        defined.add(merged)


def _longest_prefix(label: bytes, tokens: Mapping[bytes, int]) -> int:
    prefixes = (label[:length] for length in range(len(label) - 1, 0, -1))
    return next((tokens[prefix] for prefix in prefixes if prefix in tokens), NO_TOKEN)


def _rank_labels(
    n_tokens: int, atoms: Sequence[int], merges: Sequence[Merge]
) -> tuple[np.ndarray, list[int]]:
    """Rank tokens in pre-order, where each merged token is a child of its left token.

    Children are ordered latest merge first. Returns the ranks and the end of each token's subtree.
    """
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    subtree_ends, total = [0] * n_tokens, 0
    for atom in atoms:
        subtree_ends[atom] = total = total + subtree_sizes[atom]
    unassigned_ends = subtree_ends.copy()
    for left, _, merged in merges:
        subtree_ends[merged] = unassigned_ends[merged] = unassigned_ends[left]
        unassigned_ends[left] -= subtree_sizes[merged]
    return np.subtract(subtree_ends, subtree_sizes), subtree_ends


def _apply_gadgets(
    merges: Sequence[Merge], ranks: list[int], subtree_ends: list[int]
) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Return each token's target state and the bounds of each state's forbidden rank ranges."""
    targets = [START_STATE] * len(ranks)
    forbidden_ranges = [()]
    pending_ends = subtree_ends.copy()
    for left, right, merged in merges:
        targets[merged] = targets[right]
        forbidden_ranges.append(
            (*forbidden_ranges[targets[left]], ranks[right], pending_ends[right])
        )
        targets[left] = len(forbidden_ranges) - 1
        pending_ends[left] = ranks[merged]
    reachable, renumbered = np.unique([START_STATE, *targets], return_inverse=True)
    return renumbered[1:], [forbidden_ranges[state] for state in reachable]


def _compute_gap_bounds(
    forbidden_ranges: Sequence[tuple[int, ...]], n_tokens: int
) -> np.ndarray:
    """Return the start and end of each run of missing arcs in the row-major state-by-rank table."""
    index_dtype = np.min_scalar_type(len(forbidden_ranges) * n_tokens)
    rows = []
    for state, bounds in enumerate(forbidden_ranges):
        starts, ends = np.sort(np.array(bounds, index_dtype).reshape(-1, 2), axis=0).T
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        rows.append(np.column_stack([starts, ends]).ravel() + state * n_tokens)
    return np.concatenate(rows)
