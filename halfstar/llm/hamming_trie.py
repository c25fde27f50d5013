"""Self-join of binary tries under a Hamming distance threshold, run within a single task.

Nodes are traversed in pairs. A pair is pruned, along with all leaves below it, as soon as the
number of differing bits in the two paths exceeds the error budget.

The budget grows with depth. If two 64-bit values differ in at most ``k`` bits and are split into
``k + 1`` blocks on a ring, there is a starting block from which the first ``j`` blocks contain
fewer than ``j`` errors for every ``j`` (the pigeonring principle; Qin and Xiao, 2018). There is
therefore one trie for each of the ``k + 1`` rotations, and each allows no errors in its first
block, one in its first two blocks, and so on.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from halfstar.llm.ragged import RaggedArray

N_BITS = 64
PAIR_BATCH_SIZE = 1 << 16


def compute_block_ends(max_distance: int) -> list[int]:
    """Return the end depth of each block; paths may differ in ``e`` bits up to entry ``e``."""
    n_blocks = max_distance + 1
    return [N_BITS * block // n_blocks for block in range(1, n_blocks + 1)]


@dataclass(frozen=True)
class Tries:
    """A forest of compressed binary tries, stored in arrays indexed by node.

    With ``n`` leaves, leaf ``i`` is node ``i``, and the branch node between it and the next leaf is
    ``n + i``. A node's height is the number of low bits in which its leaves may differ; their
    higher bits all match the node's path.
    """

    paths: np.ndarray
    heights: np.ndarray
    children: np.ndarray
    outer_leaves: np.ndarray
    roots: np.ndarray

    @classmethod
    def build(cls, paths: RaggedArray) -> Self:
        """Build one trie, bottom-up, for each non-empty row of distinct, ascending 64-bit paths."""
        n = len(paths.values)
        branch_heights = _bit_length(paths.values ^ np.roll(paths.values, -1))
        branch_heights[paths.offsets[1:] - 1] = 0
        children = np.zeros((2, 2 * n), np.int32)
        outer_leaves = np.tile(np.arange(n, dtype=np.int32), (2, 2))
        # The root of each completed subtrie, stored at the index of its first and last leaf.
        subtrie_roots = np.arange(n, dtype=np.int32)
        for height in np.unique(branch_heights[branch_heights > 0]):
            splits = np.flatnonzero(branch_heights == height)
            left, right = children[:, n + splits] = (
                subtrie_roots[splits],
                subtrie_roots[splits + 1],
            )
            first = outer_leaves[0, left]
            last = outer_leaves[1, right]
            outer_leaves[:, n + splits] = first, last
            subtrie_roots[first] = subtrie_roots[last] = n + splits
        heights = np.concatenate([np.zeros_like(branch_heights), branch_heights])
        return cls(
            np.tile(paths.values, 2),
            heights,
            children,
            outer_leaves,
            subtrie_roots[paths.starts],
        )

    @property
    def n_leaves(self) -> int:
        return len(self.paths) // 2

    def siblings(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Return the child pair of the branch after each selected leaf, to seed a self-join."""
        branches = self.n_leaves + np.flatnonzero(leaf_mask)
        return self.children[:, branches[self.heights[branches] > 0]]

    def join(self, pairs: np.ndarray, max_distance: int) -> np.ndarray:
        """Label each leaf with the smallest leaf connected to it by matches below the node pairs.

        The traversal is depth-first and batched. Matches are merged into components incrementally,
        so memory does not grow with their number. Nodes in the same component are not compared.
        """
        budgets = np.searchsorted(
            compute_block_ends(max_distance), N_BITS - np.arange(N_BITS + 1)
        )
        labels = np.arange(2 * self.n_leaves, dtype=np.int32)
        stack, edges, n_edges = [pairs], [], 0
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIR_BATCH_SIZE:
                pairs, remaining = np.hsplit(pairs, [PAIR_BATCH_SIZE])
                stack.append(remaining)
            child_pairs, matches = self._descend(pairs, budgets, labels)
            if child_pairs.size:
                stack.append(child_pairs)
            edges.append(matches)
            n_edges += matches.shape[1]
            if n_edges >= self.n_leaves or not stack:
                labels = self._merged(labels, np.hstack(edges))
                edges, n_edges = [], 0
        return labels[: self.n_leaves]

    def _descend(
        self, pairs: np.ndarray, budgets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the higher node of each pair within budget; return child pairs and leaf matches."""
        height = np.maximum(*self.heights[pairs])
        distances = np.bitwise_count(np.bitwise_xor(*self.paths[pairs]) >> height)
        is_candidate = (distances <= budgets[height]) & np.not_equal(*labels[pairs])
        internal_pairs = pairs.compress(is_candidate & (height > 0), axis=1)
        higher, lower = np.where(
            np.less(*self.heights[internal_pairs]), internal_pairs[::-1], internal_pairs
        )
        child_pairs = np.stack(
            [self.children.take(higher, axis=1).ravel(), np.tile(lower, 2)]
        )
        return child_pairs, pairs.compress(is_candidate & (height == 0), axis=1)

    def _merged(self, labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the component label of each node after merging ``edges``.

        A branch node that spans multiple components gets a unique label.
        """
        leaf_labels = labels[: self.n_leaves].copy()
        while (edges := edges.compress(np.not_equal(*leaf_labels[edges]), axis=1)).size:
            endpoint_labels = leaf_labels[edges]
            np.minimum.at(
                leaf_labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0)
            )
            while not np.array_equal(
                parent_labels := leaf_labels[leaf_labels], leaf_labels
            ):
                leaf_labels = parent_labels
        run_ids = np.cumsum(np.diff(leaf_labels, prepend=0) != 0)
        is_uniform = np.equal(*run_ids[self.outer_leaves])
        node_ids = np.arange(len(labels), dtype=np.int32)
        return np.where(is_uniform, leaf_labels[self.outer_leaves[0]], node_ids)


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
