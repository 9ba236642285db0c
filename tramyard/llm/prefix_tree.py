"""A prefix tree of sets, with a batched traversal for set similarity search.

All sets order their elements the same way, most frequent first, so similar sets share a prefix. A
probe's overlap with a prefix is computed once and reused for every set below it. A subtree is
pruned for a probe as soon as the remaining elements of the probe, or of the subtree's longest set,
are too few to reach the similarity threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tramyard.llm.arrays import ragged_indices, run_start_mask


class RankedSets:
    """A bounded batch of sets whose elements are encoded as ranks in descending key order.

    An element that occurs in only one set cannot contribute to an overlap. It is dropped here, but
    still counts towards the `sizes` tracked by the caller.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        n_sets = len(bounds) - 1
        _, key_idx, key_counts = np.unique(
            ~keys, return_inverse=True, return_counts=True
        )
        is_shared = (key_counts > 1)[key_idx]
        set_ids = ragged_indices(np.diff(bounds))[0][is_shared]
        ranks = (np.cumsum(key_counts > 1) - 1)[key_idx[is_shared]]

        self._entries = np.sort(set_ids << 32 | ranks)
        self._bounds = np.searchsorted(self._entries, np.arange(n_sets + 1) << 32)
        self._bits = np.zeros((ranks.max(initial=0) // 64 + 1, n_sets), np.uint64)
        np.bitwise_or.at(self._bits, (ranks >> 6, set_ids), _bit_mask(ranks))
        self.lengths = np.diff(self._bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the element ranks of the set at index `number`, in ascending order."""
        return (
            self._entries[self._bounds[number] : self._bounds[number + 1]] & 0xFFFFFFFF
        )

    def overlaps(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `ranks`, which must be ascending."""
        word_starts = np.flatnonzero(run_start_mask(ranks >> 6))
        masks = np.bitwise_or.reduceat(_bit_mask(ranks), word_starts)
        matched_bits = (
            self._bits[np.ix_(ranks[word_starts] >> 6, set_ids)] & masks[:, None]
        )
        return np.bitwise_count(matched_bits).sum(axis=0, dtype=np.int64)

    def remaining(self, set_ids: np.ndarray, min_rank: int) -> np.ndarray:
        """Count each set's elements with a rank of at least `min_rank`."""
        return self._bounds[set_ids + 1] - np.searchsorted(
            self._entries, set_ids << 32 | min_rank
        )


class Node(NamedTuple):
    """The tree members in the range [`first`, `end`), which share a prefix of length `depth`.

    The incoming edge holds the prefix elements from `parent_depth` onwards. A leaf has one member.
    """

    first: int
    end: int
    parent_depth: int
    depth: int


class PrefixTree:
    """A path-compressed trie (radix tree) over the given `members` of `sets`."""

    def __init__(self, sets: RankedSets, members: np.ndarray):
        self.members = np.array(
            sorted(members, key=lambda set_id: sets[set_id].astype(">u4").tobytes())
        )
        self._paths = [sets[member] for member in self.members]
        self._fork_depths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)]
        )
        self.root = self._node(0, len(members), 0)

    def path(self, node: Node) -> np.ndarray:
        return self._paths[node.first][: node.depth]

    def children(self, node: Node) -> Iterator[Node]:
        branch_points = np.flatnonzero(
            self._fork_depths[node.first : node.end - 1] == node.depth
        )
        child_bounds = [
            node.first,
            *(branch_points + node.first + 1).tolist(),
            node.end,
        ]
        return (
            self._node(first, end, node.depth) for first, end in pairwise(child_bounds)
        )

    def _node(self, first: int, end: int, parent_depth: int) -> Node:
        depth = self._fork_depths[first : end - 1].min(initial=len(self._paths[first]))
        return Node(first, end, parent_depth, int(depth))


def merge_similar(
    sets: RankedSets,
    tree: PrefixTree,
    probes: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a copy of `labels` with the clusters of similar probes and tree members merged.

    Two sets are similar if their Jaccard similarity is at least `percent` percent. A probe skips
    subtrees whose members all share its label, so near-duplicates that are already merged are not
    compared with each other.
    """
    labels = labels.copy()
    stack = [(tree.root, probes, np.zeros(len(probes), np.int64))]
    while stack:
        node, active_probes, overlap = stack.pop()
        members = tree.members[node.first : node.end]
        label = labels[members[0]]
        if (labels[members] == label).all():
            has_other_label = labels[active_probes] != label
            active_probes, overlap = (
                active_probes[has_other_label],
                overlap[has_other_label],
            )
            if not len(active_probes):
                continue

        path = tree.path(node)
        overlap = overlap + sets.overlaps(active_probes, path[node.parent_depth :])
        probe_remaining = sets.remaining(
            active_probes, path[-1] + 1 if node.depth else 0
        )
        max_overlap = overlap + np.minimum(
            probe_remaining, sets.lengths[members].max() - node.depth
        )
        can_match = 100 * max_overlap >= percent * (
            sizes[active_probes] + sizes[members].min() - max_overlap
        )
        active_probes, overlap = active_probes[can_match], overlap[can_match]
        if len(active_probes) and len(members) == 1:
            labels[np.isin(labels, labels[active_probes])] = label
        elif len(active_probes):
            stack += [(child, active_probes, overlap) for child in tree.children(node)]
    return labels


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
