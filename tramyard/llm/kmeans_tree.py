"""A hierarchical k-means tree with best-bin-first traversal of its leaves.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lloyd's algorithm stops once an iteration reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 1e-4


class KMeansTree(NamedTuple):
    """A tree stored as arrays indexed by node id, with the root at 0.

    `spans[n]` is the id range of the children of node `n`. `reach` estimates the largest offset of
    a node's vectors from its centre along any given direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    spans: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Split `sample` until each leaf has at most `leaf_size` vectors or only identical ones.

        Nodes are split breadth first, up to a limit of `max_nodes` nodes excluding the root.
        """
        rng = np.random.default_rng(0)
        centres = []
        reach = []
        offsets = [1]
        queue = deque([sample])
        while queue:
            members = queue.popleft()
            centres.append(members.mean(axis=0))
            reach.append(np.sqrt(2 * np.log(len(members)) * members.var(axis=0).mean()))
            budget = max_nodes + 1 - offsets[-1]
            clusters = _run_kmeans(
                members, min(branching, -(-len(members) // leaf_size), budget), rng
            )
            children = clusters if len(clusters) > 1 else []
            queue.extend(children)
            offsets.append(offsets[-1] + len(children))
        return cls(
            np.array(centres),
            np.array(reach),
            np.column_stack([offsets[:-1], offsets[1:]]),
        )

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy with the given leaves replaced by `subtrees`, keeping existing node ids."""
        base = KMeansTree(*map(np.copy, self))
        parts, n_nodes = [base], len(base.reach)
        for leaf, subtree in sorted(subtrees.items()):
            shifted = subtree._replace(spans=subtree.spans + n_nodes - 1)
            base.centres[leaf], base.reach[leaf], base.spans[leaf] = (
                field[0] for field in shifted
            )
            parts.append(KMeansTree(*(field[1:] for field in shifted)))
            n_nodes += len(shifted.reach) - 1
        return KMeansTree(*map(np.concatenate, zip(*parts)))

    def leaves(self) -> Iterator[int]:
        """Yield all leaves in depth-first order, which keeps nearby leaves together."""
        stack = [0]
        while stack:
            node = stack.pop()
            stack.extend(reversed(children := self._children(node)))
            if not children:
                yield node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self._children(node)):
                nearest, _ = _find_nearest_centres(
                    vectors[rows], self.centres[children]
                )
                stack.extend(
                    (children[n], rows[nearest == n]) for n in np.unique(nearest)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best bin first, prioritising nodes by estimated maximum inner product."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not (children := self._children(node)):
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            scores = (
                self.centres[child_slice] @ query + query_norm * self.reach[child_slice]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(heap, entry)

    def _children(self, node: int) -> range:
        return range(*self.spans[node].tolist())


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialisation and return the non-empty clusters."""
    centres = vectors[rng.integers(len(vectors), size=1)]
    distances = np.square(vectors - centres[0]).sum(axis=1)
    while len(centres) < n_clusters and 0 < distances.sum() < np.inf:
        new_centre = vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        centres = np.vstack([centres, new_centre])
        distances = np.minimum(distances, np.square(vectors - new_centre).sum(axis=1))

    prev_error, (nearest, error) = np.inf, _find_nearest_centres(vectors, centres)
    while 0 < error < (1 - _MIN_IMPROVEMENT) * prev_error:
        membership = nearest == np.unique(nearest)[:, None]
        centres = membership @ vectors / membership.sum(axis=1, keepdims=True)
        prev_error, (nearest, error) = error, _find_nearest_centres(vectors, centres)
    return [vectors[nearest == cluster] for cluster in np.unique(nearest)]


def _find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the index of each vector's nearest centre and the total squared distance to them."""
    partial_dists = np.square(centres).sum(axis=1) - 2 * vectors @ centres.T
    return partial_dists.argmin(axis=1), partial_dists.min(axis=1).sum() + np.vdot(
        vectors, vectors
    )
