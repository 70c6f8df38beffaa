"""Selection of the tree nodes to evaluate in the next pass over the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from riskframe.training.blocks import ModelState, NodeRequest, NodeResult, PartialTree
from riskframe.training.growth import ROOT, Split, NodeStats, Tree, grow_best_first

# For nodes with at most this many rows (about 5 MB), shuffle the rows instead of partial histograms.
SMALL_NODE_ROWS = 32_768


class Frontier:
    """Grows a best-first tree with about one pass per level instead of one per leaf.

    Before each pass, best-first growth is replayed using the splits computed so far, and all unexplored
    leaves are requested in one batch. The tree is complete when no unexplored leaves remain.
    """

    def __init__(
        self,
        model: ModelState,
        tree_no: int,
        feature_indices: Sequence[int],
        n_rows: int,
    ):
        self._settings = model.settings
        rng = np.random.default_rng([self._settings.seed, tree_no - 1])
        n_sampled = max(
            round(self._settings.feature_fraction * len(feature_indices)), 1
        )
        sampled_features = np.sort(
            rng.choice(feature_indices, n_sampled, replace=False)
        )
        self._tree = PartialTree(
            model,
            sampled_features,
            rng.integers(2**64, dtype=np.uint64) | np.uint64(1),
            {},
        )
        self._n_rows = n_rows
        self._root: NodeStats | None = None
        self._folders: dict[int, str] = {}
        self._known: dict[int, Split | None] = {}

    @property
    def is_small(self) -> bool:
        """Whether the whole tree is likely to be built in a single pass."""
        return self._n_rows <= SMALL_NODE_ROWS

    def requests(self) -> list[NodeRequest]:
        """Return the node requests for the next pass, or an empty list if the tree is complete."""
        if self._root is None:
            return [self._request(ROOT, self._n_rows)]
        unexplored: dict[int, float] = {}

        def lookup_split(node: int, n_rows: float) -> Split | None:
            if node not in self._known:
                unexplored[node] = n_rows
            return self._known.get(node)

        splits = grow_best_first(
            ROOT,
            self._root.n_rows,
            lookup_split,
            self._settings.max_leaves - 1,
            self._settings,
        )
        self._tree = replace(self._tree, splits=splits)

        # Histogram subtraction: if the parent's histogram is stored, scan only the smaller child and derive the other.
        def should_derive_from_sibling(node: int) -> bool:
            is_larger = (unexplored[node], node) > (
                unexplored.get(node ^ 1, math.inf),
                node ^ 1,
            )
            return (
                is_larger
                and unexplored[node] > SMALL_NODE_ROWS
                and node // 2 in self._folders
            )

        requests = {
            node: self._request(node, n_rows) for node, n_rows in unexplored.items()
        }
        for node in filter(should_derive_from_sibling, unexplored):
            n_rows = requests.pop(node).n_rows + unexplored[node ^ 1]
            requests[node ^ 1] = requests[node ^ 1]._replace(
                n_rows=n_rows, parent_folder=self._folders[node // 2]
            )
        return list(requests.values())

    def learn(self, node: int, result: NodeResult) -> None:
        """Record the result of a node request."""
        if node == ROOT:
            self._root = result.totals
        self._folders |= result.folders
        self._known |= result.splits

    def tree(self) -> Tree:
        """Return the completed tree."""
        return Tree(self._root, dict(self._tree.splits))

    def _request(self, node: int, n_rows: float) -> NodeRequest:
        """Build a request. Small nodes explore twice their proportional share of splits; later passes find any more."""
        max_splits = self._settings.max_leaves - 1
        split_budget = min(
            1 + int(2 * max_splits * n_rows / max(self._n_rows, 1)), max_splits
        )
        return NodeRequest(
            self._tree, node, n_rows, split_budget if n_rows <= SMALL_NODE_ROWS else 0
        )
