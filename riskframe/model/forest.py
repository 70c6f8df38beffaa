"""Compact array representation of the trees of one or more fold models, for evaluation on executors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import ModelError

# Model size depends on the hyperparameters, not the data volume. Five folds of 3,000 trees with 36
# leaves have about a million nodes; a model at this limit takes 330 MB.
MAX_NODES = 8_000_000

NODE_KEY = ["fold", "tree_no", "node_no"]
NODE_COLUMNS = [
    *NODE_KEY,
    "is_leaf",
    "feature",
    "threshold",
    "missing_left",
    "left_no",
    "right_no",
    "leaf_value",
]
NODE_SCHEMA = (
    "node_id bigint, fold int, tree_no int, node_no int, is_leaf boolean, feature string, threshold double, "
    "missing_left boolean, left_no int, right_no int, leaf_value double"
)

# ``place`` is the feature's index in the vector, or LEAF. Child indices are relative to their tree.
LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("fold", "i4"),
        ("tree_no", "i4"),
        ("node_no", "i4"),
        ("place", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("left", "i4"),
        ("right", "i4"),
        ("leaf_value", "f8"),
    ]
)


@dataclass(frozen=True, eq=False)
class Forest:
    """``NODE_DTYPE`` records sorted by ``NODE_KEY``. A fold's margin is the sum of a row's leaf values."""

    nodes: np.ndarray

    @classmethod
    def from_table(cls, nodes_df: DataFrame, feature_names: Sequence[str]) -> Forest:
        """Load and validate a node table."""
        return cls.from_frame(
            nodes_df.select(*NODE_COLUMNS).limit(MAX_NODES + 1).toArrow().to_pandas(),
            feature_names,
        )

    @classmethod
    def from_frame(cls, table: pd.DataFrame, feature_names: Sequence[str]) -> Forest:
        """Build a forest from a table of ``NODE_COLUMNS``, validating the tree structure and feature names."""
        if not 0 < len(table) <= MAX_NODES:
            raise ModelError(f"A model must have between 1 and {MAX_NODES} nodes")
        _raise_on_invalid_nodes(table, table.isna().any(axis=1), "has an empty field")
        table = table.sort_values(NODE_KEY, ignore_index=True)
        _raise_on_invalid_nodes(table, table.duplicated(NODE_KEY), "is listed twice")

        is_split = ~table.is_leaf.to_numpy(bool)
        table["place"] = np.where(
            is_split, pd.Index(feature_names).get_indexer(table.feature), LEAF
        )
        _raise_on_invalid_nodes(
            table, is_split & (table.place < 0), "splits on an unknown feature"
        )

        index_in_tree = table.groupby(["fold", "tree_no"]).cumcount().to_numpy()
        tree_start = np.arange(len(table)) - index_in_tree
        keys = pd.MultiIndex.from_frame(table[NODE_KEY])
        n_parents = np.zeros(len(table), int)
        for side in ("left", "right"):
            child = keys.get_indexer(
                pd.MultiIndex.from_frame(table[["fold", "tree_no", f"{side}_no"]])
            )
            _raise_on_invalid_nodes(
                table, is_split & (child < 0), f"has an unknown {side} child"
            )
            n_parents += np.bincount(child[is_split], minlength=len(table))
            table[side] = np.where(is_split, child - tree_start, -1)
        _raise_on_invalid_nodes(
            table,
            (index_in_tree == 0) != (table.node_no == 0),
            "is in a tree that does not start at node 0",
        )
        _raise_on_invalid_nodes(
            table, n_parents != (index_in_tree > 0), "has the wrong number of parents"
        )

        records = np.empty(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            records[name] = table[name]
        return cls(records)

    @classmethod
    def combine(cls, forests: Iterable[Forest]) -> Forest:
        """Merge forests with distinct folds into one."""
        nodes = np.concatenate([forest.nodes for forest in forests])
        return cls(nodes[np.argsort(nodes["fold"], kind="stable")])

    def to_table(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return the node table, with ``node_id`` in key order. Leaves have an empty feature and children of -1."""
        nodes = self.nodes
        is_leaf = nodes["place"] == LEAF
        starts = self._tree_starts()
        tree_start = np.repeat(starts, np.diff(starts, append=len(nodes)))
        columns = {name: nodes[name] for name in NODE_DTYPE.names} | {
            "node_id": np.arange(1, len(nodes) + 1),
            "is_leaf": is_leaf,
            "feature": np.array([*feature_names, ""], object)[nodes["place"]],
            "left_no": np.where(
                is_leaf, -1, nodes["node_no"][tree_start + nodes["left"]]
            ),
            "right_no": np.where(
                is_leaf, -1, nodes["node_no"][tree_start + nodes["right"]]
            ),
        }
        return spark.createDataFrame(
            pa.table(columns).select(["node_id", *NODE_COLUMNS]), NODE_SCHEMA
        )

    @property
    def folds(self) -> list[int]:
        """The fold numbers in ascending order."""
        return np.unique(self.nodes["fold"]).tolist()

    @property
    def n_trees(self) -> int:
        """The total number of trees across all folds."""
        return len(self._tree_starts())

    def fold(self, fold: int) -> Forest:
        """Return the model for the given fold."""
        return Forest(self.nodes[self.nodes["fold"] == fold])

    def last_fold(self) -> Forest:
        """Return the model for the highest fold, which is used when scoring requires a single model."""
        return self.fold(self.folds[-1])

    def require_single_fold(self) -> None:
        """Raise ``ModelError`` unless there is exactly one fold, since trees must not be summed across folds."""
        if len(self.folds) != 1:
            raise ModelError(
                f"Expected the model of one fold, not of the folds {self.folds}"
            )

    def between(self, start: int, end: int) -> Forest:
        """Return the trees with ``start < tree_no <= end``."""
        return Forest(
            self.nodes[(self.nodes["tree_no"] > start) & (self.nodes["tree_no"] <= end)]
        )

    def followed_by(self, other: Forest) -> Forest:
        """Return this single-fold model with the trees of ``other`` appended."""
        self.require_single_fold()
        new_nodes = other.nodes.copy()
        new_nodes["fold"], new_nodes["tree_no"] = (
            self.folds[0],
            new_nodes["tree_no"] + self.nodes["tree_no"].max(),
        )
        return Forest(np.concatenate([self.nodes, new_nodes]))

    def on_subset(self, feature_indices: Sequence[int]) -> Forest:
        """Reindex the trees for a feature subset. The indices must be ascending and cover every split feature."""
        nodes = self.nodes.copy()
        nodes["place"] = np.where(
            nodes["place"] == LEAF,
            LEAF,
            np.searchsorted(feature_indices, nodes["place"]),
        )
        return Forest(nodes)

    def trees(self) -> list[np.ndarray]:
        """Return the nodes of each tree, root first."""
        return np.split(self.nodes, self._tree_starts())[1:]

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over all trees. ``columns`` is features by rows, with NaN for missing values."""
        margins = np.zeros(columns.shape[1])
        for tree in self.trees():
            margins += tree["leaf_value"].take(predict_leaf_indices(tree, columns))
        return margins

    def occupancy(
        self, columns: np.ndarray, subsets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Count the rows that end at each node, for each subset of rows."""
        counts = []
        for tree in self.trees():
            leaf_indices = predict_leaf_indices(tree, columns)
            counts.append(
                [
                    np.bincount(leaf_indices[row_indices], minlength=len(tree))
                    for row_indices in subsets
                ]
            )
        return np.hstack(counts)

    def _tree_starts(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["node_no"] == 0)


def predict_leaf_indices(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index within the tree. Values at or below the threshold go left.

    Every split is evaluated for all rows and the results are combined arithmetically. On contiguous
    columns this is several times faster than traversing the tree row by row.
    """
    nodes = tree[["place", "threshold", "missing_left", "left", "right"]].tolist()
    index_type = np.min_scalar_type(-len(nodes)).type
    return np.broadcast_to(
        _traverse_subtree(nodes, columns, index_type, 0), columns.shape[1]
    )


def _traverse_subtree(
    nodes: Sequence[tuple], columns: np.ndarray, index_type: type, index: int
) -> np.ndarray:
    """Return each row's leaf index for the subtree rooted at ``index``.

    Defined at module level because a recursive closure would form a reference cycle, keeping every
    batch's matrix in memory until the garbage collector runs.
    """
    feature_index, threshold, missing_left, *children = nodes[index]
    if feature_index == LEAF:
        return index_type(index)
    left, right = [
        _traverse_subtree(nodes, columns, index_type, child) for child in children
    ]
    # Both comparisons are false for NaN, so missing values take the default branch.
    if missing_left:
        takes_other = columns[feature_index] > threshold
        default = left
        other = right
    else:
        takes_other = columns[feature_index] <= threshold
        default = right
        other = left
    return default + takes_other.view(np.int8) * (other - default)


def _raise_on_invalid_nodes(
    table: pd.DataFrame, is_invalid: np.ndarray | pd.Series, reason: str
) -> None:
    if is_invalid.any():
        fold, tree_no, node_no = table.loc[is_invalid, NODE_KEY].iloc[0]
        raise ModelError(f"Node {node_no} of tree {tree_no} in fold {fold} {reason}")
