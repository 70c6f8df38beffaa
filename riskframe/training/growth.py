"""Split finding and leaf value computation for growing a regularized tree from histograms.

Follows Friedman (2001), Chen and Guestrin (2016) and Ke et al. (2017). Nodes use binary heap
indexing: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from riskframe.training.settings import MAX_BINS, BoostingSettings

ROOT = 1
MISSING_BIN = 0
# Gains within this tolerance are tied, so floating-point error never decides between two splits.
GAIN_TIE_TOLERANCE = 1e-9


class NodeStats(NamedTuple):
    """A node's row count, gradient sum and hessian sum."""

    n_rows: float
    gradient: float
    hessian: float


class Split(NamedTuple):
    """A split on the feature at index ``place``. Bins up to and including ``bin_no`` go left."""

    gain: float
    place: int
    bin_no: int
    missing_left: bool
    left: NodeStats
    right: NodeStats


class Tree(NamedTuple):
    """A fitted tree: root statistics and splits keyed by node, with parents before children."""

    root: NodeStats
    splits: dict[int, Split]

    def totals(self) -> dict[int, NodeStats]:
        """Return the statistics of every node."""
        node_stats = {ROOT: self.root}
        for node, split in self.splits.items():
            node_stats[2 * node], node_stats[2 * node + 1] = split.left, split.right
        return node_stats

    def leaf_values(self, settings: BoostingSettings) -> dict[int, float]:
        """Return the value each leaf adds to the margin of its rows."""
        return {
            node: float(
                -settings.learning_rate * _newton_step(gradient, hessian, settings)
            )
            for node, (_, gradient, hessian) in self.totals().items()
            if node not in self.splits
        }


def splits_to_json(splits: Mapping[int, Split | None]) -> str:
    """Serialize a node-to-split mapping to JSON, preserving order and full precision."""
    return json.dumps(list(splits.items()))


def splits_from_json(text: str) -> dict[int, Split | None]:
    """Deserialize the output of ``splits_to_json``."""
    return {
        node: fields and Split(*fields[:-2], *map(NodeStats._make, fields[-2:]))
        for node, fields in json.loads(text)
    }


def log_loss_derivatives(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and hessian of the log loss for each row."""
    probabilities = 1 / (1 + np.exp(-margins))
    return probabilities - labels, probabilities * (1 - probabilities)


def _soft_threshold(gradient: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return np.maximum(np.abs(gradient) - settings.l1, 0)


def _regularize_hessian(hessian: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return hessian + max(settings.l2, np.finfo(float).eps)


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    return (
        np.sign(gradient)
        * _soft_threshold(gradient, settings)
        / _regularize_hessian(hessian, settings)
    )


def _compute_leaf_gain(stats: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return _soft_threshold(stats[1], settings) ** 2 / _regularize_hessian(
        stats[2], settings
    )


def build_histogram(bins: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
    """Compute row counts, gradient sums and hessian sums per feature and bin.

    ``bins`` has shape (features, rows). Each row's derivatives are packed into one complex number,
    gradient + i * hessian, so a single pass sums both. For mostly missing features, such as those from a
    history few rows have, only non-missing values are summed and the missing bin is derived by subtraction.
    """
    counts = np.empty((len(bins), MAX_BINS + 1))
    sums = np.zeros(counts.shape, complex)
    total = derivatives.sum()
    for feature, column in enumerate(bins):
        is_sparse = 3 * np.count_nonzero(column) < len(column)
        rows = np.flatnonzero(column != MISSING_BIN) if is_sparse else slice(None)
        bin_indices = column[rows].astype(np.intp)
        counts[feature] = np.bincount(bin_indices, minlength=MAX_BINS + 1)
        np.add.at(sums[feature], bin_indices, derivatives[rows])
        if is_sparse:
            counts[feature, MISSING_BIN] = len(column) - len(bin_indices)
            sums[feature, MISSING_BIN] = total - sums[feature].sum()
    return np.array([counts, sums.real, sums.imag])


def serialize_histogram(histogram: np.ndarray) -> bytes:
    """Serialize the non-empty bins as a header, a bitmap, counts in the smallest dtype that fits, and sums."""
    non_empty = histogram[0] > 0
    counts = histogram[0][non_empty]
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    header = np.array([len(non_empty), counts.itemsize], np.int32)
    return b"".join(
        part.tobytes()
        for part in (header, np.packbits(non_empty), counts, histogram[1:, non_empty])
    )


def deserialize_histogram(payload: bytes) -> np.ndarray:
    """Deserialize the output of ``serialize_histogram``."""
    stream = io.BytesIO(payload)
    n_features, count_bytes = np.frombuffer(stream.read(8), np.int32).tolist()
    histogram = np.zeros((3, n_features * (MAX_BINS + 1)))
    non_empty = np.flatnonzero(
        np.unpackbits(np.frombuffer(stream.read(histogram.shape[1] // 8), np.uint8))
    )
    histogram[0, non_empty] = np.frombuffer(
        stream.read(count_bytes * len(non_empty)), f"u{count_bytes}"
    )
    histogram[1:, non_empty] = np.frombuffer(stream.read()).reshape(2, -1)
    return histogram.reshape(3, n_features, -1)


def compute_node_stats(histogram: np.ndarray) -> NodeStats:
    """Compute a node's statistics from its histogram."""
    return NodeStats(*histogram[:, 0].sum(axis=1).tolist())


def find_best_split(
    histogram: np.ndarray, feature_indices: np.ndarray, settings: BoostingSettings
) -> Split | None:
    """Return the best valid split for a histogram of the features at ``feature_indices``, or None.

    Ties prefer the first feature, then the lowest bin, then sending missing values right.
    """
    parent_stats = np.array(compute_node_stats(histogram))[:, None]
    # An empty bin gives the same split as the previous bin, so only the first equivalent split is evaluated.
    is_candidate = histogram[0, :, 1:] > 0
    is_candidate[:, 0] = True
    candidates = np.flatnonzero(is_candidate)
    cumulative_stats = (
        histogram[:, :, 1:].cumsum(axis=2).reshape(3, -1).take(candidates, axis=1)
    )
    missing_stats = histogram[:, :, MISSING_BIN].take(candidates // MAX_BINS, axis=1)

    left_options = (cumulative_stats, cumulative_stats + missing_stats)
    gains = np.column_stack(
        [
            _compute_split_gains(left_stats, parent_stats, settings)
            for left_stats in left_options
        ]
    )
    max_gain = gains.max()
    if max_gain <= settings.min_gain:
        return None
    best_index, missing_left = divmod(
        int(
            np.argmax(
                (gains >= max_gain - GAIN_TIE_TOLERANCE) & (gains > settings.min_gain)
            )
        ),
        2,
    )
    feature, edge = divmod(int(candidates[best_index]), MAX_BINS)
    left_stats = left_options[missing_left][:, best_index]
    child_stats = NodeStats(*left_stats.tolist()), NodeStats(
        *(parent_stats[:, 0] - left_stats).tolist()
    )
    return Split(
        float(gains[best_index, missing_left]),
        int(feature_indices[feature]),
        edge + 1,
        bool(missing_left),
        *child_stats,
    )


def _compute_split_gains(
    left: np.ndarray, parent: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return each candidate split's gain, or 0 if a child is below the minimum row count or hessian sum."""
    right = parent - left
    has_min_rows = np.minimum(left[0], right[0]) >= settings.min_leaf_rows
    has_min_hessian = np.minimum(left[2], right[2]) >= settings.min_leaf_hessian
    return (
        _compute_leaf_gain(left, settings)
        + _compute_leaf_gain(right, settings)
        - _compute_leaf_gain(parent, settings)
    ) * (has_min_rows & has_min_hessian)


def grow_best_first(
    root: int,
    n_rows: float,
    get_split: Callable[[int, float], Split | None],
    max_splits: int,
    settings: BoostingSettings,
) -> dict[int, Split]:
    """Repeatedly split the leaf with the highest gain. ``get_split(node, n_rows)`` supplies each leaf's best split."""
    splits: dict[int, Split] = {}
    candidates: dict[int, Split] = {}
    new_leaves = [(root, n_rows)]
    while len(splits) < max_splits:
        for node, size in new_leaves:
            can_split = (
                node.bit_length() <= settings.max_depth
                and size >= 2 * settings.min_leaf_rows
            )
            if can_split and (split := get_split(node, size)):
                candidates[node] = split
        if not candidates:
            break
        max_gain = max(split.gain for split in candidates.values())
        tied_nodes = [
            node
            for node, split in candidates.items()
            if split.gain >= max_gain - GAIN_TIE_TOLERANCE
        ]
        # A node ID's bits encode its path from the root, so binary strings sort leaves from left to right.
        node = min(tied_nodes, key=bin if settings.leftmost_first else None)
        split = splits[node] = candidates.pop(node)
        new_leaves = [(2 * node, split.left.n_rows), (2 * node + 1, split.right.n_rows)]
    return splits


def partition_rows(
    bins: np.ndarray, rows: np.ndarray, split: Split
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the left and right children, given the bins of the split feature."""
    values = bins.take(rows)
    goes_left = values <= split.bin_no
    if not split.missing_left:
        goes_left &= values != MISSING_BIN
    return rows.compress(goes_left), rows.compress(~goes_left)


def assign_rows_to_leaves(
    bins: Mapping[int, np.ndarray], rows: np.ndarray, splits: Mapping[int, Split]
) -> dict[int, np.ndarray]:
    """Return the row indices in each leaf, given ``bins`` keyed by feature index."""
    leaf_rows = {ROOT: rows}
    for node, split in splits.items():
        leaf_rows[2 * node], leaf_rows[2 * node + 1] = partition_rows(
            bins[split.place], leaf_rows.pop(node), split
        )
    return leaf_rows


def explore_subtree(
    root: int,
    bins: np.ndarray,
    derivatives: np.ndarray,
    feature_indices: np.ndarray,
    max_splits: int,
    settings: BoostingSettings,
) -> tuple[np.ndarray, dict[int, Split | None]]:
    """Compute a small node's histogram from its rows, and the best splits for it and its likeliest descendants."""
    rows = {root: np.arange(len(derivatives))}
    histograms = {root: build_histogram(bins, derivatives)}
    best_splits: dict[int, Split | None] = {}

    def get_split(node: int, _: float) -> Split | None:
        if node not in histograms:
            parent = node // 2
            feature = np.searchsorted(feature_indices, best_splits[parent].place)
            rows[2 * parent], rows[2 * parent + 1] = partition_rows(
                bins[feature], rows[parent], best_splits[parent]
            )
            smaller_child = min(node, node ^ 1, key=lambda child: len(rows[child]))
            histograms[smaller_child] = build_histogram(
                bins.take(rows[smaller_child], axis=1),
                derivatives.take(rows[smaller_child]),
            )
            histograms[smaller_child ^ 1] = (
                histograms.pop(parent) - histograms[smaller_child]
            )
        best_splits[node] = find_best_split(histograms[node], feature_indices, settings)
        return best_splits[node]

    root_histogram = histograms[root]
    grow_best_first(root, len(derivatives), get_split, max_splits, settings)
    return root_histogram, best_splits
