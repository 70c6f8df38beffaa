"""Compute exact Shapley values of a tree model's margin (Lundberg et al., 2020) and reason codes for a score.

When a feature is marginalized out, a split weights both branches by their share of a background dataset.
The probability of reaching a leaf is then a product over the features on its path: 1 or 0 for a known
feature, depending on whether the row satisfies its splits, and the background fraction otherwise. The
Shapley-weighted sum over all subsets reduces to the integral of a polynomial, which Gauss-Legendre
quadrature evaluates exactly with a few points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.sql_text import text_literal
from riskframe.model.forest import LEAF, NODE_KEY, Forest
from riskframe.model.scoring import leaf_counts
from riskframe.operators.vectors import map_vectors, non_feature_columns

N_REASONS = 4
MIN_REASON_CONTRIBUTION = 1e-9
REASON_TIE_TOLERANCE = 1e-12

# Maps each feature on a path to the row mask and the background fraction that satisfy its splits.
_Path = dict[int, tuple[np.ndarray, float]]


def leaf_weights(background: DataFrame, model: Forest) -> np.ndarray:
    """Count the background vectors that end at each node of the model (zero for internal nodes)."""
    counts = (
        leaf_counts(background, model, {"n": "true"})
        .toArrow()
        .to_pandas()
        .set_index(NODE_KEY)
    )
    node_index = pd.MultiIndex.from_arrays([model.nodes[name] for name in NODE_KEY])
    return counts.n.reindex(node_index, fill_value=0).to_numpy()


def explain(
    vectors: DataFrame,
    model: Forest,
    weights: np.ndarray,
    feature_names: Sequence[str],
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """Replace ``features`` with ``base_margin``, ``margin``, per-feature ``contributions`` and ``reasons``.

    The contributions sum to ``margin - base_margin``. ``reasons`` lists the features that increase the
    margin most, in descending order of contribution, with ties broken by feature order.
    """
    model.require_single_fold()
    explained = map_vectors(
        vectors,
        partial(_explain_batch, model, weights, n_reasons),
        "_explained array<double>",
    )
    n_features = len(feature_names)
    names_sql = ", ".join(map(text_literal, feature_names))
    reason_indices_sql = (
        f"array_compact(slice(_explained, {n_features + 3}, {n_reasons}))"
    )
    return explained.selectExpr(
        *non_feature_columns(vectors),
        "_explained[0] AS base_margin",
        "_explained[1] AS margin",
        f"slice(_explained, 3, {n_features}) AS contributions",
        f"transform({reason_indices_sql}, place -> array({names_sql})[CAST(place AS INT)]) AS reasons",
    )


def shapley_values(
    model: Forest, weights: np.ndarray, columns: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the base (expected) margin and the Shapley value of each element of a features-by-rows matrix."""
    base_margin = 0.0
    contributions = np.zeros(columns.shape)
    quadrature_rules = {}
    trees = model.trees()
    for tree, tree_weights in zip(
        trees, np.split(weights, np.cumsum([len(tree) for tree in trees]))
    ):
        for leaf_value, path in _leaf_paths(tree, tree_weights, columns):
            fractions = np.array([fraction for _, fraction in path.values()])
            base_margin += leaf_value * fractions.prod()
            if path:
                if len(path) not in quadrature_rules:
                    quadrature_rules[len(path)] = np.polynomial.legendre.leggauss(
                        (len(path) + 1) // 2
                    )
                masks = np.array([mask for mask, _ in path.values()])
                contributions[list(path)] += leaf_value * _path_shapley_values(
                    masks, fractions, *quadrature_rules[len(path)]
                )
    return base_margin, contributions


def _leaf_paths(
    tree: np.ndarray, weights: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[float, _Path]]:
    nodes = tree[
        ["place", "threshold", "missing_left", "left", "right", "leaf_value"]
    ].tolist()
    cover = {}

    def compute_cover(index: int) -> float:
        feature, _, _, left, right, _ = nodes[index]
        cover[index] = (
            weights[index]
            if feature == LEAF
            else compute_cover(left) + compute_cover(right)
        )
        return cover[index]

    def traverse(index: int, path: _Path) -> Iterator[tuple[float, _Path]]:
        feature, threshold, missing_left, left, right, leaf_value = nodes[index]
        if feature == LEAF:
            yield leaf_value, path
            return
        goes_left = (
            ~(columns[feature] > threshold)
            if missing_left
            else columns[feature] <= threshold
        )
        mask, fraction = path.get(feature, (True, 1.0))
        for child, child_mask in ((left, goes_left), (right, ~goes_left)):
            child_fraction = cover[child] / cover[index] if cover[index] else 0.5
            yield from traverse(
                child, path | {feature: (mask & child_mask, fraction * child_fraction)}
            )

    compute_cover(0)
    return traverse(0, {})


def _path_shapley_values(
    masks: np.ndarray,
    fractions: np.ndarray,
    points: np.ndarray,
    point_weights: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley values for reaching one leaf, once per distinct pattern in ``masks``."""
    bits = 1 << np.arange(len(fractions))
    pattern_indices, patterns = pd.factorize(bits @ masks)
    deltas = (patterns & bits[:, None] > 0) - fractions[:, None]
    factors = fractions[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    # A factor is zero only where its delta is zero, so the placeholder divisor does not affect the result.
    leave_one_out_products = factors.prod(axis=0) / np.where(factors == 0, 1, factors)
    return (deltas * (leave_one_out_products * point_weights / 2).sum(axis=2))[
        :, pattern_indices
    ]


def _explain_batch(
    model: Forest,
    weights: np.ndarray,
    n_reasons: int,
    columns: np.ndarray,
    _: pa.RecordBatch,
) -> np.ndarray:
    base_margin, contributions = shapley_values(model, weights, columns)
    remaining = np.where(
        contributions > MIN_REASON_CONTRIBUTION, contributions, -np.inf
    )
    reasons = []
    for _ in range(n_reasons):
        max_contribution = remaining.max(axis=0)
        feature_indices = (remaining >= max_contribution - REASON_TIE_TOLERANCE).argmax(
            axis=0
        )
        reasons.append(np.where(np.isfinite(max_contribution), feature_indices, np.nan))
        remaining[feature_indices, np.arange(len(feature_indices))] = -np.inf
    return np.vstack(
        [
            np.full(columns.shape[1], base_margin),
            model.margins(columns),
            contributions,
            *reasons,
        ]
    )
