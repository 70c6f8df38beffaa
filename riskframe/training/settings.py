"""Gradient boosting hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

MAX_BINS = 255


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for second-order boosting on log loss. The defaults are for a full training run.

    Attributes:
        rounds: number of trees per model. There is no early stopping.
        learning_rate: shrinkage factor applied to every leaf value.
        max_depth: maximum number of splits on a path from the root.
        max_leaves: maximum number of leaves per tree; the splits with the highest gain are made first.
        min_leaf_rows: minimum number of training rows in a leaf.
        min_leaf_hessian: minimum sum of hessians in a leaf.
        feature_fraction: fraction of features sampled for each tree.
        row_fraction: fraction of rows sampled for each tree.
        min_gain: threshold that a split's gain must exceed.
        l1: L1 penalty on leaf values.
        l2: L2 penalty on leaf values.
        seed: random seed for feature and row sampling.
        leftmost_first: among leaves of equal gain, split the leftmost instead of the shallowest.
    """

    rounds: int = 3000
    learning_rate: float = 0.025
    max_depth: int = 8
    max_leaves: int = 36
    min_leaf_rows: int = 100
    min_leaf_hessian: float = 2.0
    feature_fraction: float = 0.75
    row_fraction: float = 1.0
    min_gain: float = 0.01
    l1: float = 1.0
    l2: float = 1.0
    seed: int = 123456
    leftmost_first: bool = False

    def __post_init__(self) -> None:
        rules = {
            "rounds and min_leaf_rows must be at least 1": min(
                self.rounds, self.min_leaf_rows
            )
            >= 1,
            "max_leaves must be at least 2": self.max_leaves >= 2,
            "max_depth must be between 1 and 30": 1 <= self.max_depth <= 30,
            "fractions must be above 0 and at most 1": 0 < self.feature_fraction <= 1
            and 0 < self.row_fraction <= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "penalties, floors and the seed must not be negative": (
                min(self.l1, self.l2, self.min_gain, self.min_leaf_hessian, self.seed)
                >= 0
            ),
        }
        if errors := [message for message, is_valid in rules.items() if not is_valid]:
            raise ValueError("; ".join(errors))


FULL_RUN = BoostingSettings()
# Trains only a few trees, for smoke-testing a job or comparing variants quickly.
TRIAL_RUN = BoostingSettings(rounds=10)
