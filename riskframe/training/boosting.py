"""Regularized gradient boosting implemented as a series of Spark aggregations.

Adds what MLlib's boosting lacks: second-order leaf values, L1 and L2 regularization, a maximum leaf count, a
minimum hessian sum, per-tree feature sampling and a learned default direction for missing values. Multiple models,
such as cross-validation folds or hyperparameter candidates, share each pass over the data.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifier
from riskframe.model.forest import LEAF, NODE_DTYPE, Forest
from riskframe.operators.folds import FOLD
from riskframe.operators.vectors import non_feature_columns
from riskframe.session import create_literal_df
from riskframe.sources.incremental import AppendTable
from riskframe.training.binning import Binning
from riskframe.training.blocks import BlockTable, ModelState
from riskframe.training.frontier import Frontier
from riskframe.training.growth import (
    Split,
    NodeStats,
    Tree,
    splits_from_json,
    splits_to_json,
)
from riskframe.training.settings import MAX_BINS, BoostingSettings

log = logging.getLogger(__name__)

# Per-task histogram memory budget for one pass; remaining nodes are deferred to the next pass.
PASS_BYTES = 128 * 2**20
# Checkpoint interval, in trees, for margins and training progress.
SAVE_EVERY = 10

AUDIT_SCHEMA = (
    "tree_no int, node_no int, n_rows bigint, sum_gradient double, sum_hessian double, feature string, "
    "threshold double, missing_left boolean, leaf_value double, base_margin double"
)
_PROGRESS_SCHEMA = "model int, tree_no int, root array<double>, splits string"
_HISTOGRAM_BYTES_PER_FEATURE = 3 * 8 * (MAX_BINS + 1)
_MIN_POSITIVE_RATE = 1e-15


@dataclass(frozen=True)
class ModelSpec:
    """A model to train, optionally excluding fold ``held_out`` or using only the feature indices in ``places``.

    Pass a single-fold forest as ``start`` to warm-start: its trees are unchanged and new trees are appended.
    """

    settings: BoostingSettings
    held_out: int | None = None
    places: tuple[int, ...] | None = None
    start: Forest | None = field(default=None, repr=False)


@dataclass
class BoostedModel:
    """The trees fitted so far for one spec, with the training row count and positive class ``rate``."""

    spec: ModelSpec
    binning: Binning
    n_rows: int
    rate: float
    trees: list[Tree] = field(default_factory=list)

    @property
    def base_margin(self) -> float:
        """The initial log odds, or zero when warm-starting from an existing forest."""
        rate = min(max(self.rate, _MIN_POSITIVE_RATE), 1 - _MIN_POSITIVE_RATE)
        return 0.0 if self.spec.start else math.log(rate / (1 - rate))

    def forest(self) -> Forest:
        """Build a forest for scoring, numbered by its held-out fold. The first tree includes the base margin."""
        records = []
        for tree_no, tree in enumerate(self.trees, 1):
            leaf_values = tree.leaf_values(self.spec.settings)
            node_to_idx = {node: idx for idx, node in enumerate(tree.totals())}
            for node, idx in node_to_idx.items():
                if split := tree.splits.get(node):
                    node_fields = (
                        split.place,
                        *self._rule(split),
                        node_to_idx[2 * node],
                        node_to_idx[2 * node + 1],
                        0,
                    )
                else:
                    node_fields = (
                        LEAF,
                        0,
                        False,
                        -1,
                        -1,
                        leaf_values[node] + (self.base_margin if tree_no == 1 else 0),
                    )
                records.append((self.spec.held_out or 1, tree_no, idx, *node_fields))
        new_forest = Forest(np.array(records, NODE_DTYPE))
        return (
            self.spec.start.followed_by(new_forest) if self.spec.start else new_forest
        )

    def audit_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per heap-indexed node, with the training statistics behind its split or leaf value."""
        rows = []
        for tree_no, tree in enumerate(self.trees, 1):
            leaf_values = tree.leaf_values(self.spec.settings)
            for node, (n_rows, gradient, hessian) in tree.totals().items():
                split = tree.splits.get(node)
                rule = (
                    (feature_names[split.place], *self._rule(split))
                    if split
                    else (None,) * 3
                )
                rows.append(
                    (
                        tree_no,
                        node,
                        int(n_rows),
                        gradient,
                        hessian,
                        *rule,
                        leaf_values.get(node),
                        self.base_margin,
                    )
                )
        return create_literal_df(spark, rows, AUDIT_SCHEMA)

    def _rule(self, split: Split) -> tuple[float, bool]:
        """Return a split's raw feature threshold and its default direction for missing values."""
        return (
            float(self.binning.edges[split.place][split.bin_no - 1]),
            split.missing_left,
        )


class Booster:
    """Trains multiple models together on ``features`` and a binary (0/1) label. Use as a context manager.

    ``binning`` must have been fitted on the same data. If ``checkpoint_dir`` is set, trees are checkpointed
    during training, and a later run with the same data and specs resumes from them.
    """

    def __init__(
        self,
        vectors: DataFrame,
        label: str,
        binning: Binning,
        specs: Sequence[ModelSpec],
        checkpoint_dir: str | None = None,
    ):
        if FOLD not in vectors.columns:
            vectors = vectors.withColumn(FOLD, F.lit(0))
        fold_stats = _compute_fold_stats(vectors, label)
        self.models = [_init_model(spec, binning, fold_stats) for spec in specs]
        self._spark = vectors.sparkSession
        self._progress = None
        if checkpoint_dir:
            self._progress = AppendTable(
                self._spark,
                f"{checkpoint_dir}/{_compute_fingerprint(specs, binning, fold_stats)}",
            )
            self._restore_progress()
        self._n_saved = self.n_trees
        self._n_in_margins = 0
        n_rows = sum(stats.n_rows for stats in fold_stats.values())
        starts = [model.spec.start or model.base_margin for model in self.models]
        # Every pass scans all stored data, so prune the features and folds that no model trains on.
        self._places = sorted(
            {idx for spec in specs for idx in spec.places or range(len(binning.edges))}
        )
        training_folds = [
            fold for fold in fold_stats if any(spec.held_out != fold for spec in specs)
        ]
        if 0 < len(training_folds) < len(fold_stats):
            vectors = vectors.where(F.col(FOLD).isin(training_folds))
        self._blocks = BlockTable(vectors, label, binning, self._places, starts, n_rows)

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.close()

    @property
    def n_trees(self) -> int:
        """The largest number of trees grown so far in any model."""
        return max(len(model.trees) for model in self.models)

    def grow(self, until: int | None = None) -> list[BoostedModel]:
        """Train each model for its configured number of rounds, stopping at ``until`` trees if given."""
        target = min(
            max(model.spec.settings.rounds for model in self.models),
            math.inf if until is None else until,
        )
        while self.n_trees < target:
            if self.n_trees - self._n_in_margins >= SAVE_EVERY:
                self._save_progress()
                self._blocks.store_margins(self._states())
                self._n_in_margins = self.n_trees
                log.info("Grown %d trees per model", self.n_trees)
            self._grow_one_tree_each()
        self._save_progress()
        return self.models

    def _states(self) -> list[ModelState]:
        return [
            ModelState(
                idx,
                model.spec.held_out,
                model.spec.settings,
                model.trees[self._n_in_margins :],
                self._places,
            )
            for idx, model in enumerate(self.models)
        ]

    def _grow_one_tree_each(self) -> None:
        feature_indices = range(len(self.models[0].binning.edges))
        frontiers = {
            state.number: Frontier(
                state,
                len(model.trees) + 1,
                model.spec.places or feature_indices,
                model.n_rows,
            )
            for state, model in zip(self._states(), self.models, strict=True)
            if len(model.trees) < model.spec.settings.rounds
        }
        max_requests = max(
            PASS_BYTES // (_HISTOGRAM_BYTES_PER_FEATURE * len(feature_indices)), 1
        )
        single_pass = len(frontiers) <= max_requests and all(
            frontier.is_small for frontier in frontiers.values()
        )
        with self._blocks.next_trees(self._states(), single_pass) as aggregate:
            while requests := [
                req for frontier in frontiers.values() for req in frontier.requests()
            ][:max_requests]:
                for request, result in zip(requests, aggregate(requests), strict=True):
                    frontiers[request.tree.model.number].learn(request.node, result)
        for model_idx, frontier in frontiers.items():
            self.models[model_idx].trees.append(frontier.tree())

    def _save_progress(self) -> None:
        if self._progress and self.n_trees > self._n_saved:
            rows = [
                (model_idx, tree_no, list(tree.root), splits_to_json(tree.splits))
                for model_idx, model in enumerate(self.models)
                for tree_no, tree in enumerate(
                    model.trees[self._n_saved :], self._n_saved + 1
                )
            ]
            self._progress.add(
                create_literal_df(self._spark, rows, _PROGRESS_SCHEMA).coalesce(1),
                f"trees-{self.n_trees}",
            )
            self._n_saved = self.n_trees

    def _restore_progress(self) -> None:
        if self._progress.exists():
            for model_idx, _, root, splits in sorted(self._progress.read().collect()):
                self.models[model_idx].trees.append(
                    Tree(NodeStats(*root), splits_from_json(splits))
                )
            log.info("Resuming after %d stored trees per model", self.n_trees)


def fit_models(
    vectors: DataFrame, label: str, binning: Binning, specs: Sequence[ModelSpec]
) -> list[BoostedModel]:
    """Fit one model per spec, sharing passes over the data."""
    with Booster(vectors, label, binning, specs) as booster:
        return booster.grow()


def fit_model(
    vectors: DataFrame, label: str, n_features: int, spec: ModelSpec
) -> Forest:
    """Bin materialized vectors and fit one model on them."""
    (model,) = fit_models(vectors, label, Binning.tolerant(vectors, n_features), [spec])
    return model.forest()


def _compute_fold_stats(vectors: DataFrame, label: str) -> dict[int, Row]:
    """Validate folds and labels, and return each fold's row count, class counts and non-feature column checksum."""
    checksum_cols = ", ".join(non_feature_columns(vectors))
    stats_df = vectors.groupBy(FOLD).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({quote_identifier(label)} = 1) AS n_positive"),
        F.expr(f"count_if({quote_identifier(label)} = 0) AS n_negative"),
        F.expr(f"bit_xor(xxhash64({checksum_cols})) AS checksum"),
    )
    folds = {row[FOLD]: row for row in stats_df.collect()}
    if (
        not folds
        or None in folds
        or any(row.n_positive + row.n_negative < row.n_rows for row in folds.values())
    ):
        raise InputError(
            f"Training needs at least one row, and on every row a fold and a {label} of 0 or 1"
        )
    return folds


def _init_model(
    spec: ModelSpec, binning: Binning, fold_stats: Mapping[int, Row]
) -> BoostedModel:
    """Create a model with no trees, initialized with the positive class rate of its training rows."""
    train_stats = [row for fold, row in fold_stats.items() if fold != spec.held_out]
    n_rows = sum(row.n_rows for row in train_stats)
    return BoostedModel(
        spec,
        binning,
        n_rows,
        sum(row.n_positive for row in train_stats) / n_rows if n_rows else 0.5,
    )


def _compute_fingerprint(
    specs: Sequence[ModelSpec], binning: Binning, fold_stats: Mapping[int, Row]
) -> str:
    """Hash the training inputs so that checkpoints are not reused with different data or settings."""
    description = repr(
        (
            list(specs),
            sorted(map(tuple, fold_stats.values())),
            [edges.tolist() for edges in binning.edges],
        )
    )
    warm_start_bytes = b"".join(
        spec.start.nodes.tobytes() for spec in specs if spec.start
    )
    return hashlib.sha256(description.encode() + warm_start_bytes).hexdigest()[:16]
