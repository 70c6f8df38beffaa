"""Score feature vectors with a forest in a single pass, without a shuffle.

Thousands of trees are too many for one SQL expression, so tasks evaluate them on Arrow batches. The
forest is captured in the task closure, which Spark broadcasts; ``Forest`` has already validated its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import (
    quote_identifiers,
    quote_identifier,
    text_literal,
)
from riskframe.functions.values import logistic, mean_probability
from riskframe.model.forest import NODE_KEY, Forest
from riskframe.operators.folds import FOLD
from riskframe.operators.vectors import (
    FEATURES,
    to_feature_matrix,
    map_vectors,
    non_feature_columns,
)

_MARGINS_SCHEMA = "_margins array<double>"


def fold_margins(
    vectors: DataFrame, forest: Forest, keep_features: bool = False
) -> DataFrame:
    """Replace ``features`` with ``_margins``, an array of one margin per fold, in fold order."""
    return _predict_margins(
        vectors, [forest.fold(fold) for fold in forest.folds], keep_features
    )


def predict(
    vectors: DataFrame,
    forest: Forest,
    output_column: str = "score",
    keep_features: bool = False,
) -> DataFrame:
    """Replace ``features`` with the probability of label 1, averaged over the forest's folds."""
    scored_df = fold_margins(vectors, forest, keep_features)
    return scored_df.withColumn(
        output_column, F.expr(mean_probability("_margins"))
    ).drop("_margins")


def predict_with_margin(vectors: DataFrame, model: Forest) -> DataFrame:
    """Replace ``features`` with the ``margin`` and ``probability`` of a single-fold model."""
    model.require_single_fold()
    score_exprs = ("_margins[0] AS margin", f"{logistic('_margins[0]')} AS probability")
    return fold_margins(vectors, model).selectExpr(
        *non_feature_columns(vectors), *score_exprs
    )


def predict_per_fold(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per input row and fold, with ``margin``, ``probability`` and ``ensemble_probability``."""
    passthrough_columns = non_feature_columns(vectors)
    scored_df = fold_margins(vectors, forest).withColumn(
        "ensemble_probability", F.expr(mean_probability("_margins"))
    )
    per_fold_df = _explode_margins(
        scored_df, [str(fold) for fold in forest.folds], FOLD
    )
    return per_fold_df.selectExpr(
        *passthrough_columns,
        FOLD,
        "margin",
        f"{logistic('margin')} AS probability",
        "ensemble_probability",
    )


def predict_each(vectors: DataFrame, models: Mapping[str, Forest]) -> DataFrame:
    """Replace ``features`` with one probability column per named single-fold model."""
    score_exprs = (
        f"{logistic(f'_margins[{i}]')} AS {quote_identifier(name)}"
        for i, name in enumerate(models)
    )
    return _predict_margins(vectors, list(models.values())).selectExpr(
        *non_feature_columns(vectors), *score_exprs
    )


def predict_out_of_fold(
    vectors: DataFrame, forest: Forest, output_column: str = "score"
) -> DataFrame:
    """Score each row using only the model for its ``fold``. The score is null if that fold has no model."""
    models = {fold: forest.fold(fold) for fold in forest.folds}

    def compute_out_of_fold_margins(
        columns: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        folds = batch.column(FOLD).to_numpy(zero_copy_only=False)
        margins = np.full((1, len(folds)), np.nan)
        for fold, model in models.items():
            row_indices = np.flatnonzero(folds == fold)
            margins[0, row_indices] = model.margins(columns.take(row_indices, axis=1))
        return margins

    scored_df = map_vectors(vectors, compute_out_of_fold_margins, _MARGINS_SCHEMA)
    return scored_df.withColumn(output_column, F.expr(logistic("_margins[0]"))).drop(
        "_margins"
    )


def staged_margins(
    vectors: DataFrame, forest: Forest, stages: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Return one row per input row, ``model`` fold and ``stage``, with the ``margin`` of the first ``n_trees``.

    ``stages`` maps each fold to its tree counts in ascending order. Each tree is evaluated only once.
    """
    models = [
        [forest.fold(fold).between(*bounds) for bounds in pairwise([0, *counts])]
        for fold, counts in stages.items()
    ]

    def compute_cumulative_margins(
        columns: np.ndarray, _: pa.RecordBatch
    ) -> np.ndarray:
        return np.concatenate(
            [
                np.cumsum([part.margins(columns) for part in parts], axis=0)
                for parts in models
            ]
        )

    labels = [
        f"{fold}, {stage}, {count}"
        for fold, counts in stages.items()
        for stage, count in enumerate(counts, 1)
    ]
    return _explode_margins(
        map_vectors(vectors, compute_cumulative_margins, _MARGINS_SCHEMA),
        labels,
        "model, stage, n_trees",
    )


def predict_with_masked_features(
    vectors: DataFrame, model: Forest, scenarios: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return a ``score`` per input row and ``scenario``, with the scenario's feature indices masked as missing."""
    indices_per_scenario = [
        list(feature_indices) for feature_indices in scenarios.values()
    ]

    def compute_masked_margins(columns: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        margins, masked = [], columns.copy()
        for feature_indices in indices_per_scenario:
            masked[feature_indices] = np.nan
            margins.append(model.margins(masked))
            masked[feature_indices] = columns[feature_indices]
        return np.array(margins)

    scored_df = map_vectors(vectors, compute_masked_margins, _MARGINS_SCHEMA)
    per_scenario_df = _explode_margins(
        scored_df, [text_literal(name) for name in scenarios], "scenario"
    )
    return per_scenario_df.withColumn("score", F.expr(logistic("margin"))).drop(
        "margin"
    )


def leaf_counts(
    vectors: DataFrame, forest: Forest, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows matching each named SQL condition per reached leaf, pre-aggregating within partitions."""
    names = list(conditions)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), len(forest.nodes)), np.int64)
        for batch in batches:
            subsets = [
                np.flatnonzero(batch.column(name).to_numpy(zero_copy_only=False))
                for name in names
            ]
            counts += forest.occupancy(to_feature_matrix(batch), subsets)
        has_rows = counts.any(axis=0)
        leaves = forest.nodes[has_rows]
        yield pa.record_batch(
            [*(leaves[key].copy() for key in NODE_KEY), *counts[:, has_rows]],
            [*NODE_KEY, *names],
        )

    flag_exprs = (
        f"({condition}) IS TRUE AS {quote_identifier(name)}"
        for name, condition in conditions.items()
    )
    schema = ", ".join(
        [
            *(f"{key} int" for key in NODE_KEY),
            *(f"{name} bigint" for name in quote_identifiers(names)),
        ]
    )
    partial_counts_df = vectors.selectExpr(FEATURES, *flag_exprs).mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy(*NODE_KEY).agg(
        *(F.sum(quote_identifier(name)).alias(name) for name in names)
    )


def _predict_margins(
    vectors: DataFrame, models: Sequence[Forest], keep_features: bool = False
) -> DataFrame:
    def compute_margins(columns: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return np.array([model.margins(columns) for model in models])

    return map_vectors(vectors, compute_margins, _MARGINS_SCHEMA, keep_features)


def _explode_margins(
    scored_df: DataFrame, labels: Sequence[str], label_columns: str
) -> DataFrame:
    """Explode ``_margins`` into one row per ``margin``, tagged with the matching SQL literals from ``labels``."""
    stack_args = ", ".join(f"{label}, _margins[{i}]" for i, label in enumerate(labels))
    return scored_df.selectExpr(
        "*", f"stack({len(labels)}, {stack_args}) AS ({label_columns}, margin)"
    ).drop("_margins")
