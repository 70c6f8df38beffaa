"""Exact decision stump search, using every distinct value of a feature instead of histogram bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import double_literal, quote_identifier
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.vectors import explode_vectors
from riskframe.session import materialize
from riskframe.training.growth import GAIN_TIE_TOLERANCE
from riskframe.training.settings import BoostingSettings


def find_best_stumps(
    vectors: DataFrame, label_col: str, settings: BoostingSettings
) -> DataFrame:
    """Return the best split per feature (``place``), starting from a model that predicts the mean label.

    Values up to ``threshold`` go left, and missing values are tried on both sides. Ties prefer the
    lowest threshold, then sending missing values right. Features with no valid split are omitted.
    """
    counts = (
        explode_vectors(vectors, [label_col])
        .groupBy("place", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if({quote_identifier(label_col)} = 1) AS ones"),
        )
    )
    counts = counts.selectExpr(
        "*", "IF(value IS NULL, n, 0) AS gaps", "IF(value IS NULL, ones, 0) AS gap_ones"
    )
    # Nulls sort first, so the running totals include missing values in the left child.
    running_totals = add_running_totals(
        counts, ["place"], ["value"], ["n", "ones", "gaps", "gap_ones"]
    )
    candidates = running_totals.where("value IS NOT NULL").selectExpr(
        "place",
        "CAST(value AS DOUBLE) AS threshold",
        "n_total",
        "ones_total",
        "stack(2, false, n_through - gaps_total, ones_through - gap_ones_total, true, n_through, ones_through)"
        " AS (missing_left, n_left, ones_left)",
    )

    # Gradients sum to zero over all rows, so the split gain is just the sum of the two leaf gains.
    left = _SplitSideSql("n_left", "ones_left", settings)
    right = _SplitSideSql("(n_total - n_left)", "(ones_total - ones_left)", settings)
    scored_splits = candidates.where(
        f"{left.is_allowed} AND {right.is_allowed}"
    ).selectExpr(
        "place",
        "threshold",
        "missing_left",
        f"{left.worth} + {right.worth} AS gain",
        "n_left",
        f"{left.value} AS left_value",
        f"{right.value} AS right_value",
    )
    valid_splits = materialize(
        scored_splits.where(f"gain > {double_literal(settings.min_gain)}")
    )
    # One row per feature, so this is small enough to broadcast.
    max_gains = valid_splits.groupBy("place").agg(F.expr("max(gain) AS top"))
    tied_splits = valid_splits.join(F.broadcast(max_gains), "place").where(
        f"gain >= top - {double_literal(GAIN_TIE_TOLERANCE)}"
    )
    return (
        tied_splits.groupBy("place")
        .agg(F.min(F.struct(*valid_splits.columns[1:])).alias("best"))
        .select("place", "best.*")
    )


class _SplitSideSql:
    """SQL expressions for one side of a split, built from its row count and positive label count."""

    def __init__(self, n_rows: str, n_positive: str, settings: BoostingSettings):
        base_rate = "(ones_total / n_total)"
        gradient = f"({n_rows} * {base_rate} - {n_positive})"
        hessian = f"({n_rows} * {base_rate} * (1 - {base_rate}))"
        thresholded_gradient = f"(signum({gradient}) * greatest(abs({gradient}) - {double_literal(settings.l1)}, 0D))"
        newton_step = f"try_divide({thresholded_gradient}, {hessian} + {double_literal(settings.l2)})"
        has_min_hessian = f"{hessian} >= {double_literal(settings.min_leaf_hessian)}"
        self.is_allowed = f"{n_rows} >= {settings.min_leaf_rows} AND {has_min_hessian}"
        self.worth = f"{thresholded_gradient} * {newton_step}"
        self.value = f"{double_literal(-settings.learning_rate)} * {newton_step}"
