"""Ranking metrics for default risk scores: exact and approximate ROC AUC, ROC curves and risk bands.

Rows with a null or NaN score are excluded. Scores are aggregated by distinct value before
sorting, so ties add no cost, and no group's rows are ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.functions.values import ntile_bucket
from riskframe.operators.joins import is_broadcastable
from riskframe.operators.ordering import (
    RANGE_ID_COLUMN,
    add_range_id,
    add_row_numbers,
    add_running_totals,
)
from riskframe.session import materialize, get_shuffle_partitions

# Histogram column that holds either the raw score or its bin.
CELL = "_cell"


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, ``n_distinct`` scores, ``mean_score`` and the exact ``auc`` per group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. It is null if either class is missing.
    """
    group_cols = quote_identifiers(group_by)
    ranged_df = add_range_id(
        _count_by_score_bin(df, label_col, score_col, group_by), [*group_cols, CELL]
    )
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), RANGE_ID_COLUMN
    )
    range_counts_df = _merge_range_counts(
        partitioned_df, [RANGE_ID_COLUMN, *group_cols], CELL
    )
    return _summarize_auc(
        _merge_range_counts(range_counts_df, group_cols, RANGE_ID_COLUMN), group_cols
    )


def score_histogram(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each class per group in fixed logarithmic score bins about 0.05% wide.

    The histogram does not grow with the row count and can be maintained by a streaming aggregation.
    """
    return _count_by_score_bin(
        df,
        label_col,
        score_col,
        group_by,
        grid="signum({0}) * rint(log1p(abs({0}) * 1e6) * 2048)",
    )


def merge_histograms(
    histograms_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum the unioned score histograms of multiple batches."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("positives", "negatives", "score_sum")
    )
    return _with_tied_pair_counts(
        histograms_df.groupBy(*quote_identifiers(group_by), CELL).agg(*sum_exprs)
    )


def approximate_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_by: Sequence[str],
    tolerance: float = 0.001,
    histogram_df: DataFrame | None = None,
) -> DataFrame:
    """Compute exact counts, ``mean_score`` and an ``approx_auc`` guaranteed within ``tolerance`` per group.

    AUC is estimated from the score histogram, which is built if not provided. Only pairs in the same
    bin can be miscounted, by 0.5 each, so the histogram also gives an error bound. The input is
    rescanned only for groups whose bound exceeds the tolerance.
    """
    group_cols = quote_identifiers(group_by)
    histogram_df = (
        score_histogram(df, label_col, score_col, group_by)
        if histogram_df is None
        else histogram_df
    )
    merged_df = materialize(_merge_range_counts(histogram_df, group_cols, CELL))
    exceeds_tolerance = F.expr(
        f"(ties / 2 > {tolerance}D * positives * negatives) IS TRUE"
    )
    imprecise_groups_df = merged_df.where(exceeds_tolerance).select(*group_cols)
    report_df = _summarize_auc(merged_df.where(~exceeds_tolerance), group_cols)
    if not imprecise_groups_df.isEmpty():
        group_keys_df = imprecise_groups_df.select(
            F.struct(*group_cols).alias("_group")
        )
        group_keys_df = (
            F.broadcast(group_keys_df)
            if is_broadcastable(imprecise_groups_df)
            else group_keys_df
        )
        exact_auc_df = roc_auc(
            df.join(
                group_keys_df, F.struct(*group_cols) == F.col("_group"), "left_semi"
            ),
            label_col,
            score_col,
            group_by,
        )
        report_df = report_df.unionByName(exact_auc_df)
    return report_df.drop("n_distinct").withColumnRenamed("auc", "approx_auc")


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates at or above each distinct score, per group."""
    counts_df = _count_by_score_bin(df, label_col, score_col, group_by).select(
        *quote_identifiers(group_by), CELL, "positives", "negatives"
    )
    return add_running_totals(
        counts_df, group_by, [F.desc(CELL)], ["positives", "negatives"]
    ).selectExpr(
        *quote_identifiers(group_by),
        f"{CELL} AS threshold",
        "positives_through AS true_positives",
        "negatives_through AS false_positives",
        "try_divide(positives_through, positives_total) AS tpr",
        "try_divide(negatives_through, negatives_total) AS fpr",
    )


def risk_bands(
    df: DataFrame, key: str, label_col: str, score_col: str, n_bands: int = 10
) -> DataFrame:
    """Split rows into equal-sized bands, highest risk first, and summarize each band's scores and defaults."""
    scores_df = df.selectExpr(
        f"{quote_identifier(key)} AS id",
        f"{quote_identifier(label_col)} AS label",
        f"{quote_identifier(score_col)} AS score",
    )
    ranked_df = add_row_numbers(scores_df, [], [F.desc("score"), "id"])
    bands_df = ranked_df.groupBy(
        F.expr(f"{ntile_bucket('position', 'group_size', n_bands)} AS band")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("min(score) AS min_score"),
        F.expr("avg(score) AS mean_score"),
        F.expr("max(score) AS max_score"),
    )
    capture_rate_expr = (
        "try_divide(sum(n_positive) OVER (ORDER BY band), sum(n_positive) OVER ())"
    )
    return bands_df.withColumn("captured_share", F.expr(capture_rate_expr))


def _count_by_score_bin(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_by: Sequence[str],
    grid: str = "{0}",
) -> DataFrame:
    """Count each class per group and ``grid`` bin. By default, each distinct score is its own bin."""
    label_col = quote_identifier(label_col)
    score_col = quote_identifier(score_col)
    scored_df = df.where(f"{score_col} IS NOT NULL AND NOT isnan({score_col})")
    counts_df = scored_df.groupBy(
        *quote_identifiers(group_by), F.expr(f"{grid.format(score_col)} AS {CELL}")
    ).agg(
        F.expr(f"count_if({label_col} = 1) AS positives"),
        F.expr(f"count_if({label_col} = 0) AS negatives"),
        F.expr(f"sum(CAST({score_col} AS DOUBLE)) AS score_sum"),
    )
    return _with_tied_pair_counts(counts_df)


def _with_tied_pair_counts(counts_df: DataFrame) -> DataFrame:
    """Add pair counts, treating all pairs in a bin as ties. Uses doubles to avoid 64-bit integer overflow."""
    ties_expr = "CAST(positives AS DOUBLE) * negatives"
    return counts_df.selectExpr(
        "*", "1L AS cells", f"{ties_expr} AS ties", f"{ties_expr} / 2 AS wins"
    )


def _merge_range_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Merge the counts of consecutive score ranges. Each positive outranks all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("positives", "negatives", "score_sum", "cells", "ties")
            ),
            F.expr(
                "sum(wins + CAST(positives AS DOUBLE) * coalesce(beaten, 0)) AS wins"
            ),
        )
    )


def _summarize_auc(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts_df.selectExpr(
        *group_cols,
        "coalesce(positives + negatives, 0) AS n_rows",
        "coalesce(positives, 0) AS n_positive",
        "coalesce(cells, 0) AS n_distinct",
        "try_divide(score_sum, positives + negatives) AS mean_score",
        "try_divide(wins, CAST(positives AS DOUBLE) * negatives) AS auc",
    )
