"""Queries that evaluate the saved model, external scores and individual features on the labelled applicants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.values import to_category
from riskframe.model import evaluation
from riskframe.model.scoring import (
    predict,
    predict_out_of_fold,
    predict_with_masked_features,
)
from riskframe.operators import metrics
from riskframe.operators.columns import melt
from riskframe.operators.folds import FOLD
from riskframe.operators.joins import fill_missing_groups
from riskframe.operators.vectors import (
    explode_vectors,
    with_feature_names,
    to_single_precision,
)
from riskframe.plans.scoring import folded_vectors
from riskframe.queries.stored import load_inputs_and_model, build_stored_model_features
from riskframe.session import materialize
from riskframe.sources.lending import KEY, LABEL, Inputs

EXTERNAL_SCORE_COLUMNS = ("ext_risk_1", "ext_risk_2", "ext_risk_3")
SEGMENT_COLUMNS = ("contract_kind", "income_kind", "region_name")

_COUNT_COLUMNS = ("n_rows", "n_positive")


def _predict_ensemble(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    inputs, model = load_inputs_and_model(spark, data_dir)
    return predict(
        model.feature_set.vectors(
            inputs.train, inputs.histories, [LABEL, *passthrough_cols]
        ),
        model.forest,
        "ensemble",
    )


def cross_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact out-of-fold AUC per fold, with the pooled AUC as fold 0."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    report = evaluation.auc_by_fold(
        predict_out_of_fold(folded_vectors(inputs, model), model.forest), LABEL, "score"
    )
    return fill_missing_groups(
        report, FOLD, [evaluation.POOLED, *model.forest.folds], _COUNT_COLUMNS
    )


def staged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold model's training and validation AUC after each third of its trees."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    stages = {
        fold: evaluation.equal_stages(model.forest.fold(fold).n_trees, 3)
        for fold in model.forest.folds
    }
    return evaluation.staged_auc(
        folded_vectors(inputs, model), LABEL, model.forest, stages
    ).drop("n_train", "n_valid")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's ROC curve, with true and false positives at every threshold."""
    scores = Inputs(spark, data_dir).train.unpivot(
        LABEL, list(EXTERNAL_SCORE_COLUMNS), "score_name", "score"
    )
    return metrics.roc_curve(scores, LABEL, "score", ["score_name"])


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC of the ensemble and of each external score to within 0.001."""
    score_cols = [*EXTERNAL_SCORE_COLUMNS, "ensemble"]
    scores = materialize(
        _predict_ensemble(spark, data_dir, EXTERNAL_SCORE_COLUMNS)
    ).unpivot(LABEL, score_cols, "score_name", "score")
    report = metrics.approximate_auc(
        scores, LABEL, "score", ["score_name"], tolerance=0.001
    )
    return fill_missing_groups(
        report.drop("mean_score"), "score_name", score_cols, _COUNT_COLUMNS
    )


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's AUC and mean score for each product, income and region segment."""
    segment_exprs = {name: to_category(name) for name in SEGMENT_COLUMNS}
    scores = _predict_ensemble(spark, data_dir, SEGMENT_COLUMNS)
    segment_scores = melt(
        scores, [LABEL, "ensemble"], segment_exprs, "segment_column", "segment"
    )
    return metrics.roc_auc(
        segment_scores, LABEL, "ensemble", ["segment_column", "segment"]
    ).drop("n_distinct")


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted and observed defaults for each decile of the ensemble score."""
    deciles = metrics.risk_bands(
        materialize(_predict_ensemble(spark, data_dir, [KEY])), KEY, LABEL, "ensemble"
    )
    return deciles.withColumnRenamed("band", "decile")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC to screen for predictive power and target leakage."""
    feature_set, vectors = build_stored_model_features(
        spark, data_dir, labelled_only=True
    )
    report = metrics.roc_auc(
        explode_vectors(to_single_precision(vectors), [LABEL]),
        LABEL,
        "value",
        ["place"],
    )
    auc_by_feature = with_feature_names(report.drop("mean_score"), feature_set.names)
    return fill_missing_groups(
        auc_by_feature, "feature", feature_set.names, [*_COUNT_COLUMNS, "n_distinct"]
    )


def history_outage_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last fold model's AUC when none, one or all of the history tables are unavailable at scoring time."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    feature_set = model.feature_set
    tables = [history.name for history in inputs.histories]
    outages = {"none": [], **{table: [table] for table in tables}, "all": tables}
    scenarios = {
        name: feature_set.places_of(masked_tables)
        for name, masked_tables in outages.items()
    }
    vectors = feature_set.vectors(inputs.train, inputs.histories, [LABEL])
    scores = predict_with_masked_features(
        vectors, model.forest.last_fold(), scenarios
    ).withColumnRenamed("scenario", "withheld")
    report = metrics.roc_auc(scores, LABEL, "score", ["withheld"]).drop(
        "n_positive", "n_distinct"
    )
    return fill_missing_groups(report, "withheld", scenarios, ["n_rows"])
