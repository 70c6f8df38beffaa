"""Queries that build and profile the model's features and audit the input tables' join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.columns import ORIGIN, union_all
from riskframe.operators.validation import audit_keys
from riskframe.plans.features import (
    build_feature_table,
    count_coverage,
    summarize_features,
)
from riskframe.queries.stored import build_stored_model_features
from riskframe.sources.lending import KEY, LABEL, Inputs


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with one named column per feature, fitting the encoding on the current data."""
    inputs = Inputs(spark, data_dir)
    return build_feature_table(
        inputs.applications, inputs.histories, KEY, [ORIGIN, LABEL]
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's key, label and feature vector, using the saved model's feature order."""
    return build_stored_model_features(spark, data_dir)[1]


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's missing and imputed counts, range and mean, separately for train and test."""
    feature_set, vectors = build_stored_model_features(spark, data_dir)
    return summarize_features(vectors, feature_set, [ORIGIN])


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the applicant count and default rate for each combination of matching history tables."""
    inputs = Inputs(spark, data_dir)
    history_by_flag = dict(
        zip(
            ["has_bureau", "has_card", "has_pos", "has_previous"],
            inputs.histories,
            strict=True,
        )
    )
    return count_coverage(inputs.applications, history_by_flag, KEY, LABEL, [ORIGIN])


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input table's join key for nulls, duplicates, skew and values missing from its reference table."""
    inputs = Inputs(spark, data_dir)
    layout = inputs.layout
    table_pairs = {
        layout.train.name: (inputs.train, inputs.train),
        layout.test.name: (inputs.test, inputs.template),
        layout.template.name: (inputs.template, inputs.test),
    } | {
        history.name: (history.rows, inputs.applications)
        for history in inputs.histories
    }
    return union_all(
        audit_keys(df, KEY, reference_df).select(F.lit(name).alias("table_name"), "*")
        for name, (df, reference_df) in table_pairs.items()
    )
