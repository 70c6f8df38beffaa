"""Helpers for loading the input tables and stored model from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.model.store import RiskModel, load_feature_set, load_model
from riskframe.operators.columns import ORIGIN
from riskframe.operators.features import FeatureSet
from riskframe.session import run_concurrently
from riskframe.sources.lending import KEY, LABEL, Inputs


def load_inputs_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, RiskModel]:
    """Load the input tables and stored model from ``data_dir``."""
    inputs = Inputs(spark, data_dir)
    model, _, _ = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, KEY),
        lambda: inputs.histories,
        lambda: inputs.applications,
    )
    return inputs, model


def build_stored_model_features(
    spark: SparkSession, data_dir: str, labelled_only: bool = False
) -> tuple[FeatureSet, DataFrame]:
    """Return the stored model's feature set and the applicants' feature vectors with key and label columns."""
    inputs = Inputs(spark, data_dir)
    feature_set, applications, histories = run_concurrently(
        spark,
        lambda: load_feature_set(spark, data_dir, KEY),
        lambda: inputs.train if labelled_only else inputs.applications,
        lambda: inputs.histories,
    )
    passthrough_columns = [KEY, LABEL] if labelled_only else [ORIGIN, KEY, LABEL]
    return feature_set, feature_set.vectors(
        applications, histories, passthrough_columns
    )
