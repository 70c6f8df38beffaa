"""Feature importance queries for the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.model import importance
from riskframe.model.store import (
    FEATURES_TABLE,
    NODES_TABLE,
    build_feature_table,
    load_model,
    read_model_table,
    save_model,
)
from riskframe.session import new_scratch_path
from riskframe.sources.lending import KEY
from riskframe.sources.tables import write_table


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each fold model splits on each feature."""
    nodes, features = (
        read_model_table(spark, data_dir, name)
        for name in (NODES_TABLE, FEATURES_TABLE)
    )
    return importance.split_importance(nodes, features)


def top_feature_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 features by mean importance, with their importance in each fold."""
    return importance.top_feature_details(split_importance(spark, data_dir))


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the importance chart data: the top 50 features, their spread across folds and their plot order."""
    report = importance.importance_report(split_importance(spark, data_dir))
    return write_table(report, new_scratch_path(spark, "importance"))


def importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate importance by source table and statistic to show which are worth computing."""
    features = read_model_table(spark, data_dir, FEATURES_TABLE)
    return importance.importance_by_source(split_importance(spark, data_dir), features)


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model to a new folder, reload it, and summarize each of its trees."""
    folder = new_scratch_path(spark, "model")
    save_model(load_model(spark, data_dir, KEY), folder)
    reloaded_model = load_model(spark, folder, KEY)
    features = build_feature_table(reloaded_model.feature_set)
    vocabulary_entries = reloaded_model.feature_set.vocabulary.entries
    return importance.describe_trees(
        reloaded_model.node_table(), features, vocabulary_entries
    )
