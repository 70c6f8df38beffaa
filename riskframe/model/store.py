"""Save and load a model as three tables: tree nodes, feature order and category codes.

Category codes and column types are stored with the model. Deriving them from new data would change
the encoded values that the split thresholds were trained on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import InputError, ModelError
from riskframe.model.forest import Forest
from riskframe.operators.features import APPLICATION, RAW, Feature, FeatureSet
from riskframe.operators.profiles import STATISTICS
from riskframe.operators.vocabulary import Vocabulary
from riskframe.session import create_literal_df, run_concurrently
from riskframe.sources.folders import resolve_current_path, publish_version
from riskframe.sources.tables import read_input

NODES_TABLE = "model_nodes"
FEATURES_TABLE = "model_features"
VOCABULARY_TABLE = "model_vocabulary"

# There is one feature per column and statistic, so the feature count is independent of the row count.
MAX_FEATURES = 100_000
_FEATURE_SCHEMA = "feature string, feature_no int, source_table string, source_column string, statistic string, source_type string"


@dataclass(frozen=True)
class RiskModel:
    """The feature set and forest needed to score raw applications."""

    feature_set: FeatureSet
    forest: Forest

    def node_table(self) -> DataFrame:
        """Return the trees as a DataFrame with one row per node."""
        return self.forest.to_table(self.feature_set.spark, self.feature_set.names)


def build_feature_table(feature_set: FeatureSet) -> DataFrame:
    """Return one row per feature, with its 1-based position and its source."""
    rows = [
        (name, feature_no, *source)
        for feature_no, (name, *source) in enumerate(feature_set.features, 1)
    ]
    return create_literal_df(feature_set.spark, rows, _FEATURE_SCHEMA)


def save_feature_set(feature_set: FeatureSet, path: str) -> None:
    """Write the feature and vocabulary tables under ``path``. They must not already exist."""
    tables = {
        FEATURES_TABLE: build_feature_table(feature_set).coalesce(1),
        VOCABULARY_TABLE: feature_set.vocabulary.entries,
    }
    run_concurrently(
        feature_set.spark,
        *(partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()),
    )


def save_trees(model: RiskModel, path: str) -> None:
    """Write the node table under ``path``. The table must not already exist."""
    model.node_table().coalesce(1).write.parquet(f"{path}/{NODES_TABLE}")


def write_model_tables(model: RiskModel, path: str) -> None:
    """Write all three model tables under ``path``. They must not already exist."""
    feature_set = model.feature_set
    run_concurrently(
        feature_set.spark,
        partial(save_feature_set, feature_set, path),
        partial(save_trees, model, path),
    )


def save_model(model: RiskModel, folder: str) -> str:
    """Publish a model as the next version in ``folder`` and return that version's path."""
    with publish_version(model.feature_set.spark, folder) as version:
        write_model_tables(model, version.path)
    return version.path


def read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of a stored model's three tables."""
    try:
        return read_input(spark, resolve_current_path(spark, folder), name)
    except InputError as error:
        raise ModelError(
            f"The model in {folder} is incomplete: it has no table {name}"
        ) from error


def load_feature_set(spark: SparkSession, folder: str, key: str) -> FeatureSet:
    """Load the stored feature order and category codes, using ``key`` as the applicant key column."""
    features, vocabulary = run_concurrently(
        spark,
        partial(_load_features, spark, folder),
        partial(load_vocabulary, spark, folder),
    )
    return FeatureSet(features, vocabulary, key)


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the stored category codes."""
    return Vocabulary(read_model_table(spark, folder, VOCABULARY_TABLE))


def load_model(spark: SparkSession, folder: str, key: str) -> RiskModel:
    """Load a model. Raise ``ModelError`` if it is incomplete or references unknown features or child nodes."""
    path = resolve_current_path(spark, folder)
    feature_set, nodes_df = run_concurrently(
        spark,
        partial(load_feature_set, spark, path, key),
        partial(read_model_table, spark, path, NODES_TABLE),
    )
    return RiskModel(feature_set, Forest.from_table(nodes_df, feature_set.names))


def _load_features(spark: SparkSession, folder: str) -> tuple[Feature, ...]:
    features_df = read_model_table(spark, folder, FEATURES_TABLE)
    source_type = "source_type" if "source_type" in features_df.columns else "NULL"
    metadata_df = features_df.selectExpr(
        "feature_no",
        "feature",
        "source_table",
        "source_column",
        "statistic",
        source_type,
    )
    rows = metadata_df.take(MAX_FEATURES + 1)
    if not 0 < len(rows) <= MAX_FEATURES or any(None in row[:-1] for row in rows):
        raise ModelError(
            f"A model must describe between 1 and {MAX_FEATURES} features in full"
        )
    features = tuple(Feature(*row[1:]) for row in sorted(rows))
    if len({feature.name for feature in features}) < len(features):
        raise ModelError("The model lists a feature twice")
    for feature in features:
        if feature.statistic not in (
            (RAW,) if feature.table == APPLICATION else STATISTICS
        ):
            raise ModelError(
                f"Feature {feature.name} has the unknown statistic {feature.statistic}"
            )
    return features
