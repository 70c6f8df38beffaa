"""Export the last fold's model as PMML and SQL, and score using only the exported files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.model.pmml import from_pmml, to_pmml
from riskframe.model.scoring import predict_with_margin
from riskframe.model.sql_export import score_with_sql, to_spark_sql, to_sql
from riskframe.model.store import RiskModel
from riskframe.operators.vectors import FEATURES
from riskframe.sources.folders import (
    resolve_current_path,
    publish_version,
    read_text,
    write_text,
)

PMML_FILE = "model.pmml"
SQL_FILE = "model.sql"
SPARK_SQL_FILE = "model.spark.sql"


def export_model(
    model: RiskModel, output_folder: str, identifier_quote: str = "`"
) -> str:
    """Export the model as PMML, Spark SQL, and portable SQL quoted with ``identifier_quote``. Return the path."""
    spark = model.feature_set.spark
    feature_names = model.feature_set.names
    forest = model.forest.last_fold()
    with publish_version(spark, output_folder) as version:
        write_text(spark, f"{version.path}/{PMML_FILE}", to_pmml(forest, feature_names))
        write_text(
            spark,
            f"{version.path}/{SQL_FILE}",
            to_sql(forest, feature_names, identifier_quote),
        )
        write_text(
            spark,
            f"{version.path}/{SPARK_SQL_FILE}",
            to_spark_sql(forest, feature_names),
        )
    return version.path


def score_from_pmml(
    vectors: DataFrame, feature_names: Sequence[str], export_folder: str
) -> DataFrame:
    """Score with the exported PMML model, replacing ``features`` with ``margin`` and ``probability``."""
    forest = from_pmml(
        _read_exported_file(vectors, export_folder, PMML_FILE), feature_names
    )
    return predict_with_margin(vectors, forest)


def score_from_sql(vectors: DataFrame, export_folder: str) -> DataFrame:
    """Score with the exported Spark SQL, replacing ``features`` with ``margin`` and ``probability``.

    Vectors must be in the model's feature order. No Python runs on the executors.
    """
    return score_with_sql(
        vectors, _read_exported_file(vectors, export_folder, SPARK_SQL_FILE)
    ).drop(FEATURES)


def _read_exported_file(vectors: DataFrame, folder: str, filename: str) -> str:
    spark = vectors.sparkSession
    return read_text(spark, f"{resolve_current_path(spark, folder)}/{filename}")
