"""Queries for ingesting and exporting application CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.model.store import load_model
from riskframe.plans.deliveries import ApplicationTable, ingest, score_lines
from riskframe.session import new_scratch_path
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.deliveries import infer_file_schemas, scan_columns
from riskframe.sources.lending import DELIVERED_LINES, KEY, LABEL, Inputs


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema, which determines the columns to encode and to impute."""
    return infer_file_schemas(Inputs(spark, data_dir).read(DELIVERED_LINES))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered line into a typed application record, or report why it was quarantined."""
    return ingest(
        Inputs(spark, data_dir).read(DELIVERED_LINES), new_scratch_path(spark, "ingest")
    )


def csv_label_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key and label from the delivered files that have a label column."""
    return scan_columns(
        Inputs(spark, data_dir).read(DELIVERED_LINES), f"{KEY} bigint, {LABEL} bigint"
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled applications as CSV with a header and read them back."""
    applications = Inputs(spark, data_dir).train
    return read_csv(
        spark,
        write_csv(applications, new_scratch_path(spark, "export")),
        applications.schema,
    )


def application_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after upserting the delivered applications and corrections."""
    inputs = Inputs(spark, data_dir)
    table = ApplicationTable(inputs.train, new_scratch_path(spark, "applications"))
    table.merge(inputs.read(DELIVERED_LINES), "corrections")
    return table.read().drop("received_at")


def score_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid line in the delivered files."""
    inputs = Inputs(spark, data_dir)
    model = load_model(spark, data_dir, KEY)
    scores = score_lines(
        inputs.read(DELIVERED_LINES),
        inputs.histories,
        model,
        new_scratch_path(spark, "scored-lines"),
    )
    return scores.select("line_id", "file_id", KEY, inputs.layout.score)
