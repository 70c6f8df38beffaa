"""Queries for categorical encoding and application preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers
from riskframe.functions.values import UNSEEN_CODE
from riskframe.model.store import load_vocabulary
from riskframe.operators.columns import ORIGIN, fill_missing_numeric, text_columns
from riskframe.operators.features import APPLICATION
from riskframe.operators.vocabulary import Vocabulary, fit_codes, label_encode
from riskframe.session import new_scratch_path
from riskframe.sources.incremental import AppendTable
from riskframe.sources.lending import KEY, LABEL, PREVIOUS, Inputs
from riskframe.sources.tables import write_table


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the vocabulary for every string column in the application and history tables."""
    return write_table(
        fit_codes(Inputs(spark, data_dir).by_source()),
        new_scratch_path(spark, "vocabulary"),
    )


def applications_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the train and test applications with a shared vocabulary and fill missing numeric values."""
    exclude_cols = [ORIGIN, KEY, LABEL]
    return (
        Inputs(spark, data_dir)
        .applications.transform(label_encode, exclude_cols)
        .transform(fill_missing_numeric, exclude_cols)
    )


def history_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the previous applications, including the skewed, high-cardinality seller column."""
    return label_encode(Inputs(spark, data_dir).read(PREVIOUS))


def encode_with_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the test applications with the saved model's vocabulary and count unseen categories per row."""
    applications = Inputs(spark, data_dir).test
    encoded_df = load_vocabulary(spark, data_dir).encode(applications, APPLICATION)
    unseen_exprs = [
        f"CAST({name} = {UNSEEN_CODE} AS INT)"
        for name in quote_identifiers(text_columns(applications))
    ]
    return fill_missing_numeric(encoded_df, [KEY]).withColumn(
        "n_unseen", F.expr(" + ".join(["0", *unseen_exprs]))
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the current categories and the saved vocabulary for each string column."""
    return load_vocabulary(spark, data_dir).drift(Inputs(spark, data_dir).by_source())


def vocabulary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the vocabulary and append new categories, leaving existing codes unchanged."""
    table = AppendTable(spark, new_scratch_path(spark, "vocabulary"))
    existing_entries = table.add(
        load_vocabulary(spark, data_dir).entries.withColumn("is_new", F.lit(False)),
        "release",
    )
    new_entries = Vocabulary(existing_entries).new_entries(
        Inputs(spark, data_dir).by_source()
    )
    table.add(new_entries.withColumn("is_new", F.lit(True)), "extension")
    return table.read()
