"""Queries that assign the labelled applicants to cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.folds import (
    FOLD,
    assign_folds,
    assign_stable_folds,
    describe_folds,
)
from riskframe.session import new_scratch_path
from riskframe.sources.lending import KEY, LABEL, Inputs
from riskframe.sources.tables import write_table


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applicants deterministically to five shuffled folds of equal size."""
    return assign_folds(Inputs(spark, data_dir).train.select(KEY), KEY)


def fold_assignment_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash applicants into five roughly equal folds that remain stable when applicants are added or removed."""
    return assign_stable_folds(Inputs(spark, data_dir).train.select(KEY), KEY)


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows once, partitioned by fold so each split can be read separately, and summarize the splits."""
    train_with_folds = assign_folds(Inputs(spark, data_dir).train, KEY)
    return describe_folds(
        write_table(
            train_with_folds, new_scratch_path(spark, "folds"), partition_by=[FOLD]
        ),
        KEY,
        LABEL,
    )
