"""Input validation for jobs and a data quality report for keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifiers, quote_identifier


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``InputError`` if any required column is missing."""
    if missing_cols := sorted(set(columns).difference(df.columns)):
        raise InputError(f"{table} lacks the columns {', '.join(missing_cols)}")


def require_valid_applications(
    df: DataFrame, table: str, key: str, label_col: str | None = None
) -> None:
    """Raise ``InputError`` on null or duplicate keys or, if ``label_col`` is given, labels other than 0 and 1."""
    require_columns(df, [key, label_col] if label_col else [key], table)
    has_valid_label = (
        f"coalesce(try_cast({quote_identifier(label_col)} AS DOUBLE) IN (0, 1), false)"
        if label_col
        else "true"
    )
    key_counts_df = df.groupBy(F.expr(f"{quote_identifier(key)} AS id")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if(NOT {has_valid_label}) AS n_mislabelled"),
    )
    (violation_counts,) = key_counts_df.selectExpr(
        "sum(IF(id IS NULL, n_rows, 0)) AS `rows without a key`",
        "count_if(id IS NOT NULL AND n_rows > 1) AS `repeated keys`",
        "sum(n_mislabelled) AS `labels other than 0 and 1`",
    ).collect()
    if errors := [
        f"{count} {violation}"
        for violation, count in violation_counts.asDict().items()
        if count
    ]:
        raise InputError(f"{table} has {', '.join(errors)}")


def require_one_score_per_row(
    df: DataFrame, scores_df: DataFrame, key: str, score_col: str
) -> None:
    """Raise ``InputError`` if any score is missing, is duplicated or has no matching row."""
    expected_df = df.selectExpr(f"{quote_identifier(key)} AS id", "1 AS owed")
    actual_df = scores_df.where(
        f"{quote_identifier(score_col)} IS NOT NULL"
    ).selectExpr(f"{quote_identifier(key)} AS id", "-1 AS owed")
    if (
        n_mismatched := expected_df.union(actual_df)
        .groupBy("id")
        .agg(F.expr("sum(owed) AS owed"))
        .where("owed <> 0")
        .count()
    ):
        raise InputError(f"{n_mismatched} keys do not have exactly one score")


def audit_keys(df: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Return a one-row report of null keys, duplicate rows, key skew and rows with no match in ``reference_df``."""
    row_counts_df = df.groupBy(*quote_identifiers(df.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    key_counts_df = row_counts_df.groupBy(F.expr(f"{quote_identifier(key)} AS id")).agg(
        F.expr("sum(_copies) AS n_rows"), F.expr("count(*) AS n_distinct")
    )
    reference_keys_df = (
        reference_df.selectExpr(f"{quote_identifier(key)} AS id")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    return key_counts_df.join(reference_keys_df, "id", "left").selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(IF(id IS NULL, n_rows, 0)), 0) AS null_key_rows",
        "count(id) AS distinct_keys",
        "coalesce(max(IF(id IS NULL, 0, n_rows)), 0) AS max_rows_per_key",
        "coalesce(sum(n_rows - n_distinct), 0) AS repeated_rows",
        "coalesce(sum(IF(id IS NOT NULL AND matched IS NULL, n_rows, 0)), 0) AS unmatched_rows",
    )
