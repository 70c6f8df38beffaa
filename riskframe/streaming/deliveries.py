"""Maintain a typed table of each applicant's latest application from a stream of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers
from riskframe.plans.deliveries import (
    get_accepted_rows,
    get_latest_lines,
    parse_application_lines,
    get_rejected_lines,
)
from riskframe.session import run_concurrently
from riskframe.sources.deliveries import LINE_COLUMNS
from riskframe.sources.incremental import AppendTable, KeyedTable
from riskframe.sources.lending import STANDARD_LAYOUT, Layout
from riskframe.streaming.job import StreamJob


def keep_latest_applications(
    lines_df: DataFrame, folder: str, layout: Layout = STANDARD_LAYOUT
) -> StreamJob:
    """Build a job that upserts each applicant's latest accepted line and accepted line count (``n_lines``).

    All lines of a delivered file must arrive in the same batch. The latest line is determined by
    ``received_at``, regardless of processing order. Rejected lines go to the ``quarantine`` table.
    """
    spark = lines_df.sparkSession
    quarantine_table = AppendTable(spark, f"{folder}/quarantine")
    applications_table = KeyedTable(spark, f"{folder}/applications", [layout.key])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = parse_application_lines(batch_df, layout)
        accepted_df = get_accepted_rows(parsed_df)
        value_columns = [
            *accepted_df.drop(layout.key, *LINE_COLUMNS).columns,
            "line_id",
            "received_at",
        ]
        updates_df = accepted_df.selectExpr(
            *quote_identifiers([layout.key, *value_columns]), "1L AS n_lines"
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return get_latest_lines(
                df, layout.key, value_columns, F.expr("sum(n_lines) AS n_lines")
            )

        run_concurrently(
            spark,
            lambda: quarantine_table.add(get_rejected_lines(parsed_df), batch_id),
            lambda: applications_table.merge(updates_df, batch_id, deduplicate),
        )

    return StreamJob(lines_df, folder, process_batch, applications_table.read)
