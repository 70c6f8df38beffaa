"""Jobs that ingest, score and upsert applications delivered as CSV files.

Each job writes malformed lines to the ``quarantine`` table, with their raw text and the rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.model.scoring import predict
from riskframe.model.store import RiskModel
from riskframe.operators.features import History, filter_histories
from riskframe.session import materialize, run_concurrently
from riskframe.sources.csv_files import write_csv
from riskframe.sources.deliveries import LINE_COLUMNS, parse_lines
from riskframe.sources.incremental import AppendTable, KeyedTable
from riskframe.sources.lending import STANDARD_LAYOUT, Layout
from riskframe.sources.tables import write_table


def parse_application_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines as applications and materialize the result for reuse across outputs."""
    return materialize(
        parse_lines(lines, layout.train.schema, layout.key, layout.label)
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows of the lines that parsed successfully."""
    return parsed_df.where("problem IS NULL").drop("problem", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their rejection reason."""
    return parsed_df.where("problem IS NOT NULL").select(*LINE_COLUMNS, "problem")


def get_latest_lines(
    df: DataFrame, key: str, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` of the latest line per key (by ``received_at``, then ``line_id``), plus ``aggregates``."""
    latest_expr = F.expr(
        f"max_by(struct({', '.join(quote_identifiers(columns))}), struct(received_at, line_id)) AS _latest"
    )
    aggregated_df = df.groupBy(quote_identifier(key)).agg(latest_expr, *aggregates)
    return aggregated_df.selectExpr(
        quote_identifier(key),
        "_latest.*",
        *quote_identifiers(aggregated_df.columns[2:]),
    )


def ingest(
    lines: DataFrame, output_folder: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Write accepted lines to the typed ``applications`` table. Return all lines with their validation result."""
    parsed_df = parse_application_lines(lines, layout)
    run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            get_accepted_rows(parsed_df), f"{output_folder}/applications"
        ),
        lambda: write_table(
            get_rejected_lines(parsed_df), f"{output_folder}/quarantine"
        ),
    )
    return parsed_df.drop("received_at", "line_text")


def score_lines(
    lines: DataFrame,
    histories: Sequence[History],
    model: RiskModel,
    output_folder: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Score every accepted line and write the result to ``scored`` as CSV. An applicant may have multiple lines."""
    parsed_df = parse_application_lines(lines, layout)
    applications = get_accepted_rows(parsed_df)
    profiles = model.feature_set.profiles(
        filter_histories(applications, histories, layout.key)
    )
    vectors = model.feature_set.assemble(
        applications, profiles, applications.columns, repeated_keys=True
    )
    scored_df = materialize(predict(vectors, model.forest.last_fold(), layout.score))
    run_concurrently(
        lines.sparkSession,
        lambda: write_csv(scored_df, f"{output_folder}/scored"),
        lambda: write_table(
            get_rejected_lines(parsed_df), f"{output_folder}/quarantine"
        ),
    )
    return scored_df


class ApplicationTable:
    """A stored table of labelled applications, into which new applications and corrections are upserted.

    Each row records its lineage: ``outcome`` is ``kept``, ``updated`` or ``inserted``, and
    ``line_id`` and ``received_at`` identify the source line. An older line never overwrites a newer one.
    """

    def __init__(
        self, applications: DataFrame, folder: str, layout: Layout = STANDARD_LAYOUT
    ):
        """Open the table in ``folder``, using ``applications`` as the initial load if the table is new."""
        spark = applications.sparkSession
        self._layout = layout
        self._quarantine = AppendTable(spark, f"{folder}/quarantine")
        self._table = KeyedTable(spark, f"{folder}/applications", [layout.key])
        initial_df = applications.selectExpr(
            "*",
            "'kept' AS outcome",
            "CAST(NULL AS BIGINT) AS line_id",
            "CAST(NULL AS TIMESTAMP) AS received_at",
        )
        self._columns = initial_df.columns
        self._table.add(initial_df, "first-load")

    def merge(self, lines: DataFrame, delivery_id: str) -> None:
        """Upsert each applicant's latest labelled line, replacing the entire row if one exists."""
        key, label = self._layout.key, self._layout.label
        parsed_df = parse_application_lines(lines, self._layout)
        updates_df = (
            get_accepted_rows(parsed_df)
            .where(f"{quote_identifier(label)} IS NOT NULL")
            .withColumn("outcome", F.lit("inserted"))
        )
        value_cols = [name for name in self._columns if name not in (key, "outcome")]
        outcome = F.expr(
            "IF(bool_and(outcome = 'inserted'), 'inserted', 'updated') AS outcome"
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return get_latest_lines(df, key, value_cols, outcome).selectExpr(
                *quote_identifiers(self._columns)
            )

        run_concurrently(
            lines.sparkSession,
            lambda: self._quarantine.add(get_rejected_lines(parsed_df), delivery_id),
            lambda: self._table.merge(
                updates_df.selectExpr(*quote_identifiers(self._columns)),
                delivery_id,
                deduplicate,
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()
