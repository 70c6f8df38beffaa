"""Helpers for comparing results."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def values_match(actual, expected, tolerance=1e-9):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, int):
            return (2, value)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{value:.10g}"))
        return (0, 0) if value is None or isinstance(value, list) else (3, str(value))

    return [value_sort_key(value) for value in row]


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Either side may be a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def assert_matches_sql(result_df, connection, sql, tolerance=1e-9):
    """Assert that a DataFrame has the same column names, column types and rows as a DuckDB query result."""
    expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"\n{result_df.dtypes}\ninstead of\n{expected_dtypes}"
    assert_rows(
        *(
            list(zip(*table.to_pydict().values()))
            for table in (result_df.toArrow(), expected)
        ),
        tolerance,
    )


def pairwise_auc(labels, scores):
    """Compute AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_table_scans(plans):
    """Count the scans of each versioned table in full formatted query plans, keyed by table directory name."""
    scan_counts = Counter()
    for plan in plans:
        plan_tree = plan.partition("\n\n")[0].rpartition("== Initial Plan ==")[2]
        for node_id, table in re.findall(
            r"\n\((\d+)\) Scan (?:.+\n)+?Location: .*?/([\w-]+)/v\d{6}", plan
        ):
            scan_counts[table] += f"({node_id})" in plan_tree
    return scan_counts
