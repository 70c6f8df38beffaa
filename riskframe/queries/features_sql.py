"""DuckDB reference SQL for the feature queries."""

from riskframe.queries.shared_sql import APPLICATIONS_CTE, feature_values_cte, query
from riskframe.sources.lending import STANDARD_LAYOUT

FEATURE_MATRIX = query(
    feature_values_cte(),
    "SELECT origin, sk_id_curr, target, list(value ORDER BY feature_no) AS features FROM feature_values GROUP BY ALL",
)

FEATURE_SUMMARY = query(
    feature_values_cte(),
    """SELECT origin, feature, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_missing,
        count(*) FILTER (filled) AS n_filled, avg(value) FILTER (NOT filled) AS mean_value,
        min(value) FILTER (NOT filled) AS min_value, max(value) FILTER (NOT filled) AS max_value
    FROM (SELECT *, statistic = 'raw' AND value = -999 AS filled FROM feature_values)
    GROUP BY ALL""",
)

HISTORY_COVERAGE = query(
    APPLICATIONS_CTE,
    """flagged AS (
        SELECT origin, target,
            EXISTS (FROM bureau WHERE sk_id_curr = a.sk_id_curr) AS has_bureau,
            EXISTS (FROM credit_card_balance WHERE sk_id_curr = a.sk_id_curr) AS has_card,
            EXISTS (FROM pos_cash_balance WHERE sk_id_curr = a.sk_id_curr AND sk_id_prev IS NOT NULL) AS has_pos,
            EXISTS (FROM previous_application WHERE sk_id_curr = a.sk_id_curr) AS has_previous
        FROM applications a
    )""",
    "SELECT * EXCLUDE (target), count(*) AS n_applicants, avg(target) AS default_rate FROM flagged GROUP BY ALL",
)

_REFERENCE_TABLES = {
    "application_train": "application_train",
    "application_test": "sample_submission",
    "sample_submission": "application_test",
} | {table.name: "applications" for table in STANDARD_LAYOUT.histories}

INPUT_KEY_AUDIT = query(
    APPLICATIONS_CTE,
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(sk_id_curr) AS null_key_rows,
            count(DISTINCT sk_id_curr) AS distinct_keys,
            (SELECT coalesce(max(n), 0) FROM (SELECT count(sk_id_curr) AS n FROM {table} GROUP BY sk_id_curr))
                AS max_rows_per_key,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
            count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM {reference_table})) AS unmatched_rows
        FROM {table}"""
        for table, reference_table in _REFERENCE_TABLES.items()
    ),
)
