"""DuckDB reference SQL for the encoding queries."""

from riskframe.queries.shared_sql import (
    APPLICATIONS_CTE,
    prepared_applications_sql,
    query,
    encode_by_rank_sql,
    get_string_columns,
    encode_by_vocabulary_sql,
)
from riskframe.sources.lending import APPLICATION_SCHEMA, PREVIOUS, STANDARD_LAYOUT

_SOURCES = [("application", "applications", APPLICATION_SCHEMA)] + [
    (table.name, table.name, table.schema) for table in STANDARD_LAYOUT.histories
]
_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_table, '{name}' AS source_column, coalesce({name}, 'nan') AS category,
    count(*) AS n_rows FROM {relation} GROUP BY ALL"""
    for source, relation, schema in _SOURCES
    for name in get_string_columns(schema)
)
_RANK_EXPR = (
    "row_number() OVER (PARTITION BY source_table, source_column ORDER BY category) - 1"
)
_CURRENT_VOCABULARY_CTE = f"{APPLICATIONS_CTE}, today AS (SELECT *, {_RANK_EXPR} AS code FROM ({_CATEGORIES_SQL}))"

CATEGORY_VOCABULARY = query(
    _CURRENT_VOCABULARY_CTE, "SELECT * EXCLUDE (n_rows) FROM today"
)

APPLICATIONS_PREPARED = query(
    APPLICATIONS_CTE,
    f"SELECT * FROM {prepared_applications_sql('applications', encode_by_rank_sql)}",
)

HISTORY_ENCODE = (
    f"SELECT * FROM {encode_by_rank_sql(PREVIOUS.name, PREVIOUS.name, PREVIOUS.schema)}"
)

ENCODE_WITH_STORED_CODES = f"""
    SELECT *, {" + ".join(f"({name} = -1)::INT" for name in get_string_columns(APPLICATION_SCHEMA))} AS n_unseen
    FROM {prepared_applications_sql("application_test", encode_by_vocabulary_sql)}"""

VOCABULARY_DRIFT = query(
    _CURRENT_VOCABULARY_CTE,
    """SELECT source_table, source_column, count(known.code) AS n_stored, count(today.code) AS n_current,
        count(*) FILTER (known.code IS NULL) AS n_new, count(*) FILTER (today.code IS NULL) AS n_retired,
        count(*) FILTER (known.code <> today.code) AS n_shifted,
        coalesce(sum(n_rows) FILTER (known.code IS NULL), 0)::BIGINT AS new_rows,
        coalesce(sum(n_rows) FILTER (known.code <> today.code), 0)::BIGINT AS shifted_rows
    FROM today FULL JOIN model_vocabulary known USING (source_table, source_column, category)
    GROUP BY ALL""",
)

VOCABULARY_EXTEND = query(
    _CURRENT_VOCABULARY_CTE,
    "starts AS (SELECT source_table, source_column, max(code) + 1 AS first_free FROM model_vocabulary GROUP BY ALL)",
    "unseen AS (SELECT * FROM today ANTI JOIN model_vocabulary USING (source_table, source_column, category))",
    f"""SELECT source_table, source_column, category, code, false AS is_new FROM model_vocabulary
    UNION ALL
    SELECT source_table, source_column, category, coalesce(first_free, 0) + {_RANK_EXPR}, true
    FROM unseen LEFT JOIN starts USING (source_table, source_column)""",
)
