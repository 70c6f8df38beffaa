"""DuckDB reference SQL for the CSV queries."""

from riskframe.functions.csv_text import MISSING_TOKENS
from riskframe.queries.shared_sql import (
    APPLICATIONS_CTE,
    feature_values_cte,
    number,
    query,
    tree_traversal_cte,
    get_column_types,
)
from riskframe.sources.lending import APPLICATION_SCHEMA

MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_TYPES = get_column_types(APPLICATION_SCHEMA)
_COLUMNS = ", ".join(_TYPES)
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'

_FIELDS_CTE = rf"""records AS (
    SELECT *, regexp_full_match(line_text || ',', '({_FIELD_PATTERN})*') AS well_quoted,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)]
            AS fields
    FROM application_csv
),
headers AS (SELECT file_id, fields AS header FROM records WHERE line_no = 1),
data_lines AS (
    SELECT *, CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(fields) > len(header) THEN 'fields' END AS malformed
    FROM records JOIN headers USING (file_id) WHERE line_no <> 1 AND line_text <> ''
),
csv_cells AS (
    SELECT line_id, file_id, column_name, if(field IN ({MISSING_TOKENS_SQL}), NULL, field) AS content,
        content IS NOT NULL AS is_string,
        regexp_full_match(content, '[+-]?[0-9]+') AND try_cast(content AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
        lower(content) IN ('true', 'false') AS is_boolean
    FROM (SELECT *, unnest(header) AS column_name, unnest(fields) AS field FROM data_lines WHERE malformed IS NULL)
)"""


def _typed_column_sql(name: str) -> str:
    return f"try_cast(max(content) FILTER (column_name = '{name}' AND is_{_TYPES[name]}) AS {_TYPES[name]}) AS {name}"


_IS_TYPE_MISMATCH = " OR ".join(
    f"(column_name = '{name}' AND NOT is_{dtype})" for name, dtype in _TYPES.items()
)

PARSED_CTE = f"""{_FIELDS_CTE},
typed AS (
    SELECT line_id, bool_or(is_string AND ({_IS_TYPE_MISMATCH})) AS mistyped, {", ".join(map(_typed_column_sql, _TYPES))}
    FROM csv_cells GROUP BY line_id
),
judged AS (
    SELECT line_id, file_id, received_at, {_COLUMNS}, coalesce(malformed,
        CASE WHEN mistyped THEN 'type' WHEN sk_id_curr IS NULL THEN 'key' WHEN target NOT IN (0, 1) THEN 'label' END
    ) AS problem
    FROM data_lines LEFT JOIN typed USING (line_id)
),
accepted AS (SELECT * EXCLUDE (problem) FROM judged WHERE problem IS NULL)"""

IS_LATEST = "row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at DESC, line_id DESC) = 1"

CSV_SCHEMA_INFERENCE = query(
    _FIELDS_CTE,
    """header_columns AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers
    )""",
    """SELECT file_id, column_no, column_name,
        CASE count(content) WHEN 0 THEN 'double' WHEN count(*) FILTER (is_bigint) THEN 'bigint'
            WHEN count(*) FILTER (is_double) THEN 'double' WHEN count(*) FILTER (is_boolean) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
        count(content) AS n_values, count(line_id) - count(content) AS n_missing
    FROM header_columns LEFT JOIN csv_cells USING (file_id, column_name)
    GROUP BY file_id, column_no, column_name""",
)

CSV_INGEST = query(
    PARSED_CTE,
    f"""SELECT line_id, file_id, problem, {_COLUMNS}
    FROM (SELECT line_id, file_id, problem FROM judged) LEFT JOIN accepted USING (line_id, file_id)""",
)

CSV_LABEL_SCAN = query(
    _FIELDS_CTE,
    f"""SELECT line_id, {_typed_column_sql("sk_id_curr")}, {_typed_column_sql("target")}
    FROM csv_cells GROUP BY line_id HAVING bool_or(column_name = 'target')""",
)

_ROUND_TRIP_EXPRS = {
    "string": f"if({{0}} IN ({MISSING_TOKENS_SQL}), NULL, {{0}})",
    "double": number("{0}"),
}

CSV_ROUND_TRIP = f"""
    SELECT {", ".join(f"{_ROUND_TRIP_EXPRS.get(dtype, '{0}').format(name)} AS {name}" for name, dtype in _TYPES.items())}
    FROM application_train"""

APPLICATION_UPSERT = query(
    PARSED_CTE,
    f"winners AS (SELECT * FROM accepted WHERE target IS NOT NULL QUALIFY {IS_LATEST})",
    f"""SELECT {_COLUMNS},
        if(sk_id_curr IN (SELECT sk_id_curr FROM application_train), 'updated', 'inserted') AS outcome, line_id
    FROM winners
    UNION ALL SELECT {_COLUMNS}, 'kept', NULL FROM application_train ANTI JOIN winners USING (sk_id_curr)""",
)

# Treat each line as a separate application by using its line ID as the origin.
_LINES_AS_APPLICATIONS_CTE = (
    "applications AS (SELECT line_id::VARCHAR AS origin, * FROM accepted)"
)

SCORE_DELIVERED_FILES = query(
    PARSED_CTE,
    feature_values_cte().replace(APPLICATIONS_CTE, _LINES_AS_APPLICATIONS_CTE),
    tree_traversal_cte(5),
    "SELECT line_id, file_id, sk_id_curr, score AS target_oof FROM applicants JOIN scores USING (origin, sk_id_curr)",
)
