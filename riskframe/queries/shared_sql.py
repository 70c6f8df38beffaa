"""DuckDB SQL fragments shared by the ``*_sql`` modules: label encoding, profiles, features, scores and AUC.

The SQL is written for readability, targets test-sized tables and shares no logic with the
Spark implementation. Constants ending in ``_CTE`` are common table expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from riskframe.sources.lending import (
    APPLICATION_SCHEMA,
    KEY,
    LABEL,
    STANDARD_LAYOUT,
    Table,
)

ALL_STATISTICS = ("mean", "count", "median", "max")


def get_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column name to data type."""
    return dict(column.split() for column in schema.split(", "))


def get_string_columns(schema: str) -> list[str]:
    """Return the names of the string columns in a schema."""
    return [
        name
        for name, data_type in get_column_types(schema).items()
        if data_type == "string"
    ]


def query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` query from CTEs followed by the final statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def number(column: str) -> str:
    """Build an expression that casts a column to double and converts NaN to null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def encode_by_rank_sql(relation: str, _source: str, schema: str) -> str:
    """Build a subquery that label-encodes each string column by zero-based dense rank."""
    encode_exprs = [
        f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}"
        for name in get_string_columns(schema)
    ]
    return f"(SELECT * REPLACE ({', '.join(encode_exprs)}) FROM {relation})"


def encode_by_vocabulary_sql(relation: str, source: str, schema: str) -> str:
    """Build a subquery that label-encodes each string column with the stored vocabulary, using -1 if unseen."""
    encode_exprs = ", ".join(f"""coalesce((SELECT code FROM model_vocabulary
            WHERE source_table = '{source}' AND source_column = '{name}' AND category = coalesce(raw.{name}, 'nan')
        ), -1) AS {name}""" for name in get_string_columns(schema))
    return f"(SELECT * REPLACE ({encode_exprs}) FROM {relation} raw)"


SqlEncoder = Callable[[str, str, str], str]
APPLICATION_FEATURES = [
    name for name in get_column_types(APPLICATION_SCHEMA) if name not in (KEY, LABEL)
]


def prepared_applications_sql(relation: str, coding: SqlEncoder) -> str:
    """Build a subquery of applications with strings label-encoded and missing numeric values set to -999."""
    fill_exprs = ", ".join(
        f"CASE WHEN {number(name)} IS NULL THEN -999 ELSE {name} END AS {name}"
        for name in APPLICATION_FEATURES
        if get_column_types(APPLICATION_SCHEMA)[name] in ("bigint", "double")
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {coding(relation, 'application', APPLICATION_SCHEMA)})"


def profile(
    relation: str,
    schema: str,
    keys: Sequence[str],
    statistics: Sequence[str] = ALL_STATISTICS,
) -> str:
    """Build a query that aggregates every non-key column by ``keys``, excluding rows with a null key."""
    aggregates = ", ".join(
        f"{statistic}({number(name)}) AS {name}_{statistic}"
        for name in get_column_types(schema)
        if name not in keys
        for statistic in statistics
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"SELECT {', '.join(keys)}, {aggregates} FROM {relation} WHERE {keys_not_null} GROUP BY ALL"


def history_profile_sql(
    table: Table, coding: SqlEncoder, relation: str | None = None
) -> str:
    """Build a query that aggregates a history table per applicant, grouping first by its inner key if it has one."""
    encoded = coding(relation or table.name, table.name, table.schema)
    if not table.inner_key:
        return profile(encoded, table.schema, [KEY])
    loan_profile = profile(encoded, table.schema, [table.inner_key, KEY])
    return f"SELECT {KEY}, avg(COLUMNS(* EXCLUDE ({table.inner_key}, {KEY}))) FROM ({loan_profile}) GROUP BY {KEY}"


APPLICATIONS_CTE = """applications AS (
    SELECT 'train' AS origin, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM application_test
)"""


def feature_values_cte(
    origin: str | None = None,
    coding: SqlEncoder = encode_by_vocabulary_sql,
    **relations: str,
) -> str:
    """Build the CTEs ``applicants`` (one origin or both) and ``feature_values`` (one row per applicant and feature).

    ``relations`` maps history table names to the relations to read instead.
    """
    raw_columns = ", ".join(APPLICATION_FEATURES)
    source_queries = {
        "application": f"SELECT origin, {KEY}, {raw_columns} FROM {prepared_applications_sql('applicants', coding)}"
    }
    for table in STANDARD_LAYOUT.histories:
        profile_sql = history_profile_sql(table, coding, relations.get(table.name))
        source_queries[table.name] = (
            f"SELECT origin, stats.* FROM applicants JOIN ({profile_sql}) stats USING ({KEY})"
        )
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{source}' AS source_table, *
        FROM (SELECT origin, {KEY}, COLUMNS(* EXCLUDE (origin, {KEY}))::DOUBLE FROM ({source_sql}))
        UNPIVOT (value FOR cell IN (COLUMNS(* EXCLUDE (origin, {KEY}))))"""
        for source, source_sql in source_queries.items()
    )
    return f"""{APPLICATIONS_CTE},
    applicants AS (SELECT * FROM applications WHERE origin LIKE '{origin or "%"}'),
    cells AS ({unpivot_sql}),
    slots AS (
        SELECT origin, {KEY}, {LABEL}, unnest((SELECT list(feature) FROM model_features)) AS feature FROM applicants
    ),
    sourced AS (
        SELECT *, source_column || if(statistic = 'raw', '', '_' || statistic) AS cell FROM model_features
    ),
    feature_values AS MATERIALIZED (
        SELECT origin, {KEY}, {LABEL}, feature, feature_no, source_table, statistic, value
        FROM slots JOIN sourced USING (feature) LEFT JOIN cells USING (origin, {KEY}, source_table, cell)
    )"""


def tree_traversal_cte(
    fold: int | None = None, values_relation: str = "feature_values"
) -> str:
    """Build the CTEs ``walk``, ``reached`` (the leaf per applicant and tree) and ``scores`` (per applicant and fold)."""
    return f"""walk AS (
        SELECT origin, {KEY}, {LABEL},
            unnest((SELECT list(node_id) FROM model_nodes WHERE node_no = 0 AND fold = {fold or "fold"})) AS node_id
        FROM applicants
        UNION ALL
        SELECT walk.origin, walk.{KEY}, walk.{LABEL}, child.node_id
        FROM walk
        JOIN model_nodes node ON node.node_id = walk.node_id AND NOT node.is_leaf
        JOIN {values_relation} given ON given.origin = walk.origin AND given.{KEY} = walk.{KEY} AND given.feature = node.feature
        JOIN model_nodes child ON child.fold = node.fold AND child.tree_no = node.tree_no AND child.node_no =
            if(coalesce(given.value <= node.threshold, node.missing_left), node.left_no, node.right_no)
    ),
    reached AS (SELECT * FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf),
    scores AS (
        SELECT origin, {KEY}, {LABEL}, fold, sum(leaf_value ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS score
        FROM reached GROUP BY origin, {KEY}, {LABEL}, fold
    )"""


def last_fold_scores_sql(
    origin: str, coding: SqlEncoder = encode_by_vocabulary_sql, **relations: str
) -> str:
    """Build a subquery of each applicant's key and ``score`` from the last fold model."""
    return f"({query(feature_values_cte(origin, coding, **relations), tree_traversal_cte(5), f'SELECT {KEY}, score FROM scores')})"


ENSEMBLE_CTE = f"ensemble AS (SELECT {KEY}, avg(score ORDER BY fold) AS score FROM scores GROUP BY {KEY})"

FOLDS_CTE = f"""folds AS (
    SELECT {KEY}, ntile(5) OVER (ORDER BY md5('123456:' || {KEY}), {KEY})::INT AS fold FROM application_train
)"""


def auc(relation: str, group_by: str) -> str:
    """Build a subquery of counts, mean ``score`` and AUC per group, deriving AUC from the rank sum of positives."""
    return f"""(
        SELECT {group_by}, count(*) AS n_rows, count(*) FILTER ({LABEL} = 1) AS n_positive,
            count(DISTINCT score) AS n_distinct, avg(score) AS mean_score,
            (sum(mid_rank) FILTER ({LABEL} = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * (n_rows - n_positive), 0) AS auc
        FROM (
            SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
            FROM {relation} WHERE {number("score")} IS NOT NULL
            WINDOW ascending AS (PARTITION BY {group_by} ORDER BY score)
        ) GROUP BY {group_by}
    )"""
