"""Reference DuckDB SQL for the feature importance queries."""

from riskframe.queries.shared_sql import query

_IMPORTANCES_CTE = """importances AS (
    SELECT feature,
        (SELECT count(*) FROM model_nodes WHERE NOT is_leaf AND feature = pair.feature AND fold = pair.fold)
            AS importance,
        fold
    FROM (SELECT feature, unnest((SELECT list(DISTINCT fold) FROM model_nodes)) AS fold FROM model_features) pair
)"""
_TOP_FEATURES_CTE = """top_features AS (
    SELECT feature, avg(importance) AS mean_importance, stddev_samp(importance) AS sd_importance,
        min(importance) AS min_importance, max(importance) AS max_importance
    FROM importances GROUP BY feature ORDER BY mean_importance DESC, feature LIMIT 50
)"""

SPLIT_IMPORTANCE = query(_IMPORTANCES_CTE, "SELECT * FROM importances")

TOP_FEATURE_DETAILS = query(
    _IMPORTANCES_CTE,
    _TOP_FEATURES_CTE,
    """SELECT feature, fold, importance, mean_importance,
        dense_rank() OVER (ORDER BY mean_importance DESC, feature)::INT AS feature_rank,
        row_number() OVER (ORDER BY importance DESC, feature, fold)::INT AS row_no
    FROM importances JOIN top_features USING (feature)""",
)

IMPORTANCE_REPORT = query(
    _IMPORTANCES_CTE,
    _TOP_FEATURES_CTE,
    "SELECT *, row_number() OVER (ORDER BY max_importance DESC, feature)::INT AS bar_no FROM top_features",
)

IMPORTANCE_BY_SOURCE = query(
    _IMPORTANCES_CTE,
    "totals AS (SELECT feature, sum(importance) AS n_splits FROM importances GROUP BY feature)",
    """SELECT source_table, statistic, count(*) AS n_features, count(*) FILTER (n_splits = 0) AS n_unused,
        sum(n_splits) / 5 AS mean_splits, sum(n_splits) / nullif((SELECT sum(n_splits) FROM totals), 0) AS split_share
    FROM model_features JOIN totals USING (feature) GROUP BY source_table, statistic""",
)

MODEL_STORE_ROUND_TRIP = query(
    """levels AS (
        SELECT *, 0 AS depth FROM model_nodes WHERE node_no = 0
        UNION ALL
        SELECT child.*, depth + 1 FROM levels JOIN model_nodes child USING (fold, tree_no)
        WHERE NOT levels.is_leaf AND child.node_no IN (levels.left_no, levels.right_no)
    )""",
    "coded AS (SELECT feature FROM model_features SEMI JOIN model_vocabulary USING (source_table, source_column))",
    """SELECT fold, tree_no, count(*) AS n_nodes, count(*) FILTER (is_leaf) AS n_leaves, max(depth) AS depth,
        count(DISTINCT feature) FILTER (NOT is_leaf) AS n_features,
        count(DISTINCT feature) FILTER (NOT is_leaf AND feature IN (FROM coded)) AS n_coded_features,
        min(leaf_value) FILTER (is_leaf) AS min_leaf, max(leaf_value) FILTER (is_leaf) AS max_leaf
    FROM levels GROUP BY fold, tree_no""",
)
