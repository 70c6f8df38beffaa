"""DuckDB reference SQL for the evaluation queries."""

from riskframe.queries.shared_sql import (
    ENSEMBLE_CTE,
    FOLDS_CTE,
    auc,
    feature_values_cte,
    query,
    tree_traversal_cte,
)
from riskframe.sources.lending import STANDARD_LAYOUT

_SCORED_CTE = f"{feature_values_cte('train')}, {tree_traversal_cte()}"
_COUNT_EXPRS = "coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive"
_EXTERNAL_SCORES_CTE = """outside AS (
    SELECT score_name, target, score
    FROM application_train UNPIVOT (score FOR score_name IN (ext_risk_1, ext_risk_2, ext_risk_3))
    WHERE NOT isnan(score)
)"""

CROSS_VALIDATION_AUC = query(
    _SCORED_CTE,
    FOLDS_CTE,
    "held_out AS (SELECT unnest([fold, 0]) AS fold, target, score FROM scores JOIN folds USING (sk_id_curr, fold))",
    "wanted AS (SELECT unnest([0, 1, 2, 3, 4, 5]) AS fold)",
    f"SELECT fold, {_COUNT_EXPRS}, auc FROM wanted LEFT JOIN {auc('held_out', 'fold')} USING (fold)",
)

STAGED_AUC = query(
    _SCORED_CTE,
    FOLDS_CTE,
    """stages AS (
        SELECT fold, stage, ceil(stage * size / 3)::INT AS n_trees
        FROM (SELECT fold, count(DISTINCT tree_no) AS size, unnest([1, 2, 3]) AS stage FROM model_nodes GROUP BY fold)
    )""",
    """staged AS (
        SELECT stages.*, folds.fold = stages.fold AS held_out, target, sum(leaf_value ORDER BY tree_no) AS score
        FROM reached JOIN folds USING (sk_id_curr) JOIN stages ON stages.fold = reached.fold AND tree_no <= n_trees
        GROUP BY stages.fold, stage, n_trees, held_out, target, sk_id_curr
    )""",
    f"""SELECT fold, stage, n_trees,
        max(auc) FILTER (NOT held_out) AS train_auc, max(auc) FILTER (held_out) AS valid_auc
    FROM {auc("staged", "fold, stage, n_trees, held_out")} GROUP BY ALL""",
)

ROC_CURVE = query(
    _EXTERNAL_SCORES_CTE,
    """SELECT DISTINCT score_name, score AS threshold,
        count(*) FILTER (target = 1) OVER above AS true_positives,
        count(*) FILTER (target = 0) OVER above AS false_positives,
        true_positives / nullif(count(*) FILTER (target = 1) OVER whole, 0) AS tpr,
        false_positives / nullif(count(*) FILTER (target = 0) OVER whole, 0) AS fpr
    FROM outside
    WINDOW whole AS (PARTITION BY score_name), above AS (PARTITION BY score_name ORDER BY score DESC)""",
)

# Exact AUC values, which the approximation must match within tolerance.
EXACT_AUC_OF_SCORES = query(
    _SCORED_CTE,
    ENSEMBLE_CTE,
    _EXTERNAL_SCORES_CTE,
    """compared AS (
        SELECT * FROM outside
        UNION ALL SELECT 'ensemble', target, score FROM ensemble JOIN application_train USING (sk_id_curr)
    )""",
    "wanted AS (SELECT unnest(['ext_risk_1', 'ext_risk_2', 'ext_risk_3', 'ensemble']) AS score_name)",
    f"""SELECT score_name, {_COUNT_EXPRS}, auc AS approx_auc
    FROM wanted LEFT JOIN {auc("compared", "score_name")} USING (score_name)""",
)

AUC_BY_SEGMENT = query(
    _SCORED_CTE,
    ENSEMBLE_CTE,
    """segments AS (
        SELECT segment_column, coalesce(segment, 'nan') AS segment, target, score
        FROM (SELECT * FROM ensemble JOIN application_train USING (sk_id_curr))
        UNPIVOT INCLUDE NULLS (segment FOR segment_column IN (contract_kind, income_kind, region_name))
    )""",
    f"SELECT * EXCLUDE (n_distinct) FROM {auc('segments', 'segment_column, segment')}",
)

SCORE_DECILES = query(
    _SCORED_CTE,
    ENSEMBLE_CTE,
    """banded AS (
        SELECT ntile(10) OVER (ORDER BY score DESC, sk_id_curr)::INT AS decile, target, score
        FROM ensemble JOIN application_train USING (sk_id_curr)
    )""",
    """SELECT decile, count(*) AS n_rows, sum(target)::BIGINT AS n_positive,
        min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
        sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
    FROM banded GROUP BY decile""",
)

FEATURE_AUC_SCREEN = query(
    feature_values_cte("train"),
    "rounded AS (SELECT feature, target, value::FLOAT AS score FROM feature_values)",
    f"""SELECT feature, {_COUNT_EXPRS}, coalesce(n_distinct, 0) AS n_distinct, auc
    FROM model_features LEFT JOIN {auc("rounded", "feature")} USING (feature)""",
)

_OUTAGE_PREDICATES = {"none": "false", "all": "source_table <> 'application'"} | {
    table.name: f"source_table = '{table.name}'" for table in STANDARD_LAYOUT.histories
}


def _outage_scores_sql(outage: str, mask_predicate: str) -> str:
    masked_features_sql = f"(SELECT * REPLACE (if({mask_predicate}, NULL, value) AS value) FROM feature_values)"
    return query(
        tree_traversal_cte(5, masked_features_sql),
        f"SELECT '{outage}' AS withheld, target, score FROM scores",
    )


HISTORY_OUTAGE_AUC = query(
    feature_values_cte("train"),
    f"outages AS ({' UNION ALL '.join(f'FROM ({_outage_scores_sql(*outage)})' for outage in _OUTAGE_PREDICATES.items())})",
    f"SELECT withheld, n_rows, mean_score, auc FROM {auc('outages', 'withheld')}",
)
