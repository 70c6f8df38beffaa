"""Reference DuckDB SQL for the scoring queries."""

from riskframe.queries.shared_sql import (
    ENSEMBLE_CTE,
    FOLDS_CTE,
    feature_values_cte,
    last_fold_scores_sql,
    prepared_applications_sql,
    query,
    encode_by_rank_sql,
    get_string_columns,
    tree_traversal_cte,
    encode_by_vocabulary_sql,
)
from riskframe.sources.lending import APPLICATION_SCHEMA

SCORE_JOB = f"""
    SELECT application_test.*, score AS target_oof
    FROM application_test JOIN {last_fold_scores_sql("test")} USING (sk_id_curr)"""

SUBMISSION_JOB = query(
    feature_values_cte("test"),
    tree_traversal_cte(),
    ENSEMBLE_CTE,
    "SELECT sk_id_curr, score AS target FROM sample_submission LEFT JOIN ensemble USING (sk_id_curr)",
)

OOF_OUTPUT_JOB = query(
    feature_values_cte("train"),
    tree_traversal_cte(),
    FOLDS_CTE,
    "SELECT sk_id_curr, target, fold, score AS target_oof FROM scores JOIN folds USING (sk_id_curr, fold)",
)

LAST_FOLD_MARGINS = query(
    feature_values_cte(),
    tree_traversal_cte(5),
    "SELECT origin, sk_id_curr, margin, score AS probability FROM scores",
)

FOLD_SCORES = query(
    feature_values_cte("test"),
    tree_traversal_cte(),
    """SELECT sk_id_curr, fold, margin, score AS probability,
        avg(score) OVER (PARTITION BY sk_id_curr) AS ensemble_probability
    FROM scores""",
)

REFITTED_CODES_EFFECT = f"""
    SELECT sk_id_curr, with_stored.score AS score_stored, with_refitted.score AS score_refitted,
        {" + ".join(f"(known.{name} <> today.{name})::INT" for name in get_string_columns(APPLICATION_SCHEMA))} AS n_changed_codes
    FROM {last_fold_scores_sql("test")} with_stored
    JOIN {last_fold_scores_sql("test", encode_by_rank_sql)} with_refitted USING (sk_id_curr)
    JOIN {prepared_applications_sql("application_test", encode_by_vocabulary_sql)} known USING (sk_id_curr)
    JOIN {prepared_applications_sql("application_test", encode_by_rank_sql)} today USING (sk_id_curr)"""

LEAF_OCCUPANCY = query(
    feature_values_cte(),
    tree_traversal_cte(),
    """SELECT fold, tree_no, node_no, count(*) FILTER (origin = 'train') AS n_train,
        count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (origin = 'test') AS n_test
    FROM model_nodes LEFT JOIN walk USING (node_id) WHERE is_leaf
    GROUP BY ALL""",
)
