"""DuckDB reference SQL for the fold queries."""

from riskframe.queries.shared_sql import FOLDS_CTE, query

FOLD_ASSIGNMENT = query(FOLDS_CTE, "SELECT * FROM folds")

FOLD_ASSIGNMENT_STABLE = """
    SELECT sk_id_curr, (('0x' || md5('123456:' || sk_id_curr)[:15])::BIGINT % 5 + 1)::INT AS fold
    FROM application_train"""

FOLD_SPLIT = query(
    FOLDS_CTE,
    "sets AS (SELECT fold::INT AS fold, unnest(['train', 'valid']) AS role FROM range(1, 6) numbers(fold))",
    "members AS (SELECT sk_id_curr, target, fold AS part FROM folds JOIN application_train USING (sk_id_curr))",
    """SELECT fold, role, count(sk_id_curr) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
        avg(target) AS default_rate, min(sk_id_curr) AS min_key, max(sk_id_curr) AS max_key
    FROM sets LEFT JOIN members ON (part = fold) = (role = 'valid')
    GROUP BY ALL""",
)
