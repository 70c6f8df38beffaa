"""Reference DuckDB SQL for the non-iterative tree training queries."""

from riskframe.queries.shared_sql import feature_values_cte, query, tree_traversal_cte

GRADIENT_HISTOGRAM = query(
    feature_values_cte("train"),
    tree_traversal_cte(5),
    "cuts AS (SELECT feature, list(DISTINCT threshold) AS edges FROM model_nodes WHERE NOT is_leaf GROUP BY feature)",
    """SELECT feature, if(value IS NULL, -1, coalesce(len([e FOR e IN edges IF e < value]), 0))::INT AS bin_no,
        count(*) AS n_rows, sum(score - target) AS sum_gradient, sum(score * (1 - score)) AS sum_hessian
    FROM feature_values JOIN scores USING (sk_id_curr, target) LEFT JOIN cuts USING (feature)
    GROUP BY 1, 2""",
)

BEST_SPLIT_PER_FEATURE = query(
    feature_values_cte("train"),
    """candidates AS (
        SELECT DISTINCT feature, value::FLOAT::DOUBLE AS threshold, missing_left,
            count(*) OVER whole AS n_all, sum(target) OVER whole AS ones_all, ones_all / n_all AS p,
            count(*) FILTER (missing_left OR value IS NOT NULL) OVER below AS n_left,
            sum(target) FILTER (missing_left OR value IS NOT NULL) OVER below AS ones_left
        FROM (SELECT *, unnest([false, true]) AS missing_left FROM feature_values)
        WINDOW whole AS (PARTITION BY feature, missing_left),
            below AS (PARTITION BY feature, missing_left ORDER BY value::FLOAT NULLS FIRST)
    )""",
    """sides AS (
        SELECT *, n_left * p - ones_left AS g_left, (n_all - n_left) * p - (ones_all - ones_left) AS g_right,
            n_left * p * (1 - p) AS h_left, (n_all - n_left) * p * (1 - p) AS h_right,
            sign(g_left) * greatest(abs(g_left) - 1, 0) AS t_left,
            sign(g_right) * greatest(abs(g_right) - 1, 0) AS t_right,
            t_left * t_left / (h_left + 1) + t_right * t_right / (h_right + 1) AS gain
        FROM candidates WHERE threshold IS NOT NULL
    )""",
    """tied AS (
        SELECT * FROM sides WHERE gain > 0.01 AND least(n_left, n_all - n_left) >= 100 AND least(h_left, h_right) >= 2
        QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-9
    )""",
    "best AS (SELECT DISTINCT ON (feature) * FROM tied ORDER BY threshold, missing_left)",
    """SELECT feature, threshold, missing_left, gain, n_left,
        -0.025 * t_left / (h_left + 1) AS left_value, -0.025 * t_right / (h_right + 1) AS right_value
    FROM model_features LEFT JOIN best USING (feature)""",
)
