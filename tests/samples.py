"""Small synthetic datasets for tests."""

import random
from datetime import datetime

import numpy as np

from riskframe.model.forest import LEAF, NODE_DTYPE, Forest
from riskframe.operators.features import History
from riskframe.sources.deliveries import LINE_SCHEMA
from riskframe.sources.lending import Layout, Table

NAN = float("nan")

# Synthetic strings that expose bugs in quoting, trimming, sorting or SQL generation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "NA",
    "Z",
    "other",
    "cash",
    "Cash",
    "Cash ",
    "é",
    "é",
    "～",
    "\U0001f600",
    "it's",
    'say "hi"',
    "back\\slash",
    "${spark.app.name}",
    "a,b",
    "two\nlines",
]


def applications(spark):
    """Return train and test DataFrames with four labelled and two unlabelled applications, respectively."""
    train_rows = [
        (1, 0, "Cash", 100.0),
        (2, 1, "Revolving", None),
        (3, 0, None, 300.0),
        (4, 1, "other", 400.0),
    ]
    test_rows = [(5, "Revolving", 500.0), (6, "Auto", NAN)]
    return (
        spark.createDataFrame(
            train_rows, "id bigint, target bigint, kind string, income double"
        ),
        spark.createDataFrame(test_rows, "id bigint, kind string, income double"),
    )


def histories(spark):
    """Return four history tables for the sample applicants, with missing values, null and orphan keys, and column name collisions."""
    bureau_rows = [
        (1, "Active", 10.0),
        (1, "Closed", 20.0),
        (1, None, 60.0),
        (1, "Closed", NAN),
        (2, "Active", None),
        (5, "Closed", 7.0),
        (5, "Closed", 8.0),
        (99, "Bad", 1.0),
        (None, "Active", 5.0),
    ]
    card_rows = [(10, 1, "Open"), (12, 1, "Open"), (30, 3, "Shut")]
    loan_rows = [
        (10, 1, 0),
        (10, 1, 0),
        (10, 1, 30),
        (11, 1, 50),
        (12, 1, None),
        (None, 1, 1000),
    ]
    previous_application_rows = [(10, 1, "Approved"), (60, 6, "Refused")]
    return [
        History(
            "bureau",
            spark.createDataFrame(bureau_rows, "id bigint, status string, amt double"),
        ),
        History(
            "cards",
            spark.createDataFrame(card_rows, "loan bigint, id bigint, status string"),
        ),
        History(
            "loans",
            spark.createDataFrame(loan_rows, "loan bigint, id bigint, dpd bigint"),
            inner_key="loan",
        ),
        History(
            "earlier",
            spark.createDataFrame(
                previous_application_rows, "loan bigint, id bigint, status string"
            ),
        ),
    ]


STATEMENT_SCHEMA = "loan bigint, id bigint, state string, amount double, days bigint"


def generate_statements(n_rows, seed=1):
    """Generate skewed monthly statements with duplicates and null keys. About a third belong to one loan."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        loan_id = rng.choice([0, 0, 0, None, *rng.sample(range(1, 40), 5)])
        applicant_id = None if rng.random() < 0.05 else (loan_id or 0) % 9
        amount = rng.choice(
            [None, NAN, 0.0, *(round(rng.gauss(0, 100), 2) for _ in range(5))]
        )
        days = rng.choice([None, 1, 2, 3]) if loan_id else None
        rows.append((loan_id, applicant_id, rng.choice(EDGE_CASE_TEXTS), amount, days))
    return rows + rows[:10]


DELIVERY_SCHEMA = "id bigint, target bigint, note string, amount double, owner boolean"
DELIVERY_LAYOUT = Layout("id", "target", Table("train", DELIVERY_SCHEMA))


def create_delivery_lines_df(spark, *files):
    """Create a DataFrame of lines from synthetic files, each given as an ``(arrival_day, records)`` pair."""
    rows = [
        (day * 100_000 + line_no, day, line_no, text, datetime(2025, 1, day))
        for day, records in files
        for line_no, text in enumerate(records, 1)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def generate_labelled_matrix(n_rows, seed=1):
    """Generate a feature matrix and correlated labels. Includes NaNs, ties, and duplicate, constant and all-NaN columns."""
    rng = np.random.default_rng(seed)
    continuous = rng.normal(size=n_rows)
    discrete = rng.integers(0, 5, n_rows)
    noise = rng.normal(size=n_rows)
    nullable = np.where(
        rng.random(n_rows) < 0.3, np.nan, rng.normal(size=n_rows).round(1)
    )
    margins = 1.5 * continuous + (discrete == 2) * 2 - np.isnan(nullable) * 1.5 - 0.5
    labels = (rng.random(n_rows) < 1 / (1 + np.exp(-margins))).astype(int)
    return (
        np.column_stack(
            [
                np.full(n_rows, np.nan),
                continuous,
                discrete,
                nullable,
                noise,
                continuous,
                np.ones(n_rows),
            ]
        ),
        labels,
    )


def create_vectors_df(spark, matrix, labels):
    """Convert a matrix and labels to a DataFrame with ``id``, ``target``, ``fold`` (1 to 3) and ``features``."""
    rows = [
        (
            row_id,
            int(label),
            row_id % 3 + 1,
            [None if np.isnan(value) else float(value) for value in row],
        )
        for row_id, (row, label) in enumerate(zip(matrix, labels))
    ]
    return spark.createDataFrame(
        rows, "id bigint, target bigint, fold int, features array<double>"
    )


def generate_random_forest(seed, n_features, n_trees=3, n_splits=15):
    """Generate full binary trees that reuse features, making some leaves unreachable. The last feature is unused."""
    rng, nodes = np.random.default_rng(seed), []
    for tree_no in range(1, n_trees + 1):
        for node in range(n_splits):
            split_rule = rng.integers(n_features - 1), rng.normal(), rng.random() < 0.5
            nodes.append((1, tree_no, node, *split_rule, 2 * node + 1, 2 * node + 2, 0))
        nodes += [
            (1, tree_no, n_splits + i, LEAF, 0, False, -1, -1, rng.normal())
            for i in range(n_splits + 1)
        ]
    return Forest(
        np.array([*nodes, (1, n_trees + 1, 0, LEAF, 0, False, -1, -1, 0.5)], NODE_DTYPE)
    )
