import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.operators.profiles import (
    approximate_medians,
    build_nested_profile,
    profile,
)
from riskframe.queries.profiles import pos_median_approx
from tests import brute_force, samples
from tests.support import assert_rows, get_physical_plan

STATEMENTS = samples.generate_statements(600)
ENCODED_STATEMENTS = [
    (loan, applicant, code, amount, days)
    for (loan, applicant, _, amount, days), code in zip(
        STATEMENTS, brute_force.ranks([row[2] for row in STATEMENTS])
    )
]


@pytest.fixture(
    params=["small groups", "some hot groups", "too many hot groups to list"]
)
def statements(request, spark, monkeypatch):
    if request.param != "small groups":
        request.getfixturevalue("as_if_huge")
    if request.param == "too many hot groups to list":
        monkeypatch.setattr("riskframe.operators.skew.MAX_LISTED_KEYS", 1)
    return spark.createDataFrame(STATEMENTS, samples.STATEMENT_SCHEMA)


def test_profile_counts_missing_categories_but_not_missing_numbers(spark):
    result_df = profile(samples.histories(spark)[0].rows, ["id"])
    assert result_df.columns[:5] == [
        "id",
        "status_mean",
        "status_count",
        "status_median",
        "status_max",
    ]
    assert_rows(
        result_df,
        [
            (1, 1.75, 4, 2, 3, 30, 3, 20, 60),
            (2, 0, 1, 0, 0, None, 0, None, None),
            (5, 2, 2, 2, 2, 7.5, 2, 7.5, 8),
            (99, 1, 1, 1, 1, 1, 1, 1, 1),
        ],
    )


def test_nested_profile_weights_loans_equally(spark):
    assert_rows(
        build_nested_profile(samples.histories(spark)[2].rows, "loan", "id"),
        [(1, 30, 4 / 3, 25, 40)],
    )


def test_profile_matches_brute_force(statements):
    assert_rows(
        profile(statements, ["loan", "id"]), brute_force.profile(ENCODED_STATEMENTS, 2)
    )


def test_nested_profile_matches_brute_force(statements):
    assert_rows(
        build_nested_profile(statements, "loan", "id"),
        brute_force.nested_profile(ENCODED_STATEMENTS),
    )


def test_statistics_are_returned_in_requested_order(statements):
    expected = [
        (row[0], row[8], row[7])
        for row in brute_force.profile([row[1:] for row in ENCODED_STATEMENTS], 1)
    ]
    assert_rows(
        profile(statements.select("id", "amount"), ["id"], ["max", "median"]), expected
    )


@pytest.mark.parametrize("n_rows", [250_000, 250_001])
def test_hot_key_median_is_exact(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "7 + id div 1000000 AS key", "id * id AS square", "IF(id < 2, id, NULL) AS rare"
    )
    result_df = profile(df, ["key"], ["median"])
    assert "Union" in get_physical_plan(result_df)
    assert_rows(
        result_df, [(7, (((n_rows - 1) // 2) ** 2 + (n_rows // 2) ** 2) / 2, 0.5)]
    )


def test_profile_without_skew_uses_one_shuffle(spark):
    assert (
        get_physical_plan(
            profile(spark.range(99).withColumn("key", F.col("id") % 7), ["key"])
        ).count("Exchange")
        == 1
    )


def test_empty_and_key_only_tables(spark):
    assert profile(
        spark.createDataFrame([], samples.STATEMENT_SCHEMA), ["id"]
    ).isEmpty()
    assert_rows(
        profile(spark.createDataFrame([(1,), (1,), (None,)], "id int"), ["id"]), [(1,)]
    )


def assert_approximate_medians(estimates, groups):
    assert len(estimates) == len(groups)
    for key, column, n_values, median in estimates:
        values = sorted(
            value
            for value in groups[key, column]
            if value is not None and not math.isnan(value)
        )
        assert n_values == len(values)
        if values:
            assert (
                values[math.ceil(0.49 * n_values) - 1]
                <= median
                <= values[math.floor(0.51 * n_values)]
            )
        else:
            assert median is None


def test_approximate_medians_are_within_rank_error(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id < 50000, 0, id % 50) AS key", "hash(id) AS value"
    )
    groups = defaultdict(list)
    for key, value in df.collect():
        groups[key, "value"].append(value)
    assert_approximate_medians(
        approximate_medians(df, "key", ["value"]).collect(), groups
    )


def test_pos_median_approx_is_within_rank_error(spark, data_dir, duck):
    groups = defaultdict(list)
    table = duck.sql(
        "SELECT * EXCLUDE (sk_id_prev, loan_state) FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL"
    )
    for row in table.to_arrow_table().to_pylist():
        key = row.pop("sk_id_curr")
        for column, value in row.items():
            groups[key, column].append(value)
    assert_approximate_medians(pos_median_approx(spark, data_dir).collect(), groups)
