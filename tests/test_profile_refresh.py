"""Tests for incremental nested profile refresh: table scans per delivery and edge-case rows."""

import re
from functools import partial

import pytest

from riskframe.operators.profiles import build_nested_profile
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.refresh import NestedProfileTable
from riskframe.session import create_literal_df
from tests.samples import NAN
from tests.support import assert_rows, count_table_scans


def create_statements_df(spark, rows):
    return create_literal_df(
        spark, rows, "loan bigint, id bigint, state string, due double"
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    schema = "source_table string, source_column string, category string, code bigint"
    return Vocabulary(
        create_literal_df(
            spark, [("loans", "state", "nan", 0), ("loans", "state", "open", 1)], schema
        )
    )


@pytest.fixture
def table(spark, tmp_path, vocabulary):
    return NestedProfileTable(spark, str(tmp_path), "loans", "loan", "id", vocabulary)


def test_delivery_keys_are_computed_once_for_all_lookups(spark, table, executed_plans):
    table.apply(
        create_statements_df(spark, [(1, 1, "open", 1.0), (2, 1, "open", 2.0)]), "old"
    )
    scans_before = count_table_scans(executed_plans(in_full=True))
    table.apply(create_statements_df(spark, [(1, 1, "open", 3.0)]), "new")
    new_scans = count_table_scans(executed_plans(in_full=True)) - scans_before
    assert new_scans == {"statements": 2, "loan_profiles": 3, "profiles": 1}


def test_detects_hot_key_across_deliveries_without_scanning_statements(
    spark, table, vocabulary, as_if_huge, executed_plans, monkeypatch
):
    def used_skew_handling():
        return any("posexplode" in plan for plan in executed_plans(in_full=True))

    rows = [
        (2, 1, "open", 5.0),
        *((1, 1, None, None if i % 4 else float(i)) for i in range(21)),
    ]
    table.apply(create_statements_df(spark, rows[:11]), "first")
    monkeypatch.delattr("riskframe.operators.profiles.find_hot_keys")
    table.apply(create_statements_df(spark, rows[11:16]), "second")
    table.apply(create_statements_df(spark, rows[16:21]), "at-the-limit")
    assert not used_skew_handling()
    table.apply(create_statements_df(spark, rows[21:]), "over-the-limit")
    assert used_skew_handling()
    monkeypatch.undo()
    encode = partial(vocabulary.encode, table="loans")
    assert_rows(
        table.read(),
        build_nested_profile(
            create_statements_df(spark, rows), "loan", "id", encode=encode
        ),
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_loan_row_counts_are_computed_without_shuffling_profiles(
    spark, table, executed_plans, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    table.apply(
        create_statements_df(spark, [(1, 1, "open", 1.0), (2, 1, "open", 2.0)]), "old"
    )
    table.apply(create_statements_df(spark, [(1, 1, "open", 3.0)]), "new")
    (plan,) = (plan for plan in executed_plans(in_full=True) if "array_max" in plan)
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", plan)
    assert shuffle_inputs and not any(
        "_statistics" in columns for columns in shuffle_inputs
    )
    if not is_huge:
        assert plan.index("BroadcastHashJoin") > plan.index(
            " Exchange"
        ), "other applicants' loans are shuffled"


def test_refresh_matches_batch_with_null_keys_duplicates_and_empty_deliveries(
    spark, table, vocabulary
):
    old = [
        (1, 1, "open", 1.0),
        (2, 1, None, NAN),
        (1, 2, "open", 4.0),
        (3, 3, "", None),
        (None, 4, "open", 9.0),
    ]
    new = [
        (1, 1, "open", 1.0),
        *[(1, 1, "Open", 7.0)] * 2,
        (4, 4, None, None),
        (3, None, "", 5.0),
        (None, 3, "", 5.0),
    ]
    for delivery, rows in {"old": old, "empty": [], "new": new}.items():
        table.apply(create_statements_df(spark, rows), delivery)
    encode = partial(vocabulary.encode, table="loans")
    assert_rows(
        table.read(),
        build_nested_profile(
            create_statements_df(spark, old + new), "loan", "id", encode=encode
        ),
    )
    outcomes_df = table.read(outcome_of="new").select("id", "outcome")
    assert_rows(
        outcomes_df, [(1, "updated"), (2, "kept"), (3, "kept"), (4, "inserted")]
    )


def test_ignores_column_added_in_later_delivery(spark, table):
    table.apply(create_statements_df(spark, [(1, 1, "open", 1.0)]), "old")
    table.apply(
        create_statements_df(spark, [(1, 1, "open", 3.0)]).selectExpr("*", "7 AS fee"),
        "new",
    )
    assert_rows(table.read(), [(1, 1, 2, 1, 1, 2, 2, 2, 3)])
