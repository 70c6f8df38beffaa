import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators.columns import union_train_test
from riskframe.operators.vocabulary import Vocabulary, label_encode
from tests import brute_force, samples
from tests.support import assert_rows, get_physical_plan

HIGH_CARDINALITY_TEXTS = (
    samples.EDGE_CASE_TEXTS + [f"seller {i}" for i in range(100)] + [None] * 60
)


def create_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, `odd.name` string")


def test_train_and_test_tables_share_one_vocabulary(spark):
    encoded_df = label_encode(
        union_train_test(*samples.applications(spark), "target"), exclude=["origin"]
    )
    assert_rows(
        encoded_df.select("id", "kind"),
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 2), (6, 0)],
    )


@pytest.mark.parametrize(
    "texts, join", [(samples.EDGE_CASE_TEXTS, False), (HIGH_CARDINALITY_TEXTS, True)]
)
def test_small_vocabularies_are_inlined_and_larger_ones_broadcast(
    spark, many_partitions, texts, join
):
    encoded_df = label_encode(create_texts_df(spark, texts))
    assert ("BroadcastHashJoin" in get_physical_plan(encoded_df)) == join
    assert_rows(encoded_df, list(enumerate(brute_force.ranks(texts))))


def test_vocabulary_above_broadcast_limit_uses_salted_join(spark, as_if_huge):
    encoded_df = label_encode(create_texts_df(spark, HIGH_CARDINALITY_TEXTS))
    assert "Broadcast" not in get_physical_plan(
        encoded_df
    ) and "_salt" in get_physical_plan(encoded_df)
    assert_rows(encoded_df, list(enumerate(brute_force.ranks(HIGH_CARDINALITY_TEXTS))))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(max_size=4), max_size=30))
def test_codes_are_ranks_in_code_point_order(spark, texts):
    assert_rows(
        label_encode(create_texts_df(spark, texts)),
        list(enumerate(brute_force.ranks(texts))),
    )


def test_fitted_codes_are_stable_on_new_data(spark):
    train_df, test_df = samples.applications(spark)
    encoded_df = Vocabulary.fit({"application": train_df}).encode(
        test_df, "application"
    )
    assert_rows(encoded_df.select("id", "kind"), [(5, 1), (6, -1)])


def test_known_string_column_is_encoded_when_read_as_all_null_numeric(spark):
    train_df, _ = samples.applications(spark)
    null_df = spark.createDataFrame([(7, None)], "id bigint, kind double")
    assert_rows(
        Vocabulary.fit({"application": train_df}).encode(null_df, "application"),
        [(7, 2)],
    )


def test_extending_vocabulary_preserves_existing_codes_and_is_idempotent(spark):
    train_df, test_df = samples.applications(spark)
    vocabulary = Vocabulary.fit({"a": train_df})
    new_tables = {"a": test_df, "b": test_df}
    new_entries_df = vocabulary.new_entries(new_tables)
    assert_rows(
        new_entries_df,
        [
            ("a", "kind", "Auto", 4),
            ("b", "kind", "Auto", 0),
            ("b", "kind", "Revolving", 1),
        ],
    )
    assert (
        Vocabulary(vocabulary.entries.union(new_entries_df))
        .new_entries(new_tables)
        .isEmpty()
    )


def test_drift_counts_new_retired_and_shifted_categories(spark):
    vocabulary = Vocabulary.fit({"t": create_texts_df(spark, ["b", "c", "d"])})
    drift_df = vocabulary.drift(
        {"t": create_texts_df(spark, ["a", "a", "b", "b", "b", "d"])}
    )
    assert_rows(drift_df, [("t", "odd.name", 3, 3, 1, 1, 1, 2, 3)])
