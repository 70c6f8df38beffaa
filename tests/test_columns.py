import pytest

from riskframe.errors import InputError
from riskframe.operators.columns import (
    feature_columns,
    fill_missing_numeric,
    numeric_columns,
    union_train_test,
    text_columns,
    split_train_test,
)
from riskframe.operators.validation import (
    audit_keys,
    require_one_score_per_row,
    require_valid_applications,
)
from tests import samples
from tests.support import assert_rows


def test_boolean_columns_are_neither_text_nor_numeric(spark):
    df = spark.createDataFrame([], "a string, b int, c boolean, d decimal(5, 2)")
    assert text_columns(df) == ["a"]
    assert numeric_columns(df) == ["b", "d"]
    assert feature_columns(df) == ["a", "b", "c", "d"]


def test_rejects_nested_and_temporal_features(spark):
    with pytest.raises(InputError, match="tags, seen"):
        feature_columns(
            spark.createDataFrame([], "a int, tags array<int>, seen timestamp")
        )


def test_fills_only_missing_numeric_values(spark):
    rows = [(None, None, samples.NAN, None, None), (1, 999999, 0.5, "x", True)]
    df = spark.createDataFrame(
        rows, "target bigint, `a.b` bigint, c double, d string, e boolean"
    )
    assert_rows(
        fill_missing_numeric(df, ["target"]),
        [(None, -999, -999.0, None, None), rows[1]],
    )


def test_train_test_union_and_split_round_trip(spark):
    combined_df = union_train_test(*samples.applications(spark), "target")
    train_df, test_df = split_train_test(combined_df)
    assert combined_df.columns == ["origin", "id", "target", "kind", "income"]
    assert_rows(train_df.select("id", "target"), [(1, 0), (2, 1), (3, 0), (4, 1)])
    assert_rows(test_df.select("id", "target"), [(5, None), (6, None)])


def test_union_matches_columns_by_name_and_preserves_string_type(spark):
    train_df = spark.createDataFrame(
        [(1, 0, "x")], "id bigint, target bigint, note string"
    )
    test_df = spark.createDataFrame([(None, 1)], "note double, id bigint")
    assert_rows(
        union_train_test(train_df, test_df, "target"),
        [("train", 1, 0, "x"), ("test", 1, None, None)],
    )


@pytest.mark.parametrize(
    "rows, fault",
    [
        ([(1, 0), (None, 1)], "1 rows without a key"),
        ([(1, 0), (1, 1), (1, 1)], "1 repeated keys"),
        ([(1, 2), (2, None), (3, 1)], "2 labels other than 0 and 1"),
    ],
)
def test_rejects_invalid_applications(spark, rows, fault):
    with pytest.raises(InputError, match=fault):
        require_valid_applications(
            spark.createDataFrame(rows, "id bigint, target bigint"),
            "train",
            "id",
            "target",
        )


@pytest.mark.parametrize(
    "scores",
    [[(0, 0.1)], [(0, 0.1), (1, None)], [(0, 0.1), (0, 0.1)], [(0, 0.1), (2, 0.1)]],
)
def test_requires_exactly_one_score_per_row(spark, scores):
    with pytest.raises(InputError, match="exactly one score"):
        require_one_score_per_row(
            spark.range(2),
            spark.createDataFrame(scores, "id bigint, score double"),
            "id",
            "score",
        )


def test_key_audit_distinguishes_nan_from_null(spark):
    rows = [
        (1, samples.NAN),
        (1, samples.NAN),
        (1, None),
        (None, 1.0),
        (None, 1.0),
        (None, 1.0),
        (None, 2.0),
        (7, 1.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, amount double")
    assert_rows(audit_keys(df, "id", spark.range(3)), [(8, 4, 2, 3, 3, 1)])
    assert_rows(
        audit_keys(df.where("false"), "id", spark.range(3)), [(0, 0, 0, 0, 0, 0)]
    )
